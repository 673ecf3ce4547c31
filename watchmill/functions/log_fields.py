"""Column expressions for parsing server log lines.

A line consists of a bracketed level, a space, and a message of ``|``-delimited fields, starting with the timestamp::

    [INFO] 2025-12-06 21:14:09|User:4410|Play:Movie_318|Dur:97
    [ERROR] 2025-12-06 21:15:30|User:4410|Code:502|Msg:no free worker on edge-7
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    instr,
    lit,
    replace,
    split,
    substr,
    substring_index,
    when,
)

from watchmill.functions.numbers import strict_long

# Valid line prefixes, message field labels, and the default code for errors without a code field.
INFO_PREFIX = "[INFO]"
ERROR_PREFIX = "[ERROR]"
USER_LABEL = "User:"
MOVIE_LABEL = "Play:Movie_"
DURATION_LABEL = "Dur:"
CODE_LABEL = "Code:"
TEXT_LABEL = "Msg:"
TRACE_LABEL = "Trace:"
UNKNOWN_CODE = "UNKNOWN"


def is_info_line(line: Column) -> Column:
    """Check whether the line starts with the INFO prefix (case-sensitive, without trimming)."""
    return line.startswith(INFO_PREFIX)


def is_valid(line: Column) -> Column:
    """Check whether the line starts with the INFO or ERROR prefix."""
    return is_info_line(line) | line.startswith(ERROR_PREFIX)


def level(line: Column) -> Column:
    """The text before the first space without its brackets, so ``[INFO][relay]`` gives ``INFOrelay``."""
    return replace(replace(substring_index(line, " ", 1), lit("[")), lit("]"))


def is_error(line: Column) -> Column:
    """Check whether the line is valid and its level is exactly ``ERROR``."""
    return line.startswith(ERROR_PREFIX) & (level(line) == "ERROR")


def message(line: Column) -> Column:
    """Return the text after the first space, or null if there is no space."""
    return when(line.contains(" "), substr(line, instr(line, " ") + 1))


def message_fields(line: Column) -> Column:
    """Split the line's message into an array of fields, dropping trailing empty fields."""
    trimmed = when(line.endswith("|"), btrim(line, lit("|"))).otherwise(line)
    return split(message(trimmed), r"\|")


def time_field(message: Column) -> Column:
    """Extract the first message field, which is expected to hold the timestamp."""
    return substring_index(message, "|", 1)


def extract_labelled_value(message: Column, label: str) -> Column:
    """Return the value of the first field prefixed with ``label``, or null if no field matches."""
    after_label = get(split(concat(lit("|"), message), rf"\|\Q{label}\E", 2), 1)
    return substring_index(after_label, "|", 1)


def error_code(message: Column) -> Column:
    """Return the first code field without its label (untrimmed, possibly empty), or ``UNKNOWN`` if missing."""
    return coalesce(
        replace(extract_labelled_value(message, CODE_LABEL), lit(CODE_LABEL)),
        lit(UNKNOWN_CODE),
    )


def user_id(message: Column) -> Column:
    """Return the ID from the first user field, or null if it is missing or not an integer."""
    return strict_long(extract_labelled_value(message, USER_LABEL))


def mentions_503(message: Column) -> Column:
    """Check whether ``503`` occurs anywhere in the message, including the code, IDs and free text."""
    return coalesce(message.contains("503"), lit(False))
