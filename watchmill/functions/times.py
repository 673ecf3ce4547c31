"""Parsers and helpers for log timestamps, which have no time zone and are interpreted as UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    month,
    pmod,
    regexp_replace,
    substring,
    timestamp_add,
    trim,
    try_add,
    try_multiply,
    unix_seconds,
    when,
    year,
)

from watchmill.functions.numbers import floor_div

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# Sentinel for a play whose end time overflows a bigint.
MAX_EPOCH_SECOND = 2**63 - 1

# Matches yyyy-MM-dd HH:mm:ss. Year 0 does not exist and is rejected; the cast validates the rest of the date.
_STRICT_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)
# Also accepts unpadded months, days and hours, and ISO 8601 UTC. Captures the date and the time in whole seconds.
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d?-\d\d?)[ T](\d\d?:\d\d:\d\d)(?:\.\d+)?Z?\z"
)


def logged_time(text: Column) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for invalid input."""
    return when(
        text.rlike(_STRICT_TIMESTAMP_PATTERN),
        concat(text, lit("Z")).try_cast("timestamp_ltz"),
    )


def logged_second(text: Column) -> Column:
    """Return ``logged_time`` as epoch seconds."""
    return unix_seconds(logged_time(text))


def parse_log_date(text: Column) -> Column:
    """Return the UTC date of ``logged_time``."""
    return when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text.try_cast("date"))


def normalise_timestamp(text: Column) -> Column:
    """Normalise a log-format, ISO 8601, day-first or epoch-seconds timestamp to a ``yyyy-MM-dd HH:mm:ss`` string."""
    year_first = regexp_replace(trim(text), r"\A(\d\d?)/(\d\d?)/(\d{4}) ", "$3-$2-$1 ")
    parsed_ts = regexp_replace(
        year_first, _LENIENT_TIMESTAMP_PATTERN, "$1 $2"
    ).try_cast("timestamp_ntz")
    epoch_ts = timestamp_add(
        "SECOND", text.try_cast("bigint"), lit("1970-01-01").cast("timestamp_ntz")
    )
    ts = when(year_first.rlike(_LENIENT_TIMESTAMP_PATTERN), parsed_ts).when(
        text.rlike(r"\A *\d{10} *\z"), epoch_ts
    )
    return ts.cast("string")


def epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_seconds, SECONDS_PER_DAY).cast("int"))


def lenient_year(text: Column) -> Column:
    """Extract the year from a string that starts with a valid date, regardless of its time format."""
    return year(text.try_cast("date"))


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, so consecutive calendar months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def format_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date_col.cast("string"), 1, 7)


def start_of_period(epoch_seconds: Column, period_seconds: int) -> Column:
    """Round ``epoch_seconds`` down to the start of its epoch-aligned period."""
    return epoch_seconds - pmod(epoch_seconds, lit(period_seconds))


def play_end_second(start_second: Column, duration_minutes: Column) -> Column:
    """Return a play's end time in epoch seconds, or null if the duration causes a 64-bit overflow."""
    return try_add(
        start_second, try_multiply(duration_minutes, lit(SECONDS_PER_MINUTE))
    )
