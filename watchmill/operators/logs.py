"""Health metrics for the raw log: line validity, error rates and delivery audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    timestamp_seconds,
    when,
)

from watchmill.functions import log_fields
from watchmill.functions.numbers import percentage, total
from watchmill.functions.times import (
    SECONDS_PER_HOUR,
    parse_log_date,
    logged_second,
    start_of_period,
)
from watchmill.scaling.columns import with_columns_once

MAIN_ERROR_CODES = ("500", "502", "503")


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that start with ``[INFO]`` or ``[ERROR]``; all others are treated as corrupt."""
    return lines.filter(log_fields.is_valid(col("line")))


def error_lines(lines: DataFrame) -> DataFrame:
    """Return valid lines whose level is exactly ``ERROR``."""
    return lines.filter(log_fields.is_error(col("line")))


def parse_level_messages(lines: DataFrame) -> DataFrame:
    """Return valid lines with ``line`` split into ``level`` and ``message``."""
    line = col("line")
    parsed_columns = {
        "level": log_fields.level(line),
        "message": log_fields.message(line),
    }
    return valid_lines(lines).withColumns(parsed_columns).drop("line")


def filter_errors_mentioning_503(lines: DataFrame) -> DataFrame:
    """Return error lines with ``503`` anywhere in their message, parsed into level and message."""
    return parse_level_messages(error_lines(lines)).filter(
        log_fields.mentions_503(col("message"))
    )


def aggregate_line_counts(lines: DataFrame) -> DataFrame:
    """Count lines by validity, error code and mention of 503.

    This single pass feeds both ``compute_health_totals`` and ``error_counts``. ``code`` is null for non-error
    lines.
    """
    line = col("line")
    is_error = log_fields.is_error(line)
    message = log_fields.message(line)
    return lines.groupBy(
        log_fields.is_valid(line).alias("is_valid"),
        when(is_error, log_fields.error_code(message)).alias("code"),
        (is_error & log_fields.mentions_503(message)).alias("mentions_503"),
    ).agg(count("*").alias("lines"))


def compute_health_totals(line_counts: DataFrame) -> DataFrame:
    """Return one row of line totals, including errors that mention 503 as a percentage of valid lines."""
    line_count = col("lines")
    return line_counts.agg(
        total(line_count).alias("raw_lines"),
        total(when(col("is_valid"), line_count)).alias("valid_lines"),
        total(when(~col("is_valid"), line_count)).alias("discarded_lines"),
        total(when(col("code").isNotNull(), line_count)).alias("error_lines"),
        total(when(col("mentions_503"), line_count)).alias("lines_503"),
    ).withColumn("pct_503", percentage(col("lines_503"), col("valid_lines")))


def error_counts(line_counts: DataFrame) -> DataFrame:
    """Count error lines per code."""
    return (
        line_counts.filter(col("code").isNotNull())
        .groupBy("code")
        .agg(F.sum("lines").alias("error_count"))
    )


def compute_hourly_error_rate(lines: DataFrame) -> DataFrame:
    """Compute valid line counts, error counts and the error rate per clock hour, with a column per main code.

    Lines without a valid timestamp are excluded.
    """
    message, code = col("message"), col("code")
    timed_lines = with_columns_once(
        parse_level_messages(lines),
        hour=start_of_period(
            logged_second(log_fields.time_field(message)), SECONDS_PER_HOUR
        ),
        code=when(col("level") == "ERROR", log_fields.error_code(message)),
    ).filter(col("hour").isNotNull())
    return (
        timed_lines.groupBy(timestamp_seconds("hour").alias("hour_start"))
        .agg(
            count("*").alias("valid_lines"),
            count(code).alias("error_lines"),
            *(
                count_if(code == main_code).alias(f"code_{main_code}")
                for main_code in MAIN_ERROR_CODES
            ),
            count_if(~code.isin(*MAIN_ERROR_CODES)).alias("other_codes"),
        )
        .withColumn("error_pct", percentage(col("error_lines"), col("valid_lines")))
    )


def audit_delivery(lines: DataFrame) -> DataFrame:
    """Count valid lines per ``file_date``, and how many of those are duplicate, undated, late or future-dated.

    A line is a duplicate if identical text arrived earlier, on any day. Subtracting first arrivals from the
    valid line count avoids sorting the copies of a line, however many there are.
    """
    line = col("line")
    event_date = col("day")
    file_date = col("file_date")
    is_valid = log_fields.is_valid(line)
    dated_lines = with_columns_once(
        lines,
        day=when(
            is_valid, parse_log_date(log_fields.time_field(log_fields.message(line)))
        ),
    )
    daily_counts = dated_lines.groupBy("file_date").agg(
        count("*").alias("raw_lines"),
        count_if(is_valid).alias("valid_lines"),
        count_if(is_valid & event_date.isNull()).alias("untimed_lines"),
        count_if(event_date < file_date).alias("late_lines"),
        count_if(event_date > file_date).alias("future_lines"),
    )
    first_arrivals = (
        valid_lines(lines).groupBy("line").agg(F.min("file_date").alias("file_date"))
    )
    new_line_counts = first_arrivals.groupBy("file_date").agg(
        count("*").alias("new_lines")
    )
    return daily_counts.join(new_line_counts, "file_date", "left").select(
        "file_date",
        "raw_lines",
        "valid_lines",
        (col("valid_lines") - coalesce("new_lines", lit(0))).alias("repeated_lines"),
        "untimed_lines",
        "late_lines",
        "future_lines",
    )


def profile_line_formats(lines: DataFrame) -> DataFrame:
    """Identify line formats by masking digit sequences with ``#``, and report each one's count and date range."""
    return lines.groupBy(regexp_replace("line", "[0-9]+", "#").alias("shape")).agg(
        count("*").alias("line_count"),
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
        F.min("line_id").alias("example_line_id"),
    )
