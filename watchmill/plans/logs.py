"""Queries for the raw server log and its errors."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.jobs.context import Report
from watchmill.operators import errors, logs, plays, templates
from watchmill.scaling.scratch import new_scratch_path
from watchmill.sources.files import write_and_read_parquet
from watchmill.sources.tables import log_lines


def valid_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out corrupt log lines."""
    return logs.valid_lines(log_lines(spark, data_dir))


def log_level_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log level and message from each valid line."""
    return logs.parse_level_messages(log_lines(spark, data_dir).drop("file_date"))


def errors_503(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error messages containing 503."""
    return logs.filter_errors_mentioning_503(log_lines(spark, data_dir)).select(
        "line_id", "message"
    )


def log_health_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, valid, discarded and error lines, with errors containing 503 as a percentage of valid lines."""
    return logs.compute_health_totals(
        logs.aggregate_line_counts(log_lines(spark, data_dir))
    )


def error_counts_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by code directly from the archived log."""
    return logs.error_counts(
        logs.aggregate_line_counts(logs.error_lines(log_lines(spark, data_dir)))
    )


def plays_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged plays into typed records."""
    return plays.parse_plays(log_lines(spark, data_dir).drop("file_date"))


def log_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write rejected log lines to quarantine, report counts by reason and return the lines."""
    rejected = plays.rejected_lines(log_lines(spark, data_dir).drop("file_date"))
    quarantined = write_and_read_parquet(
        rejected,
        folder or new_scratch_path(spark, "log-quarantine"),
        folders=["reason"],
    )
    Report().preview(
        "Quarantined lines", quarantined.groupBy("reason").count().orderBy("reason"), 10
    )
    return quarantined


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each daily log for corrupt lines, duplicates, invalid timestamps and date mismatches."""
    return logs.audit_delivery(log_lines(spark, data_dir))


def log_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile log line formats to detect new or malformed ones."""
    return logs.profile_line_formats(log_lines(spark, data_dir))


def error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly error rate and counts for the main error codes."""
    return logs.compute_hourly_error_rate(log_lines(spark, data_dir))


def error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged errors into typed records."""
    return errors.parse_error_events(log_lines(spark, data_dir).drop("file_date"))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive hours in which error counts spike above the trailing 24-hour baseline."""
    return errors.detect_incidents(error_events(spark, data_dir))


def errors_during_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute playback error counts and the share of affected plays for each movie."""
    return errors.count_errors_during_plays(
        plays_parse(spark, data_dir), error_events(spark, data_dir)
    )


def error_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each error to the same user's next play."""
    recoveries = errors.compute_recovery_times(
        plays_parse(spark, data_dir), error_events(spark, data_dir)
    )
    return recoveries.select(
        "line_id", "user_id", "error_time", "code", "next_movie_id", "wait_seconds"
    )


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from error messages and stack traces, and count errors by template and code."""
    return templates.mine_error_templates(log_lines(spark, data_dir))
