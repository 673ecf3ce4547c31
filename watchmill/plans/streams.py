"""Queries that backfill the streaming jobs from the archived log.

The log is replayed in arrival order in three or more batches, and the job is stopped and restarted between them.
"""

from pyspark.sql import DataFrame, SparkSession

from watchmill.scaling.scratch import new_scratch_path
from watchmill.sources.tables import read_exported_movies, log_lines
from watchmill.streaming.base import LogStream
from watchmill.streaming.errors import ErrorCounts, FailedStarts, OverloadAlerts
from watchmill.streaming.inbox import LogInbox
from watchmill.streaming.plays import DistinctPlays, GenreWatchTime, WarehouseIngest
from watchmill.streaming.users import BingeCounts, UserVisits


def _backfill(
    spark: SparkSession, data_dir: str, job: type[LogStream], *inputs: DataFrame
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "stream")
    return job(LogInbox(spark, f"{scratch_dir}/inbox"), scratch_dir, *inputs).replay(
        log_lines(spark, data_dir)
    )


def stream_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running error counts by code."""
    return _backfill(spark, data_dir, ErrorCounts)


def stream_503_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for ten-minute windows dominated by errors containing 503."""
    return _backfill(spark, data_dir, OverloadAlerts)


def stream_failed_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays with an error in their first two minutes."""
    return _backfill(spark, data_dir, FailedStarts)


def stream_warehouse_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest plays into the warehouse in micro-batches and return its contents."""
    return _backfill(
        spark, data_dir, WarehouseIngest, read_exported_movies(spark, data_dir)
    )


def stream_genre_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate watch time per genre over sliding 24-hour windows."""
    return _backfill(
        spark, data_dir, GenreWatchTime, read_exported_movies(spark, data_dir)
    )


def stream_play_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays, regardless of how often or how late they are redelivered."""
    return _backfill(spark, data_dir, DistinctPlays)


def stream_binge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count binge plays per user, correcting for late-arriving plays."""
    return _backfill(spark, data_dir, BingeCounts)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activity into visits with a 20-minute inactivity timeout."""
    return _backfill(spark, data_dir, UserVisits)
