"""Streaming file source for logs, with lateness and watermark rules based on file arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from watchmill.functions.times import epoch_seconds_to_date, logged_time
from watchmill.scaling.columns import with_columns_once
from watchmill.schemas import LOG_LINE_SCHEMA
from watchmill.sources.folders import Folder

# Regular log files have no end_of_log column, so it reads as null.
_ARRIVAL_SCHEMA = StructType(
    [*LOG_LINE_SCHEMA, StructField("end_of_log", BooleanType())]
)
# Sentinel close to the maximum representable timestamp.
_END_OF_TIME_SECONDS = 9_000_000_000_000


class LogInbox:
    """Landing directory for Parquet files matching ``schemas.LOG_LINE_SCHEMA``.

    Files must arrive in ``file_date`` order. ``files_per_batch`` caps the number of files per micro-batch, read
    in arrival order. Files written together have no defined order, so set it only if each write covers one day.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self._path = path
        self._options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        Folder(spark, path).create()

    def deliver(self, lines: DataFrame) -> None:
        """Append log lines as new Parquet files."""
        lines.select(*LOG_LINE_SCHEMA.names).write.mode("append").parquet(self._path)

    def close(self) -> None:
        """Write an end-of-log marker so that streams finalize their open windows."""
        end_marker = self.spark.range(1, numPartitions=1).select(
            lit(True).alias("end_of_log")
        )
        end_marker.write.mode("append").parquet(self._path)

    def arrivals(self, session: SparkSession | None = None) -> DataFrame:
        """Return the stream of log lines. The end-of-log marker has a null ``line``, so all line filters drop it."""
        return (
            (session or self.spark)
            .readStream.schema(_ARRIVAL_SCHEMA)
            .options(**self._options)
            .parquet(self._path)
        )


def split_on_time_events(
    events: DataFrame, raw_timestamp: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the on-time events with a parsed ``time`` column, and the remaining events unchanged.

    An event is on time if its timestamp can be parsed and falls on its ``file_date`` or the day before.
    """
    parsed_events = with_columns_once(events, time=logged_time(raw_timestamp))
    days_late = datediff("file_date", epoch_seconds_to_date(unix_seconds("time")))
    is_on_time = coalesce(days_late.between(0, 1), lit(False))
    return parsed_events.filter(is_on_time), parsed_events.filter(~is_on_time).drop(
        "time"
    )


def with_log_watermark(on_time_events: DataFrame, log_stream: DataFrame) -> DataFrame:
    """Apply a watermark that never drops on-time events and finalizes all windows when the log is closed.

    A two-day delay is enough: event times in one day's files span two days, and later files never go further back.
    """
    sentinel_time = timestamp_seconds(lit(_END_OF_TIME_SECONDS))
    end_marker = log_stream.filter("end_of_log").select(sentinel_time.alias("time"))
    return (
        on_time_events.unionByName(end_marker, allowMissingColumns=True)
        .withWatermark("time", "2 days")
        .filter(col("time") < sentinel_time)
    )
