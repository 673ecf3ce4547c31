"""Streaming jobs that monitor errors in the log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    lit,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from watchmill.functions import log_fields
from watchmill.functions.numbers import percentage
from watchmill.functions.times import epoch_seconds_to_date
from watchmill.operators.errors import (
    FAILED_START_SECONDS,
    parse_error_events,
    failed_starts,
)
from watchmill.operators.logs import error_lines, valid_lines
from watchmill.operators.plays import parse_plays
from watchmill.scaling.scratch import checkpoint
from watchmill.sources.partitioned import PartitionedTable
from watchmill.sources.snapshots import SnapshotTable
from watchmill.streaming.base import (
    NOT_ON_TIME,
    LogStream,
    OnTimeLogStream,
    format_batch_name,
)
from watchmill.streaming.inbox import LogInbox, split_on_time_events, with_log_watermark


class ErrorCounts(LogStream):
    """Publishes the count and first and last seen dates of each error code after every micro-batch."""

    def __init__(self, inbox: LogInbox, base_path: str):
        super().__init__(inbox, base_path)
        self._counts = SnapshotTable(self.spark, self.path("error_counts"))

    @staticmethod
    def _counted(log_stream: DataFrame) -> DataFrame:
        error_code = log_fields.error_code(log_fields.message(col("line")))
        return (
            error_lines(log_stream)
            .groupBy(error_code.alias("code"))
            .agg(
                count("*").alias("error_count"),
                F.min("file_date").alias("first_date"),
                F.max("file_date").alias("last_date"),
            )
        )

    def _writers(self, log_stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self._counted(log_stream).writeStream.outputMode("complete")
        return {
            "error_counts": writer.foreachBatch(
                lambda counts, _: self._counts.publish(counts)
            )
        }

    def result(self) -> DataFrame:
        """Return the error counts as of the latest micro-batch."""
        if self._counts.exists():
            return self._counts.read()
        return self.spark.createDataFrame(
            [], self._counted(self.inbox.arrivals()).schema
        )


class OverloadAlerts(OnTimeLogStream):
    """Emits an alert for each 10-minute tumbling window with a high rate of errors mentioning 503.

    A window needs at least ``min_errors`` such errors, and at least one per ``max_lines_per_error`` valid lines.
    An alert is written once its window can receive no more on-time lines, so it is never updated.
    """

    def __init__(
        self,
        inbox: LogInbox,
        base_path: str,
        min_errors: int = 3,
        max_lines_per_error: int = 5,
    ):
        super().__init__(inbox, base_path)
        self._min_errors = min_errors
        self._one_in = max_lines_per_error

    def _appended(self, log_stream: DataFrame) -> dict[str, DataFrame]:
        line = col("line")
        error_count = col("lines_503")
        line_count = col("valid_lines")
        message = log_fields.message(line)
        on_time, not_on_time = split_on_time_events(
            valid_lines(log_stream), log_fields.time_field(message)
        )
        is_503_error = log_fields.is_error(line) & log_fields.mentions_503(message)
        alerts = (
            with_log_watermark(
                on_time.select("time", is_503_error.alias("hit")), log_stream
            )
            .groupBy(window("time", "10 minutes"))
            .agg(count("*").alias("valid_lines"), count_if("hit").alias("lines_503"))
            .filter(
                (error_count >= self._min_errors)
                & (error_count * self._one_in >= line_count)
            )
            .select(col("window.start").alias("window_start"), line_count, error_count)
            .withColumn("pct_503", percentage(error_count, line_count))
        )
        return {"alerts": alerts, NOT_ON_TIME: not_on_time}

    def result(self) -> DataFrame:
        """Return the alerts for all finalized windows."""
        return self._read("alerts")


class FailedStarts(OnTimeLogStream):
    """Flags plays whose user hit an error within two minutes of the start, regardless of arrival order.

    A stream-stream join would hold all of a user's plays and errors under one state key and compare every pair.
    Instead, events are staged in a table partitioned by day. Once a day can receive no more on-time lines, its
    plays are processed exactly once by the batch operator ``failed_starts``.
    """

    def __init__(self, inbox: LogInbox, base_path: str):
        super().__init__(inbox, base_path)
        play_ddl = "line_id bigint, user_id bigint, movie_id bigint"
        staging_schema = StructType.fromDDL(f"{play_ddl}, time timestamp, day date")
        flagged_schema = StructType.fromDDL(
            f"{play_ddl}, error_count bigint, first_error_seconds bigint"
        )
        self._waiting = PartitionedTable(
            self.spark, self.path("events"), staging_schema, ["day"]
        )
        self._flagged = PartitionedTable(
            self.spark, self.path("failed_starts"), flagged_schema, []
        )
        self._flagged.create()

    @staticmethod
    def _events(log_stream: DataFrame) -> list[DataFrame]:
        """Parse plays and errors into ``[on_time, not_on_time]``. Errors have a null ``movie_id``."""
        raw_timestamp = log_fields.time_field(log_fields.message(col("line")))
        return [
            parse_plays(lines).unionByName(
                parse_error_events(lines), allowMissingColumns=True
            )
            for lines in split_on_time_events(
                log_stream.withColumn("text", col("line")), raw_timestamp
            )
        ]

    def _appended(self, log_stream: DataFrame) -> dict[str, DataFrame]:
        _, not_on_time = self._events(log_stream)
        return {
            NOT_ON_TIME: not_on_time.select(
                "line_id", "file_date", col("text").alias("line")
            )
        }

    def _writers(self, log_stream: DataFrame) -> dict[str, DataStreamWriter]:
        on_time, _ = self._events(log_stream)
        valid_events = on_time.dropna(subset="user_id").select(
            "line_id", "file_date", "user_id", "movie_id", "time"
        )
        end_marker = log_stream.filter("end_of_log").select("end_of_log")
        writer = valid_events.unionByName(
            end_marker, allowMissingColumns=True
        ).writeStream.foreachBatch(self._take_batch)
        return {"failed_starts": writer, **super()._writers(log_stream)}

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        # Partition each play by the last day on which a matching error could occur.
        offset_seconds = when(
            col("movie_id").isNotNull(), FAILED_START_SECONDS
        ).otherwise(0)
        events = batch_df.filter(col("time").isNotNull()).withColumn(
            "day", epoch_seconds_to_date(unix_seconds("time") + offset_seconds)
        )
        self._waiting.add_delivery(format_batch_name(batch_id), events)

        max_file_date, is_log_closed = batch_df.agg(
            F.max("file_date"), bool_or("end_of_log")
        ).first()
        if is_log_closed:
            self._settle_before(date.max)
        elif max_file_date:
            self._settle_before(max_file_date - timedelta(days=1))

    def _settle_before(self, cutoff_date: date) -> None:
        """Finalize days before ``cutoff_date``. Deliveries are named by cutoff, so the latest is the resume point."""
        if self._flagged.is_loaded(cutoff_date.isoformat()):
            return
        previous_cutoff = lit(
            max(self._flagged.loaded_deliveries(), default=date.min.isoformat())
        ).cast("date")
        day = col("day")
        is_play = col("movie_id").isNotNull()
        ready_events = self._waiting.read().filter(day < lit(cutoff_date))
        plays = ready_events.filter(is_play & (day >= previous_cutoff)).withColumn(
            "start", unix_seconds("time")
        )
        errors = ready_events.filter(
            ~is_play & (day >= date_sub(previous_cutoff, 1))
        ).withColumnRenamed("time", "error_time")
        self._flagged.add_delivery(
            cutoff_date.isoformat(), failed_starts(plays, errors)
        )

    def result(self) -> DataFrame:
        """Return the flagged plays for all finalized days."""
        return self._flagged.read()
