"""Streaming jobs that sessionize plays and count binge plays per user, in event-time order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    make_interval,
    max_by,
    session_window,
    struct,
    substring,
    timestamp_seconds,
    try_subtract,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from watchmill.functions.times import SECONDS_PER_MINUTE, logged_second
from watchmill.operators.binge import PLAY_ORDER, is_binge_gap, with_gaps
from watchmill.operators.plays import parse_plays
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint
from watchmill.schemas import PLAY_SCHEMA
from watchmill.sources.partitioned import PartitionedTable
from watchmill.streaming.base import (
    NOT_ON_TIME,
    LogStream,
    OnTimeLogStream,
    format_batch_name,
)
from watchmill.streaming.inbox import LogInbox, split_on_time_events, with_log_watermark
from watchmill.streaming.periods import DAY_CHARS, MONTH_CHARS, get_period_partition
from watchmill.streaming.update_table import UpsertTable

VISIT_IDLE_MINUTES = 20
# Safe cap on the session gap: logged years have four digits, so a visit this long covers every later play.
_CALENDAR_MINUTES = 10_000 * 366 * 24 * 60
_MAX_TIMESTAMP_SECONDS = (2**63 - 1) // 10**6


class UserVisits(OnTimeLogStream):
    """Sessionizes each user's plays into visits that end after 20 minutes without playback.

    Overlapping plays share a visit regardless of length, and negative durations count as 0. ``visit_end`` is
    null on timestamp overflow, and ``watched_minutes`` is null on bigint overflow.
    """

    # Merging sessions before the shuffle limits each task to 72 visits per user per day, even for hot keys.
    # State grows with the number of users, so keep it off-heap in RocksDB.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def _appended(self, log_stream: DataFrame) -> dict[str, DataFrame]:
        on_time, not_on_time = split_on_time_events(
            parse_plays(log_stream), col("timestamp")
        )
        plays = on_time.select(
            "user_id", "time", greatest("duration_watched", lit(0)).alias("minutes")
        )
        gap_minutes = least("minutes", lit(_CALENDAR_MINUTES)) + VISIT_IDLE_MINUTES
        # Spark merges adjacent sessions; subtract a second so a pause of exactly 20 minutes starts a new visit.
        gap_duration = make_interval(secs=gap_minutes * SECONDS_PER_MINUTE - 1)
        minutes = col("minutes").cast("decimal(20,0)")
        last_end = F.max("end").try_cast("bigint")
        visits = (
            with_log_watermark(plays, log_stream)
            .withColumn("end", unix_seconds("time") + minutes * SECONDS_PER_MINUTE)
            .groupBy("user_id", session_window("time", gap_duration))
            .agg(
                timestamp_seconds(
                    when(last_end <= _MAX_TIMESTAMP_SECONDS, last_end)
                ).alias("visit_end"),
                count("*").alias("plays"),
                F.sum(minutes).try_cast("bigint").alias("watched_minutes"),
            )
            .withColumn("visit_start", col("session_window.start"))
            .select("user_id", "visit_start", "visit_end", "plays", "watched_minutes")
        )
        return {"visits": visits, NOT_ON_TIME: not_on_time}

    def result(self) -> DataFrame:
        """Return the finalized visits. Once the log is closed, this includes every visit."""
        return self._read("visits")


_USER_PERIOD_KEYS = ["user_id", "stretch"]
_SUMMARY_COLUMNS = [
    "first_timestamp",
    "last_end",
    "binge_count",
    "last_binge_timestamp",
]


def _build_daily_summaries(plays: DataFrame) -> DataFrame:
    is_same_day_binge = col("is_binge") & (
        substring("prev_timestamp", 1, DAY_CHARS) == col("stretch")
    )
    return (
        with_gaps(plays)
        .groupBy(*_USER_PERIOD_KEYS)
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            max_by("end_time_seconds", struct(*PLAY_ORDER)).alias("last_end"),
            count_if(is_same_day_binge).alias("binge_count"),
            F.max(when(is_same_day_binge, col("timestamp"))).alias(
                "last_binge_timestamp"
            ),
        )
    )


def _merge_summaries(summaries: DataFrame, group_keys: list[str]) -> DataFrame:
    """Roll up consecutive period summaries by ``group_keys``, including binges that cross a period boundary."""
    first_timestamp = col("first_timestamp")
    previous_end = lag("last_end").over(
        Window.partitionBy(*group_keys).orderBy(first_timestamp)
    )
    boundary_binge_timestamp = when(
        is_binge_gap(try_subtract(logged_second(first_timestamp), previous_end)),
        first_timestamp,
    )
    return (
        summaries.withColumn("opening_binge", boundary_binge_timestamp)
        .groupBy(*group_keys)
        .agg(
            F.min(first_timestamp).alias("first_timestamp"),
            max_by("last_end", first_timestamp).alias("last_end"),
            (F.sum("binge_count") + count("opening_binge")).alias("binge_count"),
            F.max(greatest("last_binge_timestamp", "opening_binge")).alias(
                "last_binge_timestamp"
            ),
        )
    )


def _read_affected_periods(table: PartitionedTable, incoming: DataFrame) -> DataFrame:
    """Return stored rows matching the user and period keys in ``incoming``, scanning only the affected partitions."""
    return lookup_join(
        table.read_folders_of(incoming),
        incoming.select(*_USER_PERIOD_KEYS),
        _USER_PERIOD_KEYS,
        "left_semi",
    )


class BingeCounts(LogStream):
    """Maintains each user's binge count, correcting it when a late play falls between two existing plays.

    Plays can arrive arbitrarily late, so the full history is retained. Each user's plays are grouped into periods by
    timestamp prefix (the ``stretch`` column), which are contiguous in sort order even for malformed timestamps.
    A period is summarized by its first start, its last end and the binges within it. Each micro-batch sorts plays
    for the affected days only, rolls up daily summaries for the affected months, and then rolls up monthly
    summaries for the affected users.
    """

    def __init__(self, inbox: LogInbox, base_path: str):
        super().__init__(inbox, base_path)
        binge_ddl = "binge_count bigint, last_binge_timestamp string"
        summary_ddl = f"user_id bigint, stretch string, first_timestamp string, last_end bigint, {binge_ddl}"
        stored_play_schema = StructType(
            [*PLAY_SCHEMA, *StructType.fromDDL("stretch string, day string")]
        )
        daily_summary_schema = StructType.fromDDL(
            f"{summary_ddl}, day string, batch_id bigint, month string"
        )
        self._plays = PartitionedTable(
            self.spark, self.path("plays"), stored_play_schema, ["day"]
        )
        self._days = PartitionedTable(
            self.spark, self.path("days"), daily_summary_schema, ["month"]
        )
        self._months = UpsertTable(
            self.spark, self.path("months"), summary_ddl, _USER_PERIOD_KEYS
        )
        self._counts = UpsertTable(
            self.spark,
            self.path("binge_counts"),
            f"user_id bigint, {binge_ddl}",
            ["user_id"],
        )

    def _writers(self, log_stream: DataFrame) -> dict[str, DataStreamWriter]:
        day_columns = {
            "stretch": substring("timestamp", 1, DAY_CHARS),
            "day": get_period_partition("timestamp", DAY_CHARS),
        }
        plays = parse_plays(log_stream.select("line")).withColumns(day_columns)
        return {"binge_counts": plays.writeStream.foreachBatch(self._take_batch)}

    def _take_batch(self, plays: DataFrame, batch_id: int) -> None:
        plays = checkpoint(plays)
        self._plays.add_delivery(format_batch_name(batch_id), plays)

        daily_summaries = _build_daily_summaries(
            checkpoint(_read_affected_periods(self._plays, plays))
        ).withColumnRenamed("stretch", "day")
        month_columns = {
            "stretch": substring("day", 1, MONTH_CHARS),
            "month": get_period_partition("day", MONTH_CHARS),
        }
        daily_summaries = checkpoint(
            daily_summaries.withColumns(
                {**month_columns, "batch_id": lit(batch_id).cast("bigint")}
            )
        )
        self._days.add_delivery(format_batch_name(batch_id), daily_summaries)

        latest_exprs = (
            max_by(name, "batch_id").alias(name) for name in _SUMMARY_COLUMNS
        )
        latest_summaries = (
            _read_affected_periods(self._days, daily_summaries)
            .groupBy(*_USER_PERIOD_KEYS, "day")
            .agg(*latest_exprs)
        )
        self._months.update(
            _merge_summaries(latest_summaries, _USER_PERIOD_KEYS), batch_id
        )
        self._counts.update(
            _merge_summaries(
                self._months.read_matching(daily_summaries.select("user_id")),
                ["user_id"],
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the current counts for users with at least one binge play."""
        return self._counts.read().filter(col("binge_count") > 0)
