"""Streaming jobs that ingest, aggregate and deduplicate plays from the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from watchmill.functions.times import SECONDS_PER_HOUR, start_of_period
from watchmill.operators.catalogue import count_genre_mentions
from watchmill.operators.enrichment import enrich_log, with_year
from watchmill.operators.plays import parse_plays, get_timed_plays
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint
from watchmill.schemas import LOG_LINE_SCHEMA, PLAY_SCHEMA, WAREHOUSE_SCHEMA
from watchmill.sources.partitioned import PartitionedTable
from watchmill.sources.warehouse import Warehouse
from watchmill.streaming.base import LogStream, format_batch_name
from watchmill.streaming.inbox import LogInbox
from watchmill.streaming.periods import DAY_CHARS, get_period_partition
from watchmill.streaming.update_table import UpsertTable


class WarehouseIngest(LogStream):
    """Enriches plays from a static catalogue and appends them to a warehouse, one delivery per micro-batch."""

    def __init__(self, inbox: LogInbox, base_path: str, movies: DataFrame):
        super().__init__(inbox, base_path)
        self._movies = checkpoint(movies)
        schema = StructType([LOG_LINE_SCHEMA["line_id"], *WAREHOUSE_SCHEMA])
        self.warehouse = Warehouse(self.spark, self.path("warehouse"), schema)
        self.warehouse.create()

    def _writers(self, log_stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "warehouse": log_stream.select("line_id", "line").writeStream.foreachBatch(
                self._take_batch
            )
        }

    def _take_batch(self, lines: DataFrame, batch_id: int) -> None:
        self.warehouse.add_delivery(
            format_batch_name(batch_id), with_year(enrich_log(lines, self._movies))
        )

    def result(self) -> DataFrame:
        """Return the warehouse rows, each with the ``line_id`` of its play."""
        return self.warehouse.read()


class GenreWatchTime(LogStream):
    """Aggregates plays and minutes per genre over 24-hour windows that slide every 6 hours.

    Each micro-batch is pre-aggregated by movie and 6-hour bucket before the catalogue join, then added to the stored
    totals. Plays are counted however late they arrive, yet the table stays small: four rows per genre per day,
    regardless of traffic.
    """

    def __init__(self, inbox: LogInbox, base_path: str, movies: DataFrame):
        super().__init__(inbox, base_path)
        self._mentions = checkpoint(count_genre_mentions(movies))
        schema = (
            "window_start timestamp, genre string, plays bigint, total_minutes bigint"
        )
        self._windows = UpsertTable(
            self.spark, self.path("genre_windows"), schema, ["window_start", "genre"]
        )

    def _writers(self, log_stream: DataFrame) -> dict[str, DataStreamWriter]:
        plays = get_timed_plays(parse_plays(log_stream.select("line")))
        return {"genre_windows": plays.writeStream.foreachBatch(self._take_batch)}

    def _take_batch(self, plays: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(self.window_totals(plays))
        combined_totals = self._windows.read_matching(
            batch_totals.select("window_start", "genre")
        ).unionByName(batch_totals)
        sum_exprs = (F.sum(name).alias(name) for name in ("plays", "total_minutes"))
        self._windows.update(
            combined_totals.groupBy("window_start", "genre").agg(*sum_exprs), batch_id
        )

    def window_totals(self, plays: DataFrame) -> DataFrame:
        """Aggregate timestamped ``plays`` into play counts and total minutes per window and genre."""
        time_bucket = timestamp_seconds(
            start_of_period(col("start"), 6 * SECONDS_PER_HOUR)
        ).alias("slot")
        movie_totals = plays.groupBy("movie_id", time_bucket).agg(
            count("*").alias("plays"), F.sum("duration_watched").alias("total_minutes")
        )
        return (
            lookup_join(self._mentions, checkpoint(movie_totals), "movie_id")
            .groupBy(
                window("slot", "24 hours", "6 hours")["start"].alias("window_start"),
                "genre",
            )
            .agg(
                *(
                    F.sum(col("mentions") * col(name)).alias(name)
                    for name in ("plays", "total_minutes")
                )
            )
        )

    def result(self) -> DataFrame:
        """Return the current totals for each window and genre."""
        return self._windows.read()


class DistinctPlays(LogStream):
    """Deduplicates plays, storing each once with the file date on which it was first seen.

    Duplicates can arrive arbitrarily late, so a state store would grow without bound. Instead, each micro-batch is
    deduplicated against the output table, which is partitioned by play date. Only the affected partitions are
    scanned, and a semi join narrows them to the plays in the batch before the anti join.
    """

    def __init__(self, inbox: LogInbox, base_path: str):
        super().__init__(inbox, base_path)
        schema = StructType(
            [*PLAY_SCHEMA, *StructType.fromDDL("first_file_date date, day string")]
        )
        self._plays = PartitionedTable(self.spark, self.path("plays"), schema, ["day"])
        self._plays.create()

    def _writers(self, log_stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "plays": parse_plays(log_stream).writeStream.foreachBatch(self._take_batch)
        }

    def _take_batch(self, plays: DataFrame, batch_id: int) -> None:
        distinct_plays = plays.groupBy(*PLAY_SCHEMA.names).agg(
            F.min("file_date").alias("first_file_date")
        )
        incoming = checkpoint(
            distinct_plays.withColumn(
                "day", get_period_partition("timestamp", DAY_CHARS)
            )
        )
        existing = self._plays.read_folders_of(incoming)
        duplicates = lookup_join(
            existing,
            incoming.select(*PLAY_SCHEMA.names),
            PLAY_SCHEMA.names,
            "left_semi",
        )
        self._plays.add_delivery(
            format_batch_name(batch_id),
            incoming.join(duplicates, PLAY_SCHEMA.names, "left_anti"),
        )

    def result(self) -> DataFrame:
        """Return the distinct plays seen so far."""
        return self._plays.read().drop("day")
