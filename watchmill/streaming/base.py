"""Base classes for log streaming jobs: query startup, incremental catch-up and archive backfill."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from watchmill.session import clone_session
from watchmill.streaming.inbox import LogInbox

NOT_ON_TIME = "not_on_time"
LINES_PER_DELIVERY = 1_000_000_000


def format_batch_name(batch_id: int) -> str:
    """Return the output name for a micro-batch, zero-padded so that names sort in batch order."""
    return f"{batch_id:012d}"


def _await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise its error."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def split_into_date_ranges(
    lines_per_day: Mapping[date, int], max_lines: float
) -> list[tuple[date, date]]:
    """Group days into consecutive inclusive ranges of at most ``max_lines`` lines. A larger day gets its own range."""
    date_ranges, remaining_capacity = [], 0
    for day, line_count in sorted(lines_per_day.items()):
        if line_count <= remaining_capacity:
            date_ranges[-1], remaining_capacity = (
                date_ranges[-1][0],
                day,
            ), remaining_capacity - line_count
        else:
            date_ranges.append((day, day))
            remaining_capacity = max_lines - line_count
    return date_ranges


class LogStream(ABC):
    """A streaming job that stores its checkpoints and tables in ``base_dir``.

    A new instance on the same directory resumes from the last checkpoint. Every sink is transactional or
    idempotent, so a retried batch neither loses nor duplicates rows.
    """

    settings: Mapping[str, str] = {}

    def __init__(self, inbox: LogInbox, base_dir: str):
        self.inbox = inbox
        self.spark = inbox.spark
        self._folder = base_dir.rstrip("/")

    @abstractmethod
    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self._folder}/{name}"

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job's queries with a trigger such as ``processingTime="5 minutes"``."""
        writers = self._writers(
            self.inbox.arrivals(clone_session(self.spark, self.settings))
        )
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", self.path(f"checkpoints/{name}"))
            .start()
            for name, writer in writers.items()
        ]

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        _await_queries(self.start(availableNow=True))

    def follow(self, interval: str) -> None:
        """Process new files at an ``interval`` such as ``5 minutes``, until the job is stopped or fails."""
        _await_queries(self.start(processingTime=interval))

    def replay(
        self,
        lines_df: DataFrame,
        max_lines: int = LINES_PER_DELIVERY,
        max_fraction: float = 0.4,
    ) -> DataFrame:
        """Backfill from the archived lines in ``lines_df``, close the log, and return the result.

        Whole days are delivered in order, at most ``max_lines`` lines and ``max_fraction`` of the log at a time.
        The job runs to completion once per delivery.
        """
        lines_per_day = dict(lines_df.groupBy("file_date").count().collect())
        date_ranges = split_into_date_ranges(
            lines_per_day, min(max_lines, max_fraction * sum(lines_per_day.values()))
        )
        for index, (start_date, end_date) in enumerate(date_ranges):
            if index:
                self.catch_up()
            self.inbox.deliver(
                lines_df.filter(col("file_date").between(start_date, end_date))
            )
        self.inbox.close()
        self.catch_up()
        return self.result()


class OnTimeLogStream(LogStream):
    """A stream that processes only on-time events, so it can finalize windows and evict their state."""

    @abstractmethod
    def _appended(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        """Return the DataFrames to append to Parquet sinks, keyed by table name. Must include ``NOT_ON_TIME``."""

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            name: df.drop("end_of_log")
            .writeStream.format("parquet")
            .option("path", self.path(name))
            for name, df in self._appended(stream_df).items()
        }

    def _read(self, table_name: str) -> DataFrame:
        """Read an append-only table with an explicit schema, since it may not have any files yet."""
        schema = (
            self._appended(self.inbox.arrivals())[table_name].drop("end_of_log").schema
        )
        return self.spark.read.schema(schema).parquet(self.path(table_name))

    def not_on_time(self) -> DataFrame:
        """Return the events excluded for arriving late or early, or for lacking a parsable timestamp."""
        return self._read(NOT_ON_TIME)
