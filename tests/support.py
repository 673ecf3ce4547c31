"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchmill.scaling.sampling import SAMPLE_RATE_SETTING
from watchmill.schemas import MOVIE_SCHEMA, PLAY_SCHEMA

TABLE_NAMES = ("server_logs", "movies_csv", "play_history", "movies")

# Force small inputs through the large-table code paths: no broadcast joins, and only a few rows per slice.
LARGE_TABLE_CONF = {
    SAMPLE_RATE_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a specific step."""


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from rows. Using Arrow avoids starting Python workers for each subsequent action."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def create_lines_df(spark, *lines):
    return create_df(spark, "line_id bigint, line string", enumerate(lines, start=1))


def create_plays_df(spark, *plays):
    return create_df(spark, PLAY_SCHEMA, plays)


def create_movies_df(spark, *movies):
    """Create a movies DataFrame, filling omitted trailing fields with nulls."""
    return create_df(spark, MOVIE_SCHEMA, movies)


def play_line(user, movie, minutes, timestamp) -> str:
    return f"[INFO] {timestamp}|User:{user}|Play:Movie_{movie}|Dur:{minutes}"


def error_line(user, code, timestamp) -> str:
    return f"[ERROR] {timestamp}|User:{user}|Code:{code}"


def list_data_files(table_dir: Path) -> set[Path]:
    """Return the relative paths of the table's Parquet files, skipping top-level ``_`` entries that engines ignore."""
    relative_paths = (
        path.relative_to(table_dir) for path in table_dir.rglob("*.parquet")
    )
    return {path for path in relative_paths if not path.parts[0].startswith("_")}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class TaskMetrics(NamedTuple):
    shuffled_rows: int
    driver_bytes: int
    task_memory: int


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> TaskMetrics:
    """Run ``action`` and return its total shuffled rows, total bytes sent to the driver and peak per-task memory."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_lists = [store.taskList(stage_id, 0, 10_000) for stage_id in stage_ids]
    optional_metrics = [
        tasks.apply(n).taskMetrics()
        for tasks in task_lists
        for n in range(tasks.size())
    ]
    task_metrics = [
        metrics.get() for metrics in optional_metrics if metrics.isDefined()
    ]
    return TaskMetrics(
        sum(metrics.shuffleWriteMetrics().recordsWritten() for metrics in task_metrics),
        sum(metrics.resultSize() for metrics in task_metrics),
        max(metrics.peakExecutionMemory() for metrics in task_metrics),
    )


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL with the archive tables and ``extra_tables`` registered as views by name."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def _normalised_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "time" if pa.types.is_timestamp(field.type) else str(field.type))
        for field in table.schema
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    assert _normalised_schema(actual) == _normalised_schema(
        expected
    ), f"{_normalised_schema(actual)} instead of {_normalised_schema(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))
