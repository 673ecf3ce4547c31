"""Tests that exact distinct viewer counts scale by adding tasks rather than memory per task."""

from pyspark.sql.functions import col, lit, when

from tests.support import collect_task_metrics, create_movies_df, collect_rows
from watchmill.operators.audience import trending_movies
from watchmill.operators.watch_time import rollup_by_year_country
from watchmill.scaling.tasks import ROWS_PER_TASK_SETTING
from watchmill.session import session_settings


def measure_memory_growth(spark, build_report) -> int:
    """Return the growth in peak task memory, in bytes, for 10x the plays, with 25% of plays on one movie."""

    def measure_peak_task_memory(num_plays: int) -> int:
        plays_df = spark.range(num_plays, numPartitions=1).select(
            col("id").alias("user_id"),
            when(col("id") % 4 > 0, col("id") % 100).otherwise(0).alias("movie_id"),
            lit(1).cast("bigint").alias("duration_watched"),
            lit("2025-01-01 00:00:00").alias("timestamp"),
        )
        return collect_task_metrics(
            spark, lambda: collect_rows(build_report(plays_df))
        ).task_memory

    with session_settings(spark, {ROWS_PER_TASK_SETTING: "25000"}):
        return measure_peak_task_memory(500_000) - measure_peak_task_memory(50_000)


def test_rollup_task_memory_stays_bounded_as_plays_grow(spark):
    movies_df = create_movies_df(
        spark, *((movie_id, "", None, None, None, "US") for movie_id in range(100))
    )
    assert (
        measure_memory_growth(
            spark, lambda plays_df: rollup_by_year_country(plays_df, movies_df)
        )
        < 4_000_000
    )


def test_trending_movies_task_memory_stays_bounded_as_plays_grow(spark):
    assert measure_memory_growth(spark, trending_movies) < 4_000_000
