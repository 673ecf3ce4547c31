"""Sampling helpers for detecting hot keys, which have too many rows for one task.

A sample only affects how work is distributed. Query results do not depend on its contents.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, floor, min_by, rand, struct

SAMPLE_RATE_SETTING = "spark.watchmill.skewSampleRate"
DEFAULT_SAMPLE_RATE = 0.001

# Number of sampled rows per slice when splitting a hot key.
SAMPLES_PER_SLICE = 16
SLICES_PER_TASK = 4
MAX_SLICES = 8_192


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def sample_rows(df: DataFrame) -> DataFrame:
    """Return a small random sample of ``df``. At the default rate the minimum slice size is roughly 16,000 rows."""
    rate = float(
        df.sparkSession.conf.get(SAMPLE_RATE_SETTING, str(DEFAULT_SAMPLE_RATE))
    )
    return df.sample(fraction=rate, seed=17)


def collect_sample(sample: DataFrame) -> list[Row]:
    """Collect at most ``MAX_SLICES * SAMPLES_PER_SLICE`` uniformly sampled rows in one pass.

    Rows are randomly assigned to a fixed number of buckets and one row is kept per bucket, so the input size
    does not need to be known.
    """
    num_slices = min(SLICES_PER_TASK * parallelism(sample.sparkSession), MAX_SLICES)
    randomized = sample.select(struct("*").alias("row"), rand(seed=4_001).alias("lot"))
    bucket = floor(col("lot") * (num_slices * SAMPLES_PER_SLICE))
    return (
        randomized.groupBy(bucket)
        .agg(min_by("row", "lot").alias("row"))
        .select("row.*")
        .collect()
    )
