"""Task sizing for stages that hold most of their rows in memory.

An aggregation on nearly unique keys holds an entry for almost every row in its task. Spark sizes tasks by compressed
bytes and plays compress to very few, so these stages first repartition by key to bound the row count per task.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.watchmill.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def compute_task_count(df: DataFrame) -> int:
    """Return the task count needed to bound rows per task, with at least one task per core. Triggers a count."""
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        math.ceil(df.count() / rows_per_task), spark.sparkContext.defaultParallelism
    )
