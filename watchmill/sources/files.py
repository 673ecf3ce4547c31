"""Readers and writers for plain text and Parquet directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    length,
    monotonically_increasing_id,
    substring_index,
)

from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import materialize_as_parquet
from watchmill.scaling.windows import with_running


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files as one ``line`` per row. By default, LF, CR and CRLF are all line separators."""
    return spark.read.text(path, lineSep=line_sep).select(col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id`` and ``line``, numbered from 1 across all files in path order.

    Only the per-split line counts are sorted. Each line's number is derived from its offset in its input split.
    """
    split_keys = ["file_path", "file_block_start"]
    position_cols = [
        *(f"_metadata.{name}" for name in split_keys),
        monotonically_increasing_id().alias("serial"),
    ]
    lines_df = materialize_as_parquet(
        read_lines(spark, path).select("line", *position_cols), "lines"
    )
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    offsets_df = with_running(
        splits_df, None, split_keys, sums={"last_line_id": col("lines")}
    )
    line_id = col("last_line_id") - (col("last_serial") - col("serial"))
    return lookup_join(lines_df, offsets_df, split_keys).select(
        line_id.alias("line_id"), "line"
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new directory of text files."""
    lines_df.select("line").write.text(path)


def write_error_counts(counts_df: DataFrame, path: str) -> None:
    """Write one unquoted ``code,count`` line per error code, overwriting existing output."""
    counts_df.select(concat_ws(",", "code", "error_count")).write.mode(
        "overwrite"
    ).text(path)


def read_error_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``code,count`` lines, splitting on the last comma because a code may contain commas."""
    count = substring_index("line", ",", -1)
    return read_lines(spark, path, "\n").select(
        left("line", length("line") - length(count) - 1).alias("code"),
        count.cast("bigint").alias("error_count"),
        col("line").alias("output_line"),
    )


def write_and_read_parquet(
    df: DataFrame, path: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to a new path, partitioned by the ``folders`` columns, and read it back."""
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
