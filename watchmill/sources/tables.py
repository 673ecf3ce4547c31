"""Readers for the service's four archive tables, each a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.schemas import LOG_LINE_SCHEMA, MOVIE_SCHEMA
from watchmill.sources.catalogue_csv import parse_catalogue

LOG_TABLE = "server_logs.parquet"
EXPORT_TABLE = "movies_csv.parquet"
MOVIE_TABLE = "movies.parquet"
PLAY_TABLE = "play_history.parquet"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw server log as ``line_id``, ``file_date`` (the arrival date) and ``line``."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(f"{data_dir}/{LOG_TABLE}")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest catalogue CSV export as ``line_id`` and ``line``."""
    return spark.read.schema("line_id bigint, line string").parquet(
        f"{data_dir}/{EXPORT_TABLE}"
    )


def read_exported_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed records of the latest export."""
    return parse_catalogue(read_export_lines(spark, data_dir).select("line"))


def read_stored_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue associated with the play history, typed but not cleaned."""
    return spark.read.schema(MOVIE_SCHEMA).parquet(f"{data_dir}/{MOVIE_TABLE}")


def play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived plays with the same columns as plays parsed from the log."""
    schema = (
        "user_id bigint, movie_id bigint, duration_watched bigint, start_time string"
    )
    plays_df = spark.read.schema(schema).parquet(f"{data_dir}/{PLAY_TABLE}")
    return plays_df.withColumnRenamed("start_time", "timestamp")
