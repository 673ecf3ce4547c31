"""Queries for recovering data from dirty input and measuring how data quality issues affect the genre ranking."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.operators import repairs
from watchmill.operators.plays import parse_plays, rejected_lines
from watchmill.scaling.scratch import checkpoint
from watchmill.sources.tables import read_exported_movies, log_lines, play_history


def log_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover parseable plays from quarantined lines, keeping each line's rejection reason."""
    return repairs.recover_plays(
        rejected_lines(log_lines(spark, data_dir).drop("file_date"))
    )


def play_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived plays with malformed timestamps, adding a normalized timestamp where possible."""
    return repairs.repair_timestamps(play_history(spark, data_dir))


def catalogue_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each genre and country spelling in the export to its most frequent variant."""
    return repairs.find_spelling_variants(read_exported_movies(spark, data_dir))


def genre_watch_time_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged watch time per genre before and after deduplicating log lines and catalogue listings."""
    movies = checkpoint(read_exported_movies(spark, data_dir))
    return repairs.compute_corrected_genre_minutes(
        parse_plays(log_lines(spark, data_dir)), movies
    )
