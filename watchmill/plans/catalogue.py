"""Queries for movie catalogue data quality and for upserting a new export."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.jobs.catalogue_update import upsert_export
from watchmill.operators import catalogue
from watchmill.scaling.scratch import new_scratch_path
from watchmill.sources.catalogue_csv import get_malformed_lines, parse_catalogue
from watchmill.sources.files import write_and_read_parquet
from watchmill.sources.snapshots import SnapshotTable
from watchmill.sources.tables import (
    read_export_lines,
    read_exported_movies,
    read_stored_movies,
)


def catalogue_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV export and return the well-formed records with their line IDs."""
    return parse_catalogue(read_export_lines(spark, data_dir))


def catalogue_csv_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write malformed export lines to quarantine and return them with their rejection reasons."""
    malformed = get_malformed_lines(read_export_lines(spark, data_dir))
    return write_and_read_parquet(
        malformed,
        folder or new_scratch_path(spark, "catalogue-quarantine"),
        folders=["reason"],
    )


def catalogue_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per export column, before and after casting prices to numeric."""
    return catalogue.profile_nulls(read_exported_movies(spark, data_dir))


def catalogue_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's total, unique and duplicate records, and its conflicting IDs."""
    return catalogue.profile_duplicates(read_exported_movies(spark, data_dir))


def catalogue_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column for distinct values, space padding, maximum length and most frequent value."""
    return catalogue.profile_values(read_exported_movies(spark, data_dir))


def movies_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated export with numeric prices."""
    return catalogue.deduplicate_movies(read_exported_movies(spark, data_dir))


def price_sum_exact_vs_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored prices by country using both exact decimal and floating-point arithmetic."""
    return catalogue.sum_prices(read_stored_movies(spark, data_dir), "country")


def catalogue_relisted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies listed under multiple IDs in the stored catalogue."""
    return catalogue.find_relisted_titles(read_stored_movies(spark, data_dir))


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff of the stored values the export would overwrite, for review before merging."""
    return catalogue.get_field_changes(
        read_stored_movies(spark, data_dir), catalogue_csv_load(spark, data_dir)
    )


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into a scratch copy of the stored catalogue and return each row with its merge action."""
    scratch_dir = new_scratch_path(spark, "catalogue")
    table = SnapshotTable(spark, f"{scratch_dir}/movies")
    table.publish(read_stored_movies(spark, data_dir))
    return upsert_export(
        table,
        catalogue_csv_load(spark, data_dir),
        SnapshotTable(spark, f"{scratch_dir}/no_id"),
    )
