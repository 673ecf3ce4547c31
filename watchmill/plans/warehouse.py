"""Queries on the plays-to-catalogue join and the warehouse that stores its result.

Queries that need a warehouse build their own in the shared scratch directory.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from watchmill.functions.numbers import total
from watchmill.jobs.viewing_mart import build_mart
from watchmill.jobs.warehouse_loading import (
    MONTHLY_WAREHOUSE_SCHEMA,
    load_month,
    load_new_months,
    refresh_year,
)
from watchmill.operators import enrichment
from watchmill.operators.audience import get_active_accounts
from watchmill.operators.plays import parse_plays, profile_data_quality
from watchmill.scaling.scratch import checkpoint, new_scratch_path, get_scratch_dir
from watchmill.schemas import MOVIE_SCHEMA, WAREHOUSE_PARTITION_COLUMNS
from watchmill.sources.catalogue_csv import parse_catalogue
from watchmill.sources.erasure import ErasableWarehouse
from watchmill.sources.folders import Folder
from watchmill.sources.tables import (
    read_export_lines,
    read_exported_movies,
    log_lines,
    play_history,
    read_stored_movies,
)
from watchmill.sources.warehouse import Warehouse


def _aggregate_by_partition(
    df: DataFrame, *group_cols: str, also: tuple[Column, ...] = ()
) -> DataFrame:
    return df.groupBy(*group_cols, *WAREHOUSE_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        *also,
        F.sum("duration_watched").alias("total_minutes")
    )


def enriched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged play to every matching movie record in the catalogue export."""
    movies = checkpoint(read_exported_movies(spark, data_dir))
    return enrichment.enrich_log(log_lines(spark, data_dir).select("line"), movies)


def play_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw log and the enriched plays."""
    info_counts = enrichment.aggregate_info_lines(log_lines(spark, data_dir))
    return enrichment.reconcile_join(info_counts, read_exported_movies(spark, data_dir))


def catalogue_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag movie ids whose archived plays are dropped or duplicated by the join, and those with no plays."""
    return enrichment.audit_join(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def play_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archived plays for data quality issues that parsing did not reject."""
    return profile_data_quality(play_history(spark, data_dir))


def warehouse_pruned_read(
    spark: SparkSession, data_dir: str, year: int = 2025, country: str = "ES"
) -> DataFrame:
    """Build the warehouse and read back a single year/country partition."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.replace(
        enrichment.with_year(enriched_plays(spark, data_dir)),
        read_exported_movies(spark, data_dir),
    )
    return warehouse.read_folder(year, country)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log month by month, simulate a retry of the last month, and aggregate the stored rows."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), MONTHLY_WAREHOUSE_SCHEMA
    )
    lines = log_lines(spark, data_dir)
    movies = checkpoint(read_exported_movies(spark, data_dir))
    for last_month in load_new_months(warehouse, lines, movies)[-1:]:
        load_month(warehouse, lines, movies, last_month)
    return _aggregate_by_partition(warehouse.read(), "load_month")


def warehouse_year_refresh(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Load the archived plays, rebuild one year against the latest export, and aggregate the stored rows."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    plays = play_history(spark, data_dir)
    movies = read_stored_movies(spark, data_dir)
    warehouse.replace(
        enrichment.enrich_plays(enrichment.with_year(plays), movies), movies
    )
    refresh_year(warehouse, year, plays, read_exported_movies(spark, data_dir))
    return _aggregate_by_partition(
        warehouse.read(), also=(count_distinct("movie_id").alias("movie_count"),)
    )


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log month by month, compact the warehouse, and report file counts per partition before and after."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    load_new_months(
        warehouse,
        log_lines(spark, data_dir),
        checkpoint(read_exported_movies(spark, data_dir)),
    )
    stats_before = warehouse.compact().select(
        *WAREHOUSE_PARTITION_COLUMNS, col("files").alias("files_before")
    )
    stats_after = _aggregate_by_partition(
        warehouse.read(), "_metadata.file_name"
    ).withColumn("files_after", lit(1))
    metric_cols = ("row_count", "total_minutes", "files_before", "files_after")
    return (
        stats_after.unionByName(stats_before, allowMissingColumns=True)
        .groupBy(*WAREHOUSE_PARTITION_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def warehouse_account_erasure(
    spark: SparkSession,
    data_dir: str,
    active_since: date = date(2025, 2, 1),
    folder: str | None = None,
) -> DataFrame:
    """Load the archived plays, erase those of inactive accounts, and aggregate the erased and remaining rows."""
    warehouse = ErasableWarehouse(Folder(spark, folder or get_scratch_dir(spark)))
    plays = play_history(spark, data_dir)
    movies = read_stored_movies(spark, data_dir)
    warehouse.replace(
        enrichment.enrich_plays(enrichment.with_year(plays), movies), movies
    )
    active_accounts = get_active_accounts(
        parse_plays(log_lines(spark, data_dir).select("line")), plays, active_since
    )
    erasure_stats = warehouse.erase_all_but(checkpoint(active_accounts))
    metric_cols = ("erased_rows", "erased_users", "row_count", "total_minutes")
    return (
        erasure_stats.unionByName(
            _aggregate_by_partition(warehouse.read()), allowMissingColumns=True
        )
        .groupBy(*WAREHOUSE_PARTITION_COLUMNS)
        .agg(*(total(col(name)).alias(name) for name in metric_cols))
    )


def viewing_mart_build(
    spark: SparkSession,
    data_dir: str,
    effective: date = date(2025, 11, 1),
    folder: str | None = None,
) -> DataFrame:
    """Build a fact table of archived and logged plays with a versioned movie dimension, and aggregate by version."""
    plays = play_history(spark, data_dir).unionByName(
        parse_plays(log_lines(spark, data_dir).select("line"))
    )
    export = parse_catalogue(read_export_lines(spark, data_dir))
    mart = build_mart(
        plays,
        read_stored_movies(spark, data_dir),
        export,
        effective,
        folder or new_scratch_path(spark, "mart"),
    )
    return mart.verified_totals().select(
        "movie_id",
        "version",
        "movie_key",
        *MOVIE_SCHEMA.names[1:],
        "plays",
        "total_minutes"
    )
