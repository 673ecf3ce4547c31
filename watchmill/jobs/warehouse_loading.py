"""Load the warehouse through a full rebuild, incremental deliveries or a single-year refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, last_day, lit, trunc
from pyspark.sql.types import StringType, StructField, StructType

from watchmill.functions.times import format_month
from watchmill.jobs.context import JobContext
from watchmill.operators.enrichment import enrich_log, enrich_plays, with_year
from watchmill.scaling.scratch import checkpoint
from watchmill.schemas import WAREHOUSE_SCHEMA
from watchmill.sources.warehouse import Warehouse

MONTHLY_WAREHOUSE_SCHEMA = StructType(
    [StructField("load_month", StringType()), *WAREHOUSE_SCHEMA]
)


def run(context: JobContext) -> DataFrame:
    """Rebuild the warehouse from the log and the catalogue, and return the stored table."""
    warehouse = Warehouse(context.spark, context.output_path("warehouse"))
    movies = checkpoint(context.movies())
    warehouse.replace(with_year(enrich_log(context.log_lines(), movies)), movies)
    stored_plays = warehouse.read()
    # Counting stored rows reads only the Parquet footers, whereas counting the join would parse the log again.
    context.report.figure("joined_rows", stored_plays.count())
    context.report.preview("Enriched plays", stored_plays, 5)
    return stored_plays


def load_delivery(
    warehouse: Warehouse, delivery_id: str, lines: DataFrame, movies: DataFrame
) -> bool:
    """Append the plays in ``lines`` unless ``delivery_id`` is already loaded. Return whether they were added."""
    if warehouse.is_loaded(delivery_id):
        return False
    return warehouse.add_delivery(delivery_id, with_year(enrich_log(lines, movies)))


def refresh_year(
    warehouse: Warehouse, year: int, plays: DataFrame, movies: DataFrame
) -> None:
    """Rebuild one year's partition using the ``movies`` catalogue. ``plays`` must include all plays for that year."""
    year_plays = with_year(plays).filter(col("year") == year)
    movies = checkpoint(movies)
    warehouse.replace_year(year, enrich_plays(year_plays, movies), movies)


def list_delivery_months(lines: DataFrame) -> list[str]:
    """Return the months (``yyyy-MM``) in which log files arrived, oldest first."""
    months = lines.select(trunc("file_date", "month").alias("first_day")).distinct()
    return sorted(
        row.month
        for row in months.select(
            format_month(col("first_day")).alias("month")
        ).collect()
    )


def load_month(
    warehouse: Warehouse, lines: DataFrame, movies: DataFrame, month: str
) -> bool:
    """Append the plays from one month's log files unless already loaded. Return whether they were added."""
    month_start = lit(f"{month}-01").cast("date")
    month_lines = lines.filter(
        col("file_date").between(month_start, last_day(month_start))
    ).select("line")
    return load_delivery(
        warehouse, month, month_lines.withColumn("load_month", lit(month)), movies
    )


def load_new_months(
    warehouse: Warehouse, lines: DataFrame, movies: DataFrame
) -> list[str]:
    """Load and return the months not yet in the warehouse. ``lines`` must contain only complete months."""
    warehouse.create()
    return [
        month
        for month in list_delivery_months(lines)
        if load_month(warehouse, lines, movies, month)
    ]
