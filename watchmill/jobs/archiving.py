"""Ingest raw files into the archive tables used by the built-in queries and streaming jobs."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from watchmill.schemas import LOG_LINE_SCHEMA
from watchmill.sources.files import read_numbered_lines, write_and_read_parquet
from watchmill.sources.partitioned import PartitionedTable
from watchmill.sources.tables import EXPORT_TABLE, LOG_TABLE

# Each day has its own line ID range, so IDs can be assigned without reading other deliveries.
_LINE_IDS_PER_DAY = 10**12


def archive_log(spark: SparkSession, path: str, file_date: date, data_dir: str) -> bool:
    """Archive all log files for one day, skipping days already archived. Return whether they were added."""
    table = PartitionedTable(
        spark, f"{data_dir}/{LOG_TABLE}", LOG_LINE_SCHEMA, folders=[]
    )
    if table.is_loaded(file_date.isoformat()):
        return False
    line_id = col("line_id") + file_date.toordinal() * _LINE_IDS_PER_DAY
    lines = read_numbered_lines(spark, path).withColumns(
        {"line_id": line_id, "file_date": lit(file_date)}
    )
    return table.add_delivery(file_date.isoformat(), lines)


def archive_export(spark: SparkSession, path: str, data_dir: str) -> None:
    """Archive the CSV files of a catalogue export. An existing export is never overwritten."""
    write_and_read_parquet(
        read_numbered_lines(spark, path), f"{data_dir}/{EXPORT_TABLE}"
    )
