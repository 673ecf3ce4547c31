"""Upsert a new export into the stored catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from watchmill.operators.catalogue import merge_export
from watchmill.schemas import MOVIE_SCHEMA
from watchmill.sources.snapshots import SnapshotTable


def upsert_export(
    catalogue: SnapshotTable, export: DataFrame, quarantine: SnapshotTable
) -> DataFrame:
    """Upsert ``export`` into ``catalogue`` and return the new snapshot with the ``action`` taken per movie.

    Rows with a null ID cannot be merged, so they are first written to a new version of ``quarantine``, tagged
    with their ``origin``. If the run is interrupted, the previous catalogue snapshot stays current.
    """
    existing = catalogue.read().select(*MOVIE_SCHEMA.names)
    combined = existing.withColumn("origin", lit("stored")).unionByName(
        export.select(*MOVIE_SCHEMA.names, lit("export").alias("origin"))
    )
    quarantine.publish(combined.filter(col("id").isNull()))
    return catalogue.publish(merge_export(existing, export))
