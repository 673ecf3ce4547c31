"""A partitioned Parquet table with idempotent appends and crash-safe compaction.

The table remains plain Parquet that any engine can read. The delivery log and the backup of an in-progress
compaction are stored alongside the data in underscore-prefixed directories. Concurrent writers are not supported.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from watchmill.scaling.sampling import parallelism
from watchmill.scaling.scratch import checkpoint
from watchmill.sources.folders import Folder, WorkDirectory

ROWS_PER_FILE = 4_000_000

_STAGED_MARKER = "STAGED"
_LOADED_MARKER = "LOADED"
_VERIFIED_MARKER = "VERIFIED"
_APPLIED_MARKER = "APPLIED"


class RowCountMismatchError(RuntimeError):
    """Raised when the per-partition row counts of a rewrite do not match its source."""


def write_balanced_partitions(
    df: DataFrame, target: Folder, folders: Sequence[str], mode: str = "error"
) -> None:
    """Write ``df`` to ``target``, partitioned by ``folders``. A small partition gets one task, a large one several."""
    writer = (
        df.hint("rebalance", *folders)
        .write.partitionBy(*folders)
        .option("partitionOverwriteMode", "static")
    )
    writer.mode(mode).parquet(target.path)


class PartitionedTable:
    """A table partitioned by ``folders``, the last columns of ``schema``. Empty partition values read back as null."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, folders: Sequence[str]
    ):
        self._spark = spark
        self._schema = schema
        self._folders = folders
        self._root = Folder(spark, path)
        self._deliveries = self._root / "_deliveries"
        self._compactions = self._root / "_compactions"

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._root.create()

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._with_safety_copies(self._scan(self._root))

    def read_folders_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` would be written to."""
        return self.read().filter(self._folder_key.isin(list(self._row_counts(df))))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, also clearing its delivery log."""
        write_balanced_partitions(
            df.select(*self._schema.names), self._root, self._folders, "overwrite"
        )

    def is_loaded(self, delivery_id: str) -> bool:
        """Return whether the delivery has been fully loaded."""
        return self._record_of(delivery_id).is_marked(_LOADED_MARKER)

    def loaded_deliveries(self) -> list[str]:
        """Return the IDs of fully loaded deliveries in ascending order."""
        return [
            folder.name
            for folder in self._deliveries.subfolders()
            if folder.is_marked(_LOADED_MARKER)
        ]

    def add_delivery(self, delivery_id: str, df: DataFrame) -> bool:
        """Append ``df`` exactly once under ``delivery_id``. Return False if it was already loaded.

        Rows are staged first and then moved into the table. If staging is interrupted, the next call
        stages them again; if the move is interrupted, it moves the remaining files.
        """
        if self.is_loaded(delivery_id):
            return False
        self._finish_compactions()
        delivery_dir = self._record_of(delivery_id)
        if not self._move_in(delivery_dir):
            staging_dir = WorkDirectory(delivery_dir)
            write_balanced_partitions(
                df.select(*self._schema.names), staging_dir / "rows", self._folders
            )
            staging_dir.mark(_STAGED_MARKER)
            self._move_in(delivery_dir)
            staging_dir.discard()
        return True

    def recover(self) -> None:
        """Complete any compactions and delivery commits left unfinished by an interrupted run."""
        self._finish_compactions()
        for delivery_dir in self._deliveries.subfolders():
            if not delivery_dir.is_marked(_LOADED_MARKER):
                self._move_in(delivery_dir)

    def folder_sizes(self) -> DataFrame:
        """Return a snapshot of each partition's ``row_count`` and number of data ``files``."""
        files_df = (
            self._scan(self._root)
            .groupBy(*self._folders, "_metadata.file_name")
            .count()
        )
        sizes_df = files_df.groupBy(*self._folders).agg(
            F.sum("count").alias("row_count"), count("*").alias("files")
        )
        return checkpoint(sizes_df)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Compact partitions that have more files than needed, and return the sizes before compaction.

        The partitions are first backed up and the backup's row counts are verified. They are then overwritten
        from the backup, which is kept until their counts are verified again. If the run is interrupted in
        between, readers use the backup and the next writer completes the compaction.
        """
        self._finish_compactions()
        sizes_df = self.folder_sizes()
        fragmented_df = sizes_df.filter(
            col("files") > ceil(col("row_count") / rows_per_file)
        )
        expected_counts = dict(
            fragmented_df.select(self._folder_key, "row_count").collect()
        )
        self._rewrite(self._scan(self._root), expected_counts, rows_per_file)
        return sizes_df

    def _rewrite(
        self,
        df: DataFrame,
        expected_counts: dict[str, int],
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Overwrite the partitions in ``expected_counts`` with their rows from ``df``, via a verified backup."""
        if expected_counts:
            compaction_dir = WorkDirectory(self._compactions)
            backup_dir = compaction_dir / "rows"
            df.filter(self._folder_key.isin(list(expected_counts))).write.parquet(
                backup_dir.path
            )
            self._verify(backup_dir, expected_counts)
            compaction_dir.mark(_VERIFIED_MARKER)
            self._rewrite_from(compaction_dir, expected_counts, rows_per_file)
            compaction_dir.discard()

    @property
    def _folder_key(self) -> Column:
        """A non-null partition key. It uses only partition columns, so filtering on it enables partition pruning."""
        return concat_ws(
            "/",
            *(coalesce(col(name).cast("string"), lit("")) for name in self._folders),
        )

    def _record_of(self, delivery_id: str) -> Folder:
        if not re.fullmatch(r"\w[\w.-]*", delivery_id):
            raise ValueError(
                f"{delivery_id!r} cannot name a delivery; use letters, digits, dots and hyphens."
            )
        return self._deliveries / delivery_id

    def _move_in(self, delivery_dir: Folder) -> bool:
        """Commit a delivery from a fully staged attempt. Return False if there is no such attempt."""
        for staging_dir in delivery_dir.subfolders():
            if staging_dir.is_marked(_STAGED_MARKER):
                (staging_dir / "rows").move_data_into(self._root)
                delivery_dir.mark(_LOADED_MARKER)
                return True
        return False

    def _scan(self, folder: Folder) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(folder.path)

    def _row_counts(self, df: DataFrame) -> dict[str, int]:
        """Collect per-partition row counts. The result is smaller than the file listing Spark already holds."""
        return dict(df.groupBy(self._folder_key).count().collect())

    def _verify(self, folder: Folder, expected_counts: dict[str, int]) -> None:
        actual_counts = self._row_counts(
            self._scan(folder).filter(self._folder_key.isin(list(expected_counts)))
        )
        mismatched_keys = sorted(
            key
            for key in expected_counts
            if actual_counts.get(key) != expected_counts[key]
        )
        if mismatched_keys:
            raise RowCountMismatchError(
                f"{folder.path} has the wrong number of rows for {', '.join(mismatched_keys)}."
            )

    def _rewrite_from(
        self,
        compaction_dir: Folder,
        expected_counts: dict[str, int],
        rows_per_file: int,
    ) -> None:
        file_counts = {
            key: math.ceil(n / rows_per_file)
            for key, n in expected_counts.items()
            if n > rows_per_file
        }
        file_count_map = create_map(
            *(lit(x) for pair in file_counts.items() for x in pair)
        ).cast("map<string,int>")
        num_files = coalesce(try_element_at(file_count_map, self._folder_key), lit(1))
        # Hashing a row's position in the backup distributes even duplicate rows and is stable across task retries.
        file_index = pmod(
            xxhash64("_metadata.file_name", "_metadata.row_index"), num_files
        )
        # Assign a partition's files to consecutive tasks, since a task writes only one file per table partition.
        num_tasks = max([parallelism(self._spark), *file_counts.values()])
        task_id = pmod(F.hash(self._folder_key) + file_index, lit(num_tasks)).cast(
            "int"
        )
        backup_df = self._spark.read.parquet((compaction_dir / "rows").path).withColumn(
            "_task", task_id
        )
        writer = backup_df.repartitionById(num_tasks, "_task").drop("_task").write
        writer = writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        writer.mode("overwrite").partitionBy(*self._folders).parquet(self._root.path)
        self._verify(self._root, expected_counts)
        compaction_dir.mark(_APPLIED_MARKER)

    def _unfinished_compactions(self) -> list[Folder]:
        compaction_dirs = self._compactions.subfolders()
        return [
            d
            for d in compaction_dirs
            if d.is_marked(_VERIFIED_MARKER) and not d.is_marked(_APPLIED_MARKER)
        ]

    def _finish_compactions(self) -> None:
        for compaction_dir in self._unfinished_compactions():
            self._rewrite_from(
                compaction_dir,
                self._row_counts(self._scan(compaction_dir / "rows")),
                ROWS_PER_FILE,
            )

    def _with_safety_copies(self, df: DataFrame) -> DataFrame:
        """Read the partitions affected by an interrupted compaction from its backup instead of ``df``."""
        for compaction_dir in self._unfinished_compactions():
            backup_df = self._scan(compaction_dir / "rows")
            df = df.filter(
                ~self._folder_key.isin(list(self._row_counts(backup_df)))
            ).unionByName(backup_df)
        return df
