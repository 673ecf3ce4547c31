"""A keyed Parquet table that supports upserts from streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from watchmill.scaling.joins import lookup_join
from watchmill.sources.folders import Folder, WorkDirectory
from watchmill.streaming.base import format_batch_name

_WRITTEN_MARKER = "WRITTEN"
_FULL_SNAPSHOT_MARKER = "WHOLE"


class UpsertTable:
    """Merge-on-read table: each batch writes only its changed rows, and reads return the latest row per key.

    Every ``fold_every`` batches the table is compacted into a full snapshot, so a read never merges more than
    that many batch directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_columns: Sequence[str],
        fold_every: int = 16,
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self._keys = key_columns
        self._fold_every = fold_every

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes. Replaying a batch is a no-op."""
        active_batches = self._live_batches()
        prefix = f"{format_batch_name(batch_id)}-"
        if any(batch_dir.name.startswith(prefix) for batch_dir in active_batches):
            return
        should_compact = len(active_batches) >= self._fold_every
        version_columns = {"batch_id": lit(batch_id)}
        if should_compact:
            changes = self._latest(
                self._scan(active_batches).unionByName(
                    changes.withColumns(version_columns)
                )
            )
        batch_dir = WorkDirectory(self._root, prefix)
        changes.withColumns(version_columns).to(self._schema).write.mode(
            "append"
        ).parquet(batch_dir.path)
        if should_compact:
            batch_dir.mark(_FULL_SNAPSHOT_MARKER)
        batch_dir.mark(_WRITTEN_MARKER)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._scan(self._live_batches()))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys_df``, which contains a subset of the key columns.

        Rows are filtered before versions are merged, so looking up a few keys scans the table without shuffling it.
        """
        return self._latest(
            lookup_join(
                self._scan(self._live_batches()), keys_df, keys_df.columns, "left_semi"
            )
        )

    def _live_batches(self) -> list[Folder]:
        active_batches = []
        for batch_dir in reversed(self._root.subfolders()):
            if batch_dir.is_marked(_WRITTEN_MARKER):
                active_batches.append(batch_dir)
                if batch_dir.is_marked(_FULL_SNAPSHOT_MARKER):
                    break
        return active_batches

    def _scan(self, batch_dirs: list[Folder]) -> DataFrame:
        if not batch_dirs:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(batch_dir.path for batch_dir in batch_dirs)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._schema.names if name not in (*self._keys, "batch_id")
        ]
        return df.groupBy(*self._keys).agg(
            *(max_by(name, "batch_id").alias(name) for name in value_columns)
        )
