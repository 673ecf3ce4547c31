"""Hard deletion of user accounts from all warehouse files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint
from watchmill.sources.folders import Folder, WorkDirectory
from watchmill.sources.warehouse import Warehouse


class IncompleteErasureError(RuntimeError):
    """Raised when rows that should have been erased are still readable."""


class ErasableWarehouse(Warehouse):
    """A new warehouse under ``parent``. Erasure deletes files, so it is limited to warehouses created by this run."""

    def __init__(self, parent: Folder):
        self.folder = WorkDirectory(parent, "warehouse-")
        super().__init__(parent.spark, self.folder.path)

    def erase_all_but(self, users_df: DataFrame) -> DataFrame:
        """Erase the rows of all users not in ``users_df``, which must contain distinct users.

        Returns ``erased_rows`` and ``erased_users`` for every year and country that was stored. Unaffected partitions
        are left untouched, and the rest are rewritten from a count-verified copy of the retained rows, as in
        ``compact``. An interrupted run therefore loses no retained rows, and the next call completes the erasure.
        """
        self.recover()
        users_df = users_df.select("user_id")
        stats_df = checkpoint(self._tally(users_df))
        retained_counts = dict(
            stats_df.filter(col("erased_rows") > 0)
            .select(self._folder_key, "staying_rows")
            .collect()
        )
        retained_df = lookup_join(self.read(), users_df, "user_id", "left_semi").select(
            *self._schema.names
        )
        self._rewrite(
            retained_df, {key: count for key, count in retained_counts.items() if count}
        )
        self._discard_leftovers(
            emptied=[key for key, count in retained_counts.items() if not count]
        )
        if remaining := lookup_join(
            self.read().select("user_id"), users_df, "user_id", "left_anti"
        ).count():
            raise IncompleteErasureError(
                f"{remaining} rows of erased accounts still read back from {self.folder.path}."
            )
        return stats_df.drop("staying_rows")

    def _tally(self, users_df: DataFrame) -> DataFrame:
        user_counts_df = checkpoint(
            self.read().groupBy("user_id", *self._folders).count()
        )
        flagged_df = lookup_join(
            user_counts_df, users_df.withColumn("stays", lit(True)), "user_id", "left"
        )
        should_erase = col("stays").isNull()
        row_count = col("count")
        return flagged_df.groupBy(*self._folders).agg(
            F.sum(when(should_erase, row_count).otherwise(0)).alias("erased_rows"),
            count_if(should_erase).alias("erased_users"),
            F.sum(when(should_erase, 0).otherwise(row_count)).alias("staying_rows"),
        )

    def _discard_leftovers(self, emptied: list[str]) -> None:
        """Delete the files of partitions with no retained rows, and staging files left by interrupted writes."""
        paths_df = (
            self._scan(self._root)
            .filter(self._folder_key.isin(emptied))
            .select("_metadata.file_path")
            .distinct()
        )
        paths = {
            unquote(row.file_path).partition(f"/{self.folder.name}/")[2]
            for row in paths_df.collect()
        }
        self.folder.discard_files(
            lambda path: path in paths
            or (path[0] in "_." and path.endswith(".parquet"))
        )
