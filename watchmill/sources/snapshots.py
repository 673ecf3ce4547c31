"""A versioned snapshot table that is fully replaced on write, so readers always see a complete version."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.sources.files import write_and_read_parquet
from watchmill.sources.folders import Folder

_COMPLETE_MARKER = "COMPLETE"


class SnapshotTable:
    """Numbered Parquet snapshots in one directory. The latest fully written version is current.

    Older versions are retained for active readers; expiring them is left to the storage retention
    policy. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Folder(spark, path)

    def _versions(self) -> list[Folder]:
        return [folder for folder in self._root.subfolders() if folder.name.isdigit()]

    def _current(self) -> Folder | None:
        return next(
            (
                version
                for version in reversed(self._versions())
                if version.is_marked(_COMPLETE_MARKER)
            ),
            None,
        )

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return self._current() is not None

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the current version and return it. ``df`` may be derived from the version it replaces."""
        next_version = (
            max((int(version.name) for version in self._versions()), default=0) + 1
        )
        version_dir = self._root / f"{next_version:010d}"
        published_df = write_and_read_parquet(df, version_dir.path)
        version_dir.mark(_COMPLETE_MARKER)
        return published_df

    def read(self) -> DataFrame:
        """Read the current version."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(
                f"No version has been published in {self._root.path}."
            )
        return self._spark.read.parquet(current.path)
