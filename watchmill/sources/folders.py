"""Minimal Hadoop FileSystem operations for publishing tables on any supported file system."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory that may not exist yet. State is recorded in empty marker files, which Spark's readers skip."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    def subfolders(self) -> list["Folder"]:
        """List the immediate subdirectories, sorted by name."""
        fs, hadoop_path = self._locate()
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return [
            self / name
            for name in sorted(
                e.getPath().getName() for e in entries if e.isDirectory()
            )
        ]

    def mark(self, state: str) -> None:
        """Write the marker file for ``state``."""
        fs, marker_path = (self / f"_{state}")._locate()
        fs.create(marker_path).close()

    def is_marked(self, state: str) -> bool:
        """Return whether the marker file for ``state`` exists."""
        return (self / f"_{state}").exists()

    def move_data_into(self, target: "Folder") -> None:
        """Move data files to the same relative paths under ``target``, keeping its existing files.

        Each file is in exactly one of the two trees at any time, so an interrupted move can be retried.
        """
        fs, root = self._locate()
        pending = [(root, target._locate()[1])]
        while pending:
            source_dir, target_dir = pending.pop()
            fs.mkdirs(target_dir)
            for entry in fs.listStatus(source_dir):
                source_path = entry.getPath()
                name = source_path.getName()
                if name.startswith(("_", ".")):
                    continue
                target_path = target_dir.suffix(f"/{name}")
                if entry.isDirectory() and fs.exists(target_path):
                    pending.append((source_path, target_path))
                elif not fs.rename(source_path, target_path):
                    raise OSError(
                        f"Could not move {source_path.toString()} to {target_path.toString()}."
                    )


class WorkDirectory(Folder):
    """A uniquely named directory created by this run. It is the only ``Folder`` type that supports deletion."""

    def __init__(self, parent: Folder, prefix: str = ""):
        super().__init__(parent.spark, (parent / f"{prefix}{uuid.uuid4().hex}").path)
        self.create()

    def discard(self) -> None:
        """Recursively delete the directory and its contents."""
        fs, hadoop_path = self._locate()
        fs.delete(hadoop_path, True)

    def discard_files(self, should_delete: Callable[[str], bool]) -> None:
        """Recursively delete the files whose relative paths satisfy ``should_delete``."""
        fs, hadoop_path = self._locate()
        entries = fs.listFiles(hadoop_path, True)
        while entries.hasNext():
            file_path = entries.next().getPath()
            if should_delete(
                file_path.toString().partition(f"/{self.name}/")[2]
            ) and not fs.delete(file_path, False):
                raise OSError(f"Could not remove {file_path.toString()}.")
