"""Shared job context: the Spark session, input and output paths, and reporting."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any, TextIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from watchmill.sources.catalogue_csv import read_catalogue
from watchmill.sources.files import read_lines
from watchmill.sources.snapshots import SnapshotTable

# A shared account with overlapping plays, useful for spot-checking the gap calculation.
CHECKED_USERS = (999,)

_PREVIEW_WIDTH = 100


class Report:
    """Print metrics and short previews to ``stream`` (stderr by default) as they are reported."""

    def __init__(self, stream: TextIO | None = None):
        self._stream = stream or sys.stderr
        self.figures: dict[str, Any] = {}

    def say(self, text: str) -> None:
        """Print a line of text."""
        print(text, file=self._stream)

    def figure(self, name: str, value: Any) -> None:
        """Print a metric and record it in ``figures``."""
        self.figures[name] = value
        is_percentage = name.startswith("pct_") and value is not None
        self.say(f"{name}: {value:.2f}%" if is_percentage else f"{name}: {value}")

    def summary(self, summary_df: DataFrame) -> None:
        """Report each column of a single-row DataFrame as a metric."""
        for name, value in summary_df.first().asDict().items():
            self.figure(name, value)

    def preview(self, title: str, df: DataFrame, num_rows: int) -> pd.DataFrame:
        """Collect, print and return the first ``num_rows`` rows of ``df``."""
        preview_pdf = pd.DataFrame(df.take(num_rows), columns=df.columns, dtype=object)
        self.table(title, preview_pdf)
        return preview_pdf

    def table(self, title: str, pdf: pd.DataFrame) -> None:
        """Print a pandas DataFrame under a title."""
        self.say(f"\n{title}")
        self.say(
            "(no rows)\n"
            if pdf.empty
            else f"{pdf.to_string(index=False, max_colwidth=_PREVIEW_WIDTH)}\n"
        )


@dataclass(frozen=True)
class JobContext:
    """Configuration and I/O helpers for a job run.

    ``logs`` and ``catalogue`` are files, directories or glob patterns; a job may need only one of them. Each job
    writes to its own subdirectories of ``output``. The binge job reports the timelines of ``checked_users``.
    """

    spark: SparkSession
    output: str
    logs: str | None = None
    catalogue: str | None = None
    line_separator: str | None = None
    report: Report = field(default_factory=Report)
    checked_users: Sequence[int] = CHECKED_USERS

    def log_lines(self) -> DataFrame:
        """Read the raw log, one ``line`` per row."""
        if self.logs is None:
            raise ValueError("This job needs the path of the log files.")
        return read_lines(self.spark, self.logs, self.line_separator)

    def movies(self) -> DataFrame:
        """Read the well-formed catalogue records."""
        if self.catalogue is None:
            raise ValueError("This job needs the path of the catalogue.")
        return read_catalogue(self.spark, self.catalogue, self.line_separator)

    def output_path(self, name: str) -> str:
        """Return the directory for the output ``name``."""
        return f"{self.output.rstrip('/')}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next snapshot of the output ``name``, then read it back and return it."""
        return SnapshotTable(self.spark, self.output_path(name)).publish(df)
