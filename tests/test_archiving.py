"""Tests for ingesting raw files into archive tables that batch and streaming queries can read."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.support import error_line, collect_rows
from watchmill.cli import upkeep
from watchmill.plans.catalogue import catalogue_csv_load
from watchmill.session import session_settings
from watchmill.sources.files import read_numbered_lines
from watchmill.sources.tables import LOG_TABLE, log_lines
from watchmill.streaming.errors import ErrorCounts
from watchmill.streaming.inbox import LogInbox


def test_lines_are_numbered_in_file_order_across_partitions(spark, tmp_path):
    lines = ["x" * (index % 37) for index in range(2_000)]
    (tmp_path / "a").write_text("\n".join(lines[:300]))
    (tmp_path / "b").write_text("\n".join(lines[300:]))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert collect_rows(read_numbered_lines(spark, str(tmp_path))) == list(
            enumerate(lines, start=1)
        )


def test_archive_log_is_idempotent_and_output_is_streamable(spark, tmp_path):
    (tmp_path / "log").write_text(f"{error_line(1, 503, '')}\n" * 2)
    for day in ("2026-01-01", "2026-01-02", "2026-01-02"):
        upkeep.main(
            [
                "archive-log",
                day,
                "--logs",
                str(tmp_path / "log"),
                "--data",
                str(tmp_path),
            ]
        )
    assert log_lines(spark, str(tmp_path)).select("line_id").distinct().count() == 4

    counts = ErrorCounts(
        LogInbox(spark, str(tmp_path / LOG_TABLE)), str(tmp_path / "live")
    )
    counts.catch_up()
    assert collect_rows(counts.result()) == [
        ("503", 4, date(2026, 1, 1), date(2026, 1, 2))
    ]


def test_archive_export_writes_table_and_refuses_to_overwrite(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id,title\n7,Salt,,,,")
    args = [
        "archive-export",
        "--catalogue",
        str(tmp_path / "export.csv"),
        "--data",
        str(tmp_path),
    ]
    upkeep.main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        upkeep.main(args)
    assert collect_rows(
        catalogue_csv_load(spark, str(tmp_path)).select("line_id", "title")
    ) == [(2, "Salt")]
