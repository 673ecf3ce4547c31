"""Tests for raw log health metrics. The malformed lines are synthetic."""

from datetime import date

from tests.support import create_df, create_lines_df, collect_rows
from watchmill.operators import logs
from watchmill.schemas import LOG_LINE_SCHEMA
from watchmill.sources.files import read_error_counts, read_lines, write_error_counts


def test_503_rate_matches_anywhere_in_error_and_divides_by_valid_lines(spark):
    lines_df = create_lines_df(
        spark,
        "[ERROR] t|User:5030|Code:500",
        "[ERROR]",
        "[ERROR]: 503",
        "[INFO] 503",
        " [ERROR] 503",
        "",
    )
    assert collect_rows(
        logs.compute_health_totals(logs.aggregate_line_counts(lines_df))
    ) == [(6, 4, 2, 2, 1, 25.0)]


def test_503_rate_is_null_without_valid_lines(spark):
    assert collect_rows(
        logs.compute_health_totals(
            logs.aggregate_line_counts(create_lines_df(spark, "junk"))
        )
    ) == [(1, 0, 1, 0, 0, None)]


def test_error_counts_round_trip_malformed_codes_and_overwrite_output(spark, tmp_path):
    def create_error_counts_df(*codes):
        return logs.error_counts(
            logs.aggregate_line_counts(
                create_lines_df(spark, *(f"[ERROR] t|Code:{code}" for code in codes))
            )
        )

    write_error_counts(create_error_counts_df("stale"), str(tmp_path))
    write_error_counts(
        create_error_counts_df("5,03", "5,03", "", ' "x"'), str(tmp_path)
    )
    output_df = read_error_counts(spark, str(tmp_path))
    assert collect_rows(output_df) == [
        ("", 1, ",1"),
        (' "x"', 1, ' "x",1'),
        ("5,03", 2, "5,03,2"),
    ]


def test_read_lines_splits_on_any_newline_unless_separator_is_set(spark, tmp_path):
    (tmp_path / "log").write_bytes(b"a\r\n\nb\rc")
    assert collect_rows(read_lines(spark, str(tmp_path))) == [
        ("",),
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_rows(read_lines(spark, str(tmp_path), "\n")) == [
        ("",),
        ("a\r",),
        ("b\rc",),
    ]


def test_duplicate_is_attributed_to_later_date_regardless_of_line_id(spark):
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    line = "[INFO] 2025-01-01 10:00:00|x"
    rows = [
        (1, second_day, line),
        (2, first_day, line),
        (3, first_day, "[INFO] 2025-01-02 00:00:00"),
        (4, first_day, "[INFO]"),
    ]
    assert collect_rows(
        logs.audit_delivery(create_df(spark, LOG_LINE_SCHEMA, rows))
    ) == [
        (first_day, 3, 3, 0, 1, 0, 1),
        (second_day, 1, 1, 1, 0, 1, 0),
    ]
