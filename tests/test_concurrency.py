"""Tests for net watch time and peak concurrency of overlapping plays."""

from datetime import date, datetime

from tests.support import create_plays_df, collect_rows
from watchmill.operators.concurrency import (
    compute_daily_peak_concurrency,
    compute_net_watch_time,
)


def test_adjacent_plays_do_not_overlap_and_nested_plays_count_once(spark):
    adjacent_plays = [
        (1, 1, 60, "2025-01-01 10:00:00"),
        (1, 2, 30, "2025-01-01 11:00:00"),
    ]
    nested_plays = [
        (2, 1, 60, "2025-01-01 10:00:00"),
        *[(2, 2, 10, "2025-01-01 10:20:00")] * 2,
    ]
    invalid_plays = [(3, 1, 0, "2025-01-01 10:00:00"), (3, 1, 5, "N/A")]
    assert collect_rows(
        compute_net_watch_time(
            create_plays_df(spark, *adjacent_plays, *nested_plays, *invalid_plays)
        )
    ) == [
        (1, 5_400, 5_400, 1),
        (2, 4_800, 3_600, 3),
    ]


def test_daily_peak_includes_long_running_plays_from_earlier_days(spark):
    max_duration_play = (1, 1, 2**63 - 1, "2024-01-01 00:00:00")
    plays_df = create_plays_df(
        spark,
        max_duration_play,
        (2, 1, 60, "2025-01-01 10:00:00"),
        (3, 1, 60, "2025-01-01 11:00:00"),
    )
    assert collect_rows(compute_daily_peak_concurrency(plays_df)) == [
        (date(2024, 1, 1), 1, 1, datetime(2024, 1, 1)),
        (date(2025, 1, 1), 2, 2, datetime(2025, 1, 1, 10)),
    ]


def test_seconds_are_exact_within_int64_and_null_on_overflow(spark):
    max_minutes = (2**63 - 1) // 60
    start = "2025-01-01 10:00:00"
    plays = [
        (1, 1, max_minutes, start),
        (2, 1, max_minutes + 1, start),
        (3, 1, max_minutes, start),
        (3, 1, 5, start),
    ]
    assert collect_rows(compute_net_watch_time(create_plays_df(spark, *plays))) == [
        (1, 60 * max_minutes, 60 * max_minutes, 1),
        (2, None, None, 1),
        (3, None, 60 * max_minutes, 2),
    ]
