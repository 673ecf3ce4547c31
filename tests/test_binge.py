"""Tests for gaps between plays and the binge metrics derived from them."""

from datetime import datetime, timedelta

from tests.support import create_plays_df, collect_rows
from watchmill.operators import binge


def plays_with_gaps(user_id, *gap_seconds):
    """Build 30-minute plays of movies 0, 1, 2 and so on, separated by the given gaps."""
    start_times = [datetime(2025, 3, 9)]
    for gap in gap_seconds:
        start_times.append(start_times[-1] + timedelta(minutes=30, seconds=gap))
    return [
        (user_id, movie_id, 30, str(start))
        for movie_id, start in enumerate(start_times)
    ]


def test_only_gaps_strictly_between_0_and_20_minutes_are_binge(spark):
    gaps_df = binge.with_gaps(
        create_plays_df(spark, *plays_with_gaps(1, -60, 0, 1, 1_199, 1_200))
    )
    assert collect_rows(gaps_df.select("movie_id", "gap_seconds", "is_binge")) == [
        (0, None, False),
        (1, -60, False),
        (2, 0, False),
        (3, 1, True),
        (4, 1_199, True),
        (5, 1_200, False),
    ]


def test_unparseable_timestamp_keeps_sort_position_and_yields_null_gaps(spark):
    plays_df = create_plays_df(
        spark, *plays_with_gaps(1, 60), (1, 9, 5, "2025-03-09 00:10:00.5")
    )
    assert collect_rows(
        binge.with_gaps(plays_df).select("movie_id", "prev_movie_id", "diff_minutes")
    ) == [
        (0, None, None),
        (1, 9, None),
        (9, 0, None),
    ]


def test_duration_overflow_yields_null_gap(spark):
    plays_df = create_plays_df(
        spark,
        (1, 1, 2**63 - 1, "2025-01-01 00:00:00"),
        (1, 2, 5, "2025-01-01 01:00:00"),
    )
    assert (
        collect_rows(binge.with_gaps(plays_df).select("gap_seconds", "is_binge"))
        == [(None, False)] * 2
    )


def test_ranking_breaks_ties_by_id_and_omits_users_without_binges(spark):
    plays_per_user = [
        plays_with_gaps(7, 5),
        plays_with_gaps(3, 5),
        plays_with_gaps(9, 5, 5),
        plays_with_gaps(1, 0),
    ]
    gaps_df = binge.with_gaps(
        create_plays_df(spark, *(play for plays in plays_per_user for play in plays))
    )
    assert collect_rows(binge.top_binge_users(gaps_df)) == [
        (1, 9, 2),
        (2, 3, 1),
        (3, 7, 1),
    ]


def test_session_is_not_split_at_slice_boundaries(spark, as_if_large):
    plays = plays_with_gaps(1, *[10] * 199, 5_000, 5_000, 20)
    assert collect_rows(binge.build_binge_sessions(create_plays_df(spark, *plays))) == [
        (1, 1, plays[0][3], 0, 200, 200, 6_000, 1_990),
        (1, 2, plays[201][3], 201, 2, 2, 60, 20),
    ]


def test_timelines_include_only_requested_users(spark):
    plays_df = create_plays_df(
        spark,
        *plays_with_gaps(1, -90),
        *plays_with_gaps(2, 30),
        *plays_with_gaps(3, 30),
    )
    assert collect_rows(
        binge.build_user_timelines(plays_df, [1, 2, 4]).drop(
            "timestamp", "duration_watched"
        )
    ) == [
        (1, 1, None, False, False),
        (1, 2, -1.5, False, True),
        (2, 1, None, False, False),
        (2, 2, 0.5, True, False),
    ]
