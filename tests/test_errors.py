"""Tests for incident detection and for matching errors to plays."""

import random
from datetime import datetime, timedelta

import pytest

from tests.support import (
    error_line,
    sort_rows,
    create_lines_df,
    create_plays_df,
    collect_rows,
)
from watchmill.operators import errors
from watchmill.operators.plays import get_timed_plays

EPOCH = datetime(1970, 1, 1)


def format_epoch_seconds(epoch_seconds: int) -> str:
    return str(EPOCH + timedelta(seconds=epoch_seconds))


def create_errors_df(spark, *events):
    """Create a DataFrame of error events from (user ID, error code, epoch seconds) tuples."""
    return errors.parse_error_events(
        create_lines_df(
            spark,
            *(
                error_line(user, code, format_epoch_seconds(ts))
                for user, code, ts in events
            ),
        )
    )


def test_incident_requires_hourly_errors_above_three_times_previous_day_baseline(spark):
    errors_per_hour = {-1: 40, 0: 6, 1: 5, 24: 5, 100: 4, 200: 40, 202: 5}
    events = [
        (n % 3, 500 + n % 2, 3_600 * hour + n)
        for hour, count in errors_per_hour.items()
        for n in range(count)
    ]
    assert collect_rows(errors.detect_incidents(create_errors_df(spark, *events))) == [
        (EPOCH - timedelta(hours=1), 2, 46, 3, "500"),
        (EPOCH + timedelta(hours=24), 1, 5, 3, "500"),
        (EPOCH + timedelta(hours=200), 1, 40, 3, "500"),
    ]


@pytest.mark.usefixtures("as_if_large")
class TestAgainstBruteForce:
    rng = random.Random(3)
    # Use coarse timestamps around the Unix epoch to produce many ties and some negative values.
    times = range(-1_800, 1_800, 30)
    users = [1, 1, 1, 2, 3]
    minutes = rng.choices([-1, 0, 2, 9], k=300)
    plays = list(
        zip(rng.choices(users, k=300), range(300), minutes, rng.choices(times, k=300))
    )
    events = list(
        zip(rng.choices(users, k=200), [500] * 200, rng.choices(times, k=200))
    )

    @pytest.fixture
    def frames(self, spark):
        return create_plays_df(
            spark, *((*play[:3], format_epoch_seconds(play[3])) for play in self.plays)
        ), create_errors_df(spark, *self.events)

    def delays(self, user, start_ts):
        return [
            error_ts - start_ts
            for error_user, _, error_ts in self.events
            if error_user == user and error_ts >= start_ts
        ]

    def test_errors_during_plays(self, frames):
        expected = []
        for user, movie, minutes, start_ts in self.plays:
            error_count = sum(
                delay < 60 * minutes for delay in self.delays(user, start_ts)
            )
            expected.append(
                (movie, 1, min(error_count, 1), error_count, min(error_count, 1))
            )
        assert collect_rows(errors.count_errors_during_plays(*frames)) == expected

    def test_recovery_times(self, frames):
        expected = []
        for line_id, (user, _, error_ts) in enumerate(self.events, start=1):
            wait_times = [
                (start_ts - error_ts, movie)
                for play_user, movie, _, start_ts in self.plays
                if play_user == user and start_ts >= error_ts
            ]
            expected.append((line_id, *min(wait_times, default=(None, None))))
        assert (
            collect_rows(
                errors.compute_recovery_times(*frames).select(
                    "line_id", "wait_seconds", "next_movie_id"
                )
            )
            == expected
        )

    def test_failed_starts(self, frames):
        delays_by_movie = {
            movie: [d for d in self.delays(user, start_ts) if d <= 120]
            for user, movie, _, start_ts in self.plays
        }
        expected = sort_rows(
            (movie, len(delays), min(delays))
            for movie, delays in delays_by_movie.items()
            if delays
        )
        failed_starts_df = errors.failed_starts(get_timed_plays(frames[0]), frames[1])
        assert (
            collect_rows(
                failed_starts_df.select(
                    "movie_id", "error_count", "first_error_seconds"
                )
            )
            == expected
        )
