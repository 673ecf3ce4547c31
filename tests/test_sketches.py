"""Tests that sketch estimates stay within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import col, when

from tests.support import create_movies_df, collect_rows, run_sql
from watchmill.operators import sketches
from watchmill.plans import audience, audience_sql


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_viewers_by_genre(spark, tables):
    exact = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(audience_sql.EXACT_VIEWERS_BY_GENRE, tables))
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(audience.approx_viewers_by_genre(spark, tables))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_audience_overlap(spark, tables):
    exact = collect_rows(run_sql(audience_sql.EXACT_GENRE_AUDIENCE_OVERLAP, tables))
    estimates = collect_rows(audience.approx_genre_audience_overlap(spark, tables))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for (*_, union, intersection), (*_, exact_union, exact_intersection) in zip(
        estimates, exact
    ):
        assert (union, intersection) == pytest.approx(
            (exact_union, exact_intersection), abs=max(2, 0.05 * exact_union)
        )
        assert 0 <= intersection <= union


def test_duration_quantiles(spark, tables):
    durations = dict(collect_rows(run_sql(audience_sql.SORTED_DURATIONS, tables)))
    estimates = collect_rows(audience.approx_duration_quantiles(spark, tables))
    assert [row[:2] for row in estimates] == [
        (movie, len(values)) for movie, values in durations.items()
    ]
    for movie, play_count, *quantiles in estimates:
        for probability, value in zip((0.25, 0.5, 0.9), quantiles):
            min_rank = max(math.floor((probability - 0.01) * play_count), 1)
            max_rank = math.ceil((probability + 0.01) * play_count)
            assert value in durations[movie][min_rank - 1 : max_rank]


def test_heavy_hitters(spark, tables):
    exact = {
        (kind, id_): play_count
        for kind, id_, play_count in collect_rows(
            run_sql(audience_sql.EXACT_PLAY_COUNTS, tables)
        )
    }
    exact_total = sum(exact.values()) // 2
    heavy_hitters = collect_rows(audience.approx_heavy_hitters(spark, tables))
    assert {row[:2] for row in heavy_hitters} >= {
        key for key, play_count in exact.items() if play_count >= 0.005 * exact_total
    }
    for kind, id_, estimate, total_plays in heavy_hitters:
        assert exact[kind, id_] >= 0.0025 * exact_total
        assert estimate == pytest.approx(
            exact[kind, id_], abs=max(1, 0.001 * exact_total)
        )
        assert total_plays == exact_total


class TestCardinalityAboveSketchCapacity:
    @pytest.fixture
    def plays(self, spark):
        """Return plays where user -1 has exactly 0.5% of the rows and 199,000 other users have one each."""
        row_id = col("id")
        return spark.range(0, 200_000, numPartitions=5).select(
            when(row_id % 200 == 0, -1).otherwise(row_id).alias("user_id"),
            (row_id % 4).alias("movie_id"),
        )

    def test_detects_heavy_hitter_at_threshold(self, plays):
        [(_, user, estimate, _)] = collect_rows(
            sketches.find_heavy_hitters(plays).filter("kind = 'user'")
        )
        assert (user, estimate) == (-1, pytest.approx(1_000, abs=200))

    def test_overlap_stays_within_error_bound(self, spark, plays):
        movies_df = create_movies_df(spark, (1, "", "a"), (2, "", "a|b"), (3, "", "b"))
        [(_, _, union, intersection)] = collect_rows(
            sketches.estimate_genre_audience_overlap(plays, movies_df)
        )
        assert (union, intersection) == pytest.approx((150_000, 50_000), abs=7_500)
