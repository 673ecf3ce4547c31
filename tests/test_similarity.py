"""Tests comparing co-watched movies with brute-force pairwise Jaccard similarity."""

import random
import re
from collections import defaultdict

import pytest

from tests.support import (
    collect_task_metrics,
    get_physical_plan,
    create_plays_df,
    collect_rows,
)
from watchmill.operators.similarity import (
    generate_candidate_pairs,
    find_co_watched_movies,
)


def brute_force_similarity(views) -> list[tuple]:
    viewers_by_movie = defaultdict(set)
    for user, movie in views:
        viewers_by_movie[movie].add(user)
    top_neighbours = []
    for movie, viewers in viewers_by_movie.items():
        neighbours = sorted(
            (
                -len(viewers & other_viewers) / len(viewers | other_viewers),
                other_movie,
                len(viewers & other_viewers),
            )
            for other_movie, other_viewers in viewers_by_movie.items()
            if other_movie != movie and len(viewers & other_viewers) >= 3
        )
        top_neighbours += [
            (movie, rank, other_movie, overlap, -neg_score)
            for rank, (neg_score, other_movie, overlap) in enumerate(
                neighbours[:5], start=1
            )
        ]
    return sorted(top_neighbours)


def generate_views(large_accounts: int) -> list[tuple[int, int]]:
    """Generate (user, movie) pairs. All regular users watch movie 0; only large accounts watch IDs 40 and above."""
    rng = random.Random(large_accounts)
    views = [
        (user, movie)
        for user in range(80)
        for movie in [0, *rng.choices(range(-3, 40), k=rng.randint(0, 9))]
    ]
    return views + [
        (-1 - account, movie)
        for account in range(large_accounts)
        for movie in rng.sample(range(90), 75)
    ]


@pytest.mark.parametrize(
    ("large_accounts", "limits"),
    [
        pytest.param(4, {}, id="everything_fits"),
        pytest.param(4, {"band_movies": 12}, id="several_bands"),
        pytest.param(4, {"band_views": 12}, id="blockbusters"),
        pytest.param(100, {"band_movies": 2}, id="many_large_accounts_in_pieces"),
    ],
)
def test_memory_limits_do_not_change_result(spark, large_accounts, limits):
    views = generate_views(large_accounts)
    plays_df = create_plays_df(spark, *((user, movie, 0, "") for user, movie in views))
    assert collect_rows(
        find_co_watched_movies(plays_df, **limits)
    ) == brute_force_similarity(views)


def test_handles_short_and_long_watch_histories_in_same_tile(spark):
    rng = random.Random(0)
    views = [
        (user, movie)
        for user in range(6_000)
        for movie in rng.sample(range(300), 150 if user < 5 else 3)
    ]
    plays_df = create_plays_df(spark, *((user, movie, 0, "") for user, movie in views))
    assert collect_rows(
        find_co_watched_movies(plays_df, band_movies=150)
    ) == brute_force_similarity(views)


def test_popular_movie_emits_only_top_k_candidates_per_band(spark, as_if_large):
    plays_df = create_plays_df(
        spark,
        *(
            (user, movie, 0, "")
            for user in range(3_000)
            for movie in (-1, user % 1_000)
        ),
    )
    candidates_df = generate_candidate_pairs(
        plays_df, partners=5, min_shared=3, band_movies=250, band_views=750
    )
    assert candidates_df.filter("movie_id = -1").count() == 5 * 4
    assert not re.search(r"Join \[user_id#\w+\]", get_physical_plan(candidates_df))


@pytest.mark.parametrize("large_accounts", [1, 2, 3, 70])
def test_large_account_histories_are_not_truncated(spark, large_accounts):
    views = generate_views(large_accounts) + [
        (-1 - n, movie) for n in range(large_accounts) for movie in range(100, 200)
    ]
    plays_df = create_plays_df(spark, *((user, movie, 0, "") for user, movie in views))
    assert collect_rows(find_co_watched_movies(plays_df)) == brute_force_similarity(
        views
    )


def test_shuffle_volume_does_not_scale_with_band_count(spark):
    rng = random.Random(0)
    plays_df = create_plays_df(
        spark,
        *(
            (user, movie, 0, "")
            for user in range(5_000)
            for movie in rng.sample(range(60), 20)
        ),
    )
    one_band_metrics = collect_task_metrics(
        spark, lambda: collect_rows(find_co_watched_movies(plays_df))
    )
    ten_band_metrics = collect_task_metrics(
        spark, lambda: collect_rows(find_co_watched_movies(plays_df, band_movies=6))
    )
    assert ten_band_metrics.shuffled_rows < 1.1 * one_band_metrics.shuffled_rows
