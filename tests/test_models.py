"""Tests for model quality and target leakage."""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, upper, when

from tests.odd_tables import SHARED_ACCOUNT
from tests.support import create_movies_df, create_plays_df, collect_rows, run_sql
from watchmill.models import anomalies, genres, segments
from watchmill.plans.common_sql import GENRES, HISTORY
from watchmill.sources.tables import play_history, read_stored_movies


def run_reference_query(sql: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(f"WITH {HISTORY}, {GENRES} {sql}", data_dir))


def area_under_roc(rows: list[tuple]) -> float:
    """Return ROC AUC, the probability that a positive outranks a negative. Each row ends with (label, score)."""
    is_positive = np.array([row[-2] for row in rows])
    ranks = pd.Series([row[-1] for row in rows]).rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def before(plays_df, cutoff_date: date):
    return plays_df.where(col("timestamp") < cutoff_date.isoformat())


class TestViewerSegmentation:

    def test_identical_genre_distributions_share_segment_when_fewer_distributions_than_segments(
        self, spark
    ):
        movies_df = create_movies_df(
            spark,
            (1, "", "Drama"),
            (2, "", "Crime||Crime"),
            (3, "", ""),
            (None, "", "Drama"),
        )
        views = [(1, 1), (1, 2), *[(2, 1), (2, 2)] * 3, (3, 2), (4, 3)]
        assignments_df, profiles_df = segments.segment_viewers(
            create_plays_df(spark, *((*view, 0, "") for view in views)), movies_df
        )
        user_1, user_2, user_3 = collect_rows(assignments_df)
        assert user_1[2] == user_2[2] != user_3[2]
        assert collect_rows(profiles_df.drop("segment")) == [
            (1, "Crime", 1.0),
            (2, "Crime", 0.5),
            (2, "Drama", 0.5),
        ]


class TestGenrePrediction:

    def test_held_out_genres_do_not_leak_into_predictions(self, spark, odd_tables):
        plays_df = play_history(spark, odd_tables)
        movies_df = read_stored_movies(spark, odd_tables)
        relabelled_df = movies_df.withColumn(
            "genres",
            when(col("id") % 5 == 0, upper("genres")).otherwise(movies_df.genres),
        )
        is_held_out = col("movie_id") % 5 == 0
        expected = collect_rows(genres.predict_genres(plays_df, movies_df, is_held_out))
        assert (
            collect_rows(genres.predict_genres(plays_df, relabelled_df, is_held_out))
            == expected
        )

    def test_prediction_is_null_without_training_data(self, spark):
        assert collect_rows(
            genres.predict_genres(
                create_plays_df(spark), create_movies_df(spark, (1, "a", "|"))
            )
        ) == [(1, False, None)]


class TestAnomalyDetection:
    def test_flags_nightly_bot_and_shared_account_with_few_false_positives(
        self, spark, medium_tables
    ):
        bot_plays_df = create_plays_df(
            spark,
            *(
                (-1, 1, 5, f"{date(2025, 1, 1) + timedelta(n)} 04:00:00")
                for n in range(60)
            ),
        )
        plays_df = play_history(spark, medium_tables).union(bot_plays_df)
        scored_df = anomalies.score_accounts(
            plays_df, read_stored_movies(spark, medium_tables)
        )
        flagged_accounts = dict(
            collect_rows(scored_df.where("is_unusual").select("user_id", "main_signal"))
        )
        assert (flagged_accounts[-1], flagged_accounts[SHARED_ACCOUNT]) == (
            "hours",
            "overlap",
        )
        assert len(flagged_accounts) < 0.03 * scored_df.count()
