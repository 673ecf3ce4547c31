"""Queries for binge viewing and the movie-to-movie transition graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmill.jobs.context import CHECKED_USERS
from watchmill.operators import binge, binge_graph, drift, errors
from watchmill.operators.plays import parse_plays, sample_plays
from watchmill.schemas import PLAY_SCHEMA
from watchmill.sources.tables import log_lines, play_history, read_stored_movies


def _load_logged_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = log_lines(spark, data_dir).drop("file_date")
    return binge.with_gaps(parse_plays(lines), sample_plays(lines))


def _load_archived_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return binge.with_gaps(play_history(spark, data_dir))


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return binge_graph.count_binge_transitions(_load_archived_gaps(spark, data_dir))


def play_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged play with its end time, the previous play's times, the gap and the binge flag."""
    return _load_logged_gaps(spark, data_dir).select(
        "line_id",
        *PLAY_SCHEMA.names,
        "prev_timestamp",
        "end_time_seconds",
        "prev_end_time",
        "diff_minutes",
        "is_binge"
    )


def overlapping_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged plays that start before the user's previous play has ended."""
    overlaps = _load_logged_gaps(spark, data_dir).filter(col("gap_seconds") < 0)
    return overlaps.select(
        "line_id", "user_id", "timestamp", "prev_timestamp", "diff_minutes"
    )


def binge_count_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged binge plays per user, omitting users with none."""
    return binge.binge_counts(_load_logged_gaps(spark, data_dir))


def user_play_timeline(
    spark: SparkSession, data_dir: str, user_ids: Sequence[int] = CHECKED_USERS
) -> DataFrame:
    """Return the given users' logged plays in chronological order for manual inspection."""
    return binge.build_user_timelines(parse_plays(log_lines(spark, data_dir)), user_ids)


def play_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between archived and logged plays in movie, duration, hour, weekday and gap."""
    return drift.compute_play_drift(
        _load_archived_gaps(spark, data_dir), _load_logged_gaps(spark, data_dir)
    )


def binge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's consecutive binge plays into sessions."""
    return binge.build_binge_sessions(play_history(spark, data_dir))


def binge_rate_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of plays in each genre that are followed by a binge play."""
    return binge.compute_continue_rate_by_genre(
        _load_archived_gaps(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def binge_rate_after_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binge continuation rate of logged plays by error code, with error-free plays as a baseline."""
    return errors.compute_continue_rate_by_error(
        _load_logged_gaps(spark, data_dir),
        errors.parse_error_events(log_lines(spark, data_dir)),
    )


def binge_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binge metrics for a range of gap thresholds around the 20-minute default."""
    return binge.sweep_thresholds(_load_archived_gaps(spark, data_dir))


def overlapping_plays_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlap statistics for each user with overlapping plays."""
    return binge.summarize_overlaps_by_user(_load_archived_gaps(spark, data_dir))


def next_movie_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent binge transitions from each movie."""
    return binge_graph.rank_next_movies(_steps(spark, data_dir))


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies by weighted PageRank over the binge transition graph."""
    return binge_graph.compute_pagerank(_steps(spark, data_dir))


def binge_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify series and franchises as connected components of frequent binge transitions."""
    return binge_graph.find_connected_components(
        binge_graph.filter_frequent_edges(_steps(spark, data_dir))
    )


def binge_reach_from_top_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies reachable by binge transitions from the most played movie, with hop counts."""
    source = binge_graph.get_most_played_movie(play_history(spark, data_dir))
    return binge_graph.reach(_steps(spark, data_dir), source)
