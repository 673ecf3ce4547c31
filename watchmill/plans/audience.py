"""Exact and approximate audience queries."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.operators import audience, funnel, searches, similarity, sketches
from watchmill.operators.plays import parse_plays
from watchmill.scaling.scratch import new_scratch_path
from watchmill.sources.files import write_and_read_parquet
from watchmill.sources.tables import (
    read_exported_movies,
    log_lines,
    play_history,
    read_stored_movies,
)


def user_viewing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one viewing summary row per user."""
    return audience.build_viewing_profiles(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users for each day."""
    return audience.count_rolling_active_users(play_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of new viewers retained in later months."""
    return audience.cohort_retention(play_history(spark, data_dir))


def activity_to_play_funnel(
    spark: SparkSession, data_dir: str, within_minutes: int = 30
) -> DataFrame:
    """Return daily logins, searches and previews, and their rate of conversion to a play within ``within_minutes``."""
    lines = log_lines(spark, data_dir)
    return funnel.compute_play_conversion(
        funnel.parse_activities(lines), parse_plays(lines), within_minutes
    )


def search_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each term's search volume and title matches in the movie export."""
    lines = log_lines(spark, data_dir)
    return searches.compute_search_demand(
        searches.count_search_terms(lines),
        read_exported_movies(spark, data_dir),
        parse_plays(lines),
    )


def trending_movies_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by audience growth for each week."""
    return audience.trending_movies(play_history(spark, data_dir))


def co_watched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the five movies with the most similar audience."""
    return similarity.find_co_watched_movies(play_history(spark, data_dir))


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of genres that viewers frequently watch on the same day."""
    return audience.frequent_genre_sets(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def approx_viewers_by_genre(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a viewer sketch per genre and month, then estimate monthly and all-time viewers from those sketches."""
    monthly = sketches.build_monthly_viewer_sketches(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )
    return sketches.estimate_distinct_viewers(
        write_and_read_parquet(
            monthly, folder or new_scratch_path(spark, "viewer-sketches")
        )
    )


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of viewers shared by each pair of genres."""
    return sketches.estimate_genre_audience_overlap(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate watch duration quantiles for each movie."""
    return sketches.estimate_duration_quantiles(play_history(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and movies that account for a large share of logged plays."""
    return sketches.find_heavy_hitters(parse_plays(log_lines(spark, data_dir)))
