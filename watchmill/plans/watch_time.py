"""Queries on watch time breakdowns and play concurrency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from watchmill.operators import concurrency, revenue, watch_time
from watchmill.operators.plays import parse_plays
from watchmill.sources.tables import (
    read_exported_movies,
    log_lines,
    play_history,
    read_stored_movies,
)


def top_genres(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` genres by watch time in the log, in descending order."""
    movie_minutes = watch_time.sum_minutes_by_movie(
        parse_plays(log_lines(spark, data_dir))
    )
    genre_minutes = watch_time.sum_minutes_by_genre(
        movie_minutes, read_exported_movies(spark, data_dir)
    )
    return genre_minutes.orderBy(desc("total_minutes"), "genre").limit(count)


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly watch time for each genre."""
    return watch_time.genre_monthly_trend(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def watch_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, viewers and watch time by year and country, with subtotals."""
    return watch_time.rollup_by_year_country(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def top_movies_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by watch time for each year and production country."""
    return watch_time.get_top_movies(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def watch_time_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, viewer count and watch time at each price point."""
    return watch_time.aggregate_by_price(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def watch_time_by_release_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly viewing by release age band, from new releases to the back catalogue."""
    return watch_time.aggregate_by_release_age(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate viewers' monthly fees to the movies they watched, exact to the cent."""
    return revenue.allocate_revenue(
        play_history(spark, data_dir), read_stored_movies(spark, data_dir)
    )


def net_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's watch time, counting overlapping intervals once."""
    return concurrency.compute_net_watch_time(play_history(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays for each day."""
    return concurrency.compute_daily_peak_concurrency(play_history(spark, data_dir))
