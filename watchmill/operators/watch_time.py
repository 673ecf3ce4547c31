"""Watch time aggregations by genre, year, country, price and movie age.

When distinct viewer counts are not needed, plays are pre-aggregated per movie before joining the catalogue. Both
sides of the join then have only a few rows per movie, so popular movies do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bitwise_not,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    get,
    lag,
    lit,
    nullif,
    trunc,
    try_divide,
    when,
)

from watchmill.functions.numbers import total
from watchmill.functions.times import format_month
from watchmill.operators import catalogue
from watchmill.operators.enrichment import with_year
from watchmill.operators.plays import get_dated_plays
from watchmill.scaling.joins import lookup_join, with_salt
from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.tasks import compute_task_count
from watchmill.scaling.windows import top_per_group, with_position


def _country_partition_value() -> Column:
    """Normalize an empty country to null, matching the warehouse partition values."""
    return nullif(col("country"), lit("")).alias("country")


def sum_minutes_by_movie(plays: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Sum the ``minutes`` watched per movie, including negative durations."""
    return plays.groupBy(*group_keys, "movie_id").agg(
        F.sum("duration_watched").alias("minutes")
    )


def sum_minutes_by_genre(
    movie_minutes: DataFrame, movies: DataFrame, *group_keys: str
) -> DataFrame:
    """Sum minutes per genre, counting a movie's full minutes for every genre occurrence in its catalogue rows."""
    return (
        movie_minutes.join(catalogue.count_genre_mentions(movies), "movie_id")
        .groupBy(*group_keys, "genre")
        .agg(F.sum(col("minutes") * col("mentions")).alias("total_minutes"))
    )


def genre_ranking(movie_minutes: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's minutes, hours and ``position``, ranked by descending watch time and then by name."""
    totals = checkpoint(sum_minutes_by_genre(movie_minutes, movies))
    with_sort_key = totals.withColumn("descending", bitwise_not("total_minutes"))
    return with_position(with_sort_key, None, ["descending", "genre"]).select(
        "genre",
        "total_minutes",
        (col("total_minutes") / 60).alias("total_hours"),
        col("position").cast("int"),
    )


def genre_monthly_trend(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's monthly minutes, share of the month, month-over-month change and running total."""
    movie_minutes = sum_minutes_by_movie(
        get_dated_plays(plays), trunc("day", "month").alias("first_day")
    )
    monthly = sum_minutes_by_genre(movie_minutes, movies, "first_day")
    minutes = col("total_minutes")
    genre_window = Window.partitionBy("genre").orderBy("first_day")
    is_consecutive_month = lag("first_day").over(genre_window) == add_months(
        "first_day", -1
    )
    return monthly.select(
        format_month(col("first_day")).alias("month"),
        "genre",
        minutes,
        try_divide(minutes, F.sum(minutes).over(Window.partitionBy("first_day"))).alias(
            "month_share"
        ),
        when(is_consecutive_month, minutes - lag(minutes).over(genre_window)).alias(
            "change_minutes"
        ),
        F.sum(minutes).over(genre_window).alias("running_minutes"),
    )


def rollup_by_year_country(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate enriched plays, exact viewer counts and minutes by year and country, with subtotals and a grand total.

    ``grain`` distinguishes subtotals from groups with a null year or country. One task counts each viewer at all
    four grains, and the task count scales with the number of plays, which bounds the data per task.
    """
    listings = (
        catalogue.get_listed_movies(movies)
        .groupBy("movie_id", _country_partition_value())
        .count()
    )
    num_tasks = compute_task_count(plays)
    group_keys = ["grain", "year", "country"]
    salted_totals = (
        lookup_join(with_year(with_salt(plays, ["user_id"])), listings, "movie_id")
        .repartition(num_tasks, "user_id", "lane")
        .groupBy("user_id", "lane", "year", "country")
        .agg(
            F.sum("count").alias("plays"),
            F.sum(col("count") * col("duration_watched")).alias("minutes"),
        )
    )
    # Grain numbers match the grouping ids of cube(), which is avoided because it would reshuffle viewers per grain.
    grain = col("grain")
    total_plays = F.sum("plays").alias("plays")
    per_viewer = (
        salted_totals.repartition(num_tasks, "user_id")
        .withColumn("grain", explode(lit([0, 1, 2, 3])))
        .withColumns(
            {
                "year": when(grain < 2, col("year")),
                "country": when(grain % 2 == 0, col("country")),
            }
        )
        .groupBy("user_id", *group_keys)
        .agg(total_plays, F.sum("minutes").alias("minutes"))
    )
    return (
        per_viewer.groupBy(*group_keys)
        .agg(
            total_plays,
            count("user_id").alias("viewers"),
            F.sum("minutes").alias("total_minutes"),
        )
        .withColumn(
            "grain", get(lit(["year_country", "year", "country", "total"]), grain)
        )
    )


def get_top_movies(plays: DataFrame, movies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most watched movies per year and production country. Duplicate catalogue rows count once."""
    listed_movies = catalogue.get_listed_movies(movies)
    play_stats = (
        with_year(plays)
        .groupBy("year", "movie_id")
        .agg(
            F.sum("duration_watched").alias("total_minutes"),
            count_distinct("user_id").alias("viewers"),
        )
    )
    by_country = play_stats.join(
        listed_movies.select("movie_id", _country_partition_value()).distinct(),
        "movie_id",
    )
    top_movies = top_per_group(
        by_country, ["year", "country"], [desc("total_minutes"), "movie_id"], top_n
    )
    titles = listed_movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    return top_movies.join(titles, "movie_id").select(
        "year", "country", "position", "movie_id", "title", "total_minutes", "viewers"
    )


def aggregate_by_price(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate movies, plays, viewers and minutes per price point, including price points with no plays."""
    prices = checkpoint(catalogue.get_movie_prices(movies))
    play_stats = (
        lookup_join(plays, prices, "movie_id")
        .groupBy("price")
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("viewers"),
            F.sum("duration_watched").alias("total_minutes"),
        )
    )
    movie_counts = prices.select("price", lit(1).alias("movie_count"))
    metrics = (
        total(name).alias(name)
        for name in ("movie_count", "plays", "viewers", "total_minutes")
    )
    return (
        movie_counts.unionByName(play_stats, allowMissingColumns=True)
        .groupBy("price")
        .agg(*metrics)
    )


def aggregate_by_release_age(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate monthly viewing, bucketed by the number of days between the movie's release and the play."""
    age_days = datediff("day", "release")
    age_band = (
        when(age_days < 0, "before_release")
        .when(age_days < 30, "first_month")
        .when(age_days < 365, "first_year")
        .when(age_days.isNotNull(), "back_catalogue")
        .otherwise("unknown")
    )
    return (
        lookup_join(
            get_dated_plays(plays),
            catalogue.get_release_dates(movies),
            "movie_id",
            "left",
        )
        .groupBy(trunc("day", "month").alias("month"), age_band.alias("age_band"))
        .agg(
            count("*").alias("plays"),
            count_distinct("movie_id").alias("movie_count"),
            F.sum("duration_watched").alias("total_minutes"),
        )
        .withColumn("month", format_month(col("month")))
    )
