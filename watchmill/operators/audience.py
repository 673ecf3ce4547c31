"""Audience metrics: user activity, retention and viewing preferences.

Plays are first aggregated to one row per user or movie and calendar period. Window functions run over those
rows, so partition size is bounded by the number of periods, however many plays an account has.
"""

from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    bitwise_not,
    col,
    collect_set,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from watchmill.functions.numbers import total
from watchmill.functions.times import logged_time, format_month, month_index
from watchmill.operators.enrichment import with_genre
from watchmill.operators.plays import get_dated_plays
from watchmill.scaling.sampling import parallelism
from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.tasks import compute_task_count
from watchmill.scaling.windows import top_per_group

WEEK_DAYS = 7
MONTH_DAYS = 30


def _compute_streak_stats(plays: DataFrame) -> DataFrame:
    user_days = get_dated_plays(plays).select("user_id", "day").distinct()
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = (
        user_days.withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(F.count("*").alias("days"), F.max("day").alias("last_day"))
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        F.max("last_day").alias("last_day"),
        F.max("days").cast("int").alias("longest_streak"),
    )


def build_viewing_profiles(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's viewing totals, active days, longest daily streak and top genre by minutes watched."""
    aggregations = F.count("*").alias("plays"), F.sum("duration_watched").alias(
        "minutes"
    )
    user_movie_totals = checkpoint(
        plays.groupBy("user_id", "movie_id").agg(*aggregations)
    )
    user_totals = user_movie_totals.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.count("*").alias("movie_count"),
        F.sum("minutes").alias("total_minutes"),
    )
    favourite_genres = (
        with_genre(user_movie_totals, movies)
        .groupBy("user_id", "genre")
        .agg(F.sum("minutes").alias("minutes"))
        .groupBy("user_id")
        .agg(
            min_by("genre", struct(bitwise_not("minutes"), "genre")).alias(
                "favourite_genre"
            )
        )
    )
    return (
        user_totals.join(_compute_streak_stats(plays), "user_id", "left")
        .join(favourite_genres, "user_id", "left")
        .fillna(0, ["active_days", "longest_streak"])
    )


def count_rolling_active_users(plays: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users, and stickiness (DAU/MAU), for each day with a play.

    Each active day covers the interval until the user's next one, so a user is counted once per rolling window.
    Intervals are aggregated by start day and length first, and only those aggregates are exploded into days.
    """
    user_days = get_dated_plays(plays).select("user_id", "day").distinct()
    gap_days = datediff(
        lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    intervals = (
        user_days.withColumn("stands", least(gap_days, lit(MONTH_DAYS)))
        .groupBy("day", "stands")
        .count()
    )
    age, user_count = col("age"), col("count")
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("stands") - 1)))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            total(when(age == 0, user_count)).alias("daily_users"),
            total(when(age < WEEK_DAYS, user_count)).alias("weekly_users"),
            total(user_count).alias("monthly_users"),
        )
        .filter(col("daily_users") > 0)
        .withColumn("stickiness", col("daily_users") / col("monthly_users"))
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each user's first play."""
    user_months = (
        get_dated_plays(plays)
        .groupBy("user_id")
        .agg(collect_set(trunc("day", "month")).alias("months"))
    )
    cohort = col("cohort")
    cohort_activity = (
        user_months.withColumn("cohort", array_min("months"))
        .select(cohort, explode("months").alias("month"))
        .groupBy(
            cohort,
            (month_index(col("month")) - month_index(cohort)).alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy(cohort))
    return cohort_activity.select(
        format_month(cohort).alias("cohort_month"),
        "months_since",
        "active_users",
        cohort_size.alias("cohort_users"),
        (col("active_users") / cohort_size).alias("retention"),
    )


def trending_movies(plays: DataFrame, count: int = 10) -> DataFrame:
    """Return each week's top movies by week-over-week viewer gain. Weeks start on Monday.

    The partition count scales with the input, which bounds the plays per task. Weekly viewer counts are salted by
    user hash (``lane``), so a very popular movie does not cause skew.
    """
    num_partitions = compute_task_count(plays)
    group_keys = ["week_start", "movie_id"]
    weekly = (
        get_dated_plays(plays)
        .withColumns(
            {
                "week_start": trunc("day", "week"),
                "lane": pmod(F.hash("user_id"), lit(num_partitions)),
            }
        )
        .repartition(num_partitions, *group_keys, "lane")
        .groupBy(*group_keys, "lane")
        .agg(count_distinct("user_id").alias("viewers"))
        .repartition(num_partitions, "movie_id")
        .groupBy(*group_keys)
        .agg(total("viewers").alias("viewers"))
    )
    movie_window = Window.partitionBy("movie_id").orderBy("week_start")
    is_consecutive = (
        datediff("week_start", lag("week_start").over(movie_window)) == WEEK_DAYS
    )
    gains = (
        weekly.withColumn(
            "previous_viewers",
            when(is_consecutive, lag("viewers").over(movie_window)).otherwise(0),
        )
        .withColumn("gain", col("viewers") - col("previous_viewers"))
        .filter(col("gain") > 0)
    )
    return top_per_group(
        gains, ["week_start"], [desc("gain"), "movie_id"], count
    ).select(
        "week_start", "position", "movie_id", "viewers", "previous_viewers", "gain"
    )


def frequent_genre_sets(
    plays: DataFrame, movies: DataFrame, min_support_pct: float = 1
) -> DataFrame:
    """Find genre itemsets with at least ``min_support_pct`` percent support, using one basket per user and day."""
    baskets = checkpoint(
        with_genre(get_dated_plays(plays), movies)
        .groupBy("user_id", "day")
        .agg(collect_set("genre").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    # Floating-point error could drop an itemset exactly at the threshold, so mine just below it and then filter.
    fp_growth = FPGrowth(
        minSupport=min_support_pct / 100 * (1 - 1e-9),
        numPartitions=parallelism(plays.sparkSession),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(col("freq") * 100 >= min_support_pct * basket_count)
        .select(
            array_join(sort_array("items"), "|").alias("genre_set"),
            size("items").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / basket_count).alias("support"),
        )
    )


def get_active_accounts(
    logged_plays: DataFrame, archived_plays: DataFrame, since: date
) -> DataFrame:
    """Return distinct users with any logged play, or an archived play with a valid timestamp on or after ``since``."""
    timestamp = col("timestamp")
    # Well-formed timestamps sort lexicographically, and the string comparison allows predicate pushdown.
    recent_plays = archived_plays.filter(
        (timestamp >= since.isoformat()) & logged_time(timestamp).isNotNull()
    )
    return (
        logged_plays.select("user_id").union(recent_plays.select("user_id")).distinct()
    )
