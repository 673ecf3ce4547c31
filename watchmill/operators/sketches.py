"""Approximate aggregations using bounded-size sketches. Tasks merge sketches, so skewed keys cannot overload a task."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    trunc,
)

from watchmill.functions.times import format_month
from watchmill.operators.enrichment import with_genre
from watchmill.operators.plays import get_dated_plays
from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.windows import with_position

# HyperLogLog with 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
LOG2_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A frequent-items sketch with n counters has an error below 4/n of the total row count.
COUNTERS_PER_HEAVY_ID = 40
MERGE_BUCKETS = 512


def build_monthly_viewer_sketches(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of viewers per genre and month, to be stored and merged later."""
    return (
        with_genre(get_dated_plays(plays), movies)
        .groupBy("genre", trunc("day", "month").alias("month"))
        .agg(hll_sketch_agg("user_id", LOG2_REGISTERS).alias("sketch"))
        .withColumn("month", format_month(col("month")))
    )


def estimate_distinct_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct viewers per genre for each month and overall (period ``all``) from monthly sketches."""
    return (
        sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("genre", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("viewers_estimate"))
    )


def estimate_genre_audience_overlap(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres.

    Plays are first aggregated into one sketch per genre, so each output row needs only one sketch union.
    """
    sketches = (
        with_genre(plays, movies)
        .groupBy("genre")
        .agg(hll_sketch_agg("user_id", LOG2_REGISTERS).alias("sketch"))
    )
    audiences = checkpoint(
        sketches.withColumn("viewers", hll_sketch_estimate("sketch"))
    )
    numbered = with_position(audiences, None, ["genre"])
    audience = struct("genre", "sketch", "viewers")
    with_prior_positions = numbered.filter(col("position") > 1).select(
        audience.alias("b"),
        explode(sequence(lit(1), col("position") - 1)).alias("position"),
    )
    pairs = with_prior_positions.join(
        numbered.select("position", audience.alias("a")), "position"
    )
    size_sum = col("a.viewers") + col("b.viewers")
    # Clamp the union estimate between the larger audience size and the sum of both sizes.
    union = hll_sketch_estimate(hll_union("a.sketch", "b.sketch"))
    return pairs.withColumn(
        "union_estimate", least(greatest(union, "a.viewers", "b.viewers"), size_sum)
    ).select(
        col("a.genre").alias("genre_a"),
        col("b.genre").alias("genre_b"),
        "union_estimate",
        (size_sum - col("union_estimate")).alias("shared_estimate"),
    )


def estimate_duration_quantiles(plays: DataFrame) -> DataFrame:
    """Return each movie's play count and approximate 25th, 50th and 90th percentiles of minutes watched."""
    percentiles = (25, 50, 90)
    quantiles = percentile_approx(
        "duration_watched", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        plays.groupBy("movie_id")
        .agg(count("*").alias("plays"), quantiles.alias("quantiles"))
        .select(
            "movie_id",
            "plays",
            *(col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitters(plays: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the users and movies with at least ``min_share`` of all plays in a single pass.

    The count error is below a tenth of that share. The reporting threshold is ``0.75 * min_share``, so every id
    that reaches ``min_share`` is returned and no id below half of it is.
    """
    max_items = math.ceil(2 / min_share)
    num_counters = math.ceil(COUNTERS_PER_HEAVY_ID / min_share)
    kinds = ("user", "movie")

    def build_sketch(kind: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", col(f"{kind}_id"), lit(num_counters)
        ).alias(kind)

    def estimate_top_k(kind: str) -> Column:
        merged = call_function("approx_top_k_combine", col(kind), lit(num_counters))
        return call_function("approx_top_k_estimate", merged, lit(max_items)).alias(
            kind
        )

    # Merge in two stages so the final task does not have to read one sketch per input split.
    buckets = plays.withColumn("lane", spark_partition_id() % MERGE_BUCKETS).groupBy(
        "lane"
    )
    return (
        buckets.agg(count("*").alias("plays"), *map(build_sketch, kinds))
        .groupBy(lit("all lanes"))
        .agg(F.sum("plays").alias("total_plays"), *map(estimate_top_k, kinds))
        .unpivot("total_plays", kinds, "kind", "leaders")
        .select("kind", inline("leaders").alias("id", "plays_estimate"), "total_plays")
        .filter(col("plays_estimate") >= 0.75 * min_share * col("total_plays"))
    )
