"""Detect accounts with anomalous viewing patterns, such as bots and shared logins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    substring,
    when,
)

from watchmill.functions.numbers import total
from watchmill.operators.binge import with_gaps
from watchmill.operators.enrichment import with_genre
from watchmill.scaling.scratch import checkpoint

# Pseudocount of normal plays added to each account, so that a few outliers do not get it flagged.
_BASELINE_PLAYS = 20
# The distance from the median to the 90th percentile of a normal distribution, in standard deviations.
_P90_Z_SCORE = 1.2816
_MIN_SPREAD = 0.01


def _compute_activity_features(plays: DataFrame) -> DataFrame:
    """Compute each account's play count, overlap count and hour-of-day concentration.

    ``coincidences`` counts same-hour pairs of plays in excess of chance, weighted by the hour's inverse frequency.
    """
    # The end time is null if the timestamp cannot be parsed.
    hour = when(
        col("end_time_seconds").isNotNull(),
        substring("timestamp", 12, 2).try_cast("int"),
    )
    hourly = checkpoint(
        with_gaps(plays)
        .groupBy("user_id", hour.alias("hour"))
        .agg(
            F.count("*").alias("plays"),
            count_if(col("gap_seconds") < 0).alias("overlaps"),
        )
    )
    plays_by_hour = dict(hourly.dropna().groupBy("hour").agg(F.sum("plays")).collect())
    hour_weights = [
        sum(plays_by_hour.values()) / plays_by_hour.get(hour, 1) for hour in range(24)
    ]
    valid_plays = when(col("hour").isNotNull(), col("plays").cast("double"))
    weighted_pairs = total(
        valid_plays * (valid_plays - 1) * get(lit(hour_weights), col("hour"))
    )
    return hourly.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.sum("overlaps").alias("overlaps"),
        (weighted_pairs - total(valid_plays) * (total(valid_plays) - 1)).alias(
            "coincidences"
        ),
    )


def _compute_genre_entropy(plays: DataFrame, movies: DataFrame) -> DataFrame:
    count = col("count")
    entropy = log(F.sum(count)) - F.sum(count * log(count)) / F.sum(count)
    genre_counts = with_genre(plays, movies).groupBy("user_id", "genre").count()
    return genre_counts.groupBy("user_id").agg(entropy.alias("entropy"))


def _positive_z_score(signal: str, median: float, p90: float) -> Column:
    spread = max((p90 - median) / _P90_Z_SCORE, _MIN_SPREAD)
    return greatest((col(signal) - median) / spread, lit(0.0))


def score_accounts(
    plays: DataFrame, movies: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return four signal scores per account, their Euclidean norm as ``score``, and the ``main_signal``.

    The signals are ``volume`` (high play count), ``hours`` (plays concentrated in a few off-peak hours), ``overlap``
    (plays that start before the previous one ends) and ``taste`` (high genre entropy). Each score is the number of
    robust standard deviations above the median account, so thresholds do not depend on the size of the service.
    ``is_unusual`` flags a score of ``threshold`` or more.
    """
    smoothed_plays = col("plays") + _BASELINE_PLAYS
    signals = {
        "volume": log("plays"),
        "hours": log1p(col("coincidences") / smoothed_plays**2),
        "overlap": col("overlaps") / smoothed_plays,
        "taste": coalesce("entropy", lit(0.0)),
    }
    features = _compute_activity_features(plays).join(
        _compute_genre_entropy(plays, movies), "user_id", "left"
    )
    accounts = checkpoint(
        features.select(
            "user_id", "plays", *(value.alias(name) for name, value in signals.items())
        )
    )
    quantiles = accounts.agg(
        *(percentile_approx(name, [0.5, 0.9]) for name in signals)
    ).first()
    scored = accounts.select(
        "user_id",
        "plays",
        *(
            _positive_z_score(name, *(pair or (0, 0))).alias(f"{name}_score")
            for name, pair in zip(signals, quantiles)
        ),
    )
    top_signal = greatest(
        *(
            struct(col(f"{n}_score").alias("score"), lit(n).alias("name"))
            for n in signals
        )
    )
    return scored.withColumn(
        "score", sqrt(sum(col(f"{name}_score") ** 2 for name in signals))
    ).withColumns(
        {
            "main_signal": when(col("score") > 0, top_signal["name"]),
            "is_unusual": col("score") >= threshold,
        }
    )
