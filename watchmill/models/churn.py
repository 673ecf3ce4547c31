"""Predict the churn probability of recently active users."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    sequence,
    when,
)

from watchmill.functions.numbers import total
from watchmill.models.fitting import fit_probability
from watchmill.operators.plays import get_dated_plays
from watchmill.scaling.scratch import checkpoint

RECENT_DAYS = 90
CHURN_DAYS = 30


def predict_churn(
    plays: DataFrame, cutoff: date, training_periods: int = 3
) -> DataFrame:
    """Return the ``churned`` label and its ``probability`` for each user active in the 90 days before ``cutoff``.

    A user churns if they start no play in the 30 days from the cutoff. The model is a logistic regression on
    recency and frequency features. It is trained on snapshots at earlier cutoffs, 30 days apart, whose labels
    were all known by ``cutoff``.
    """
    daily = (
        get_dated_plays(plays)
        .groupBy("user_id", datediff(lit(cutoff), "day").alias("days_ago"))
        .count()
    )
    period, age = col("period"), col("age")
    # Age is relative to each period's own cutoff; the day before the cutoff has age 1.
    snapshots = (
        daily.withColumn("period", explode(sequence(lit(0), lit(training_periods))))
        .withColumn("age", col("days_ago") - period * CHURN_DAYS)
        .filter(age.between(1 - CHURN_DAYS, RECENT_DAYS))
    )
    lookback_days = (7, 30, RECENT_DAYS)
    users = checkpoint(
        snapshots.groupBy("user_id", period)
        .agg(
            total(when(age > 0, col("count"))).alias("recent_plays"),
            (F.min(age) > 0).alias("churned"),
            F.min(when(age > 0, age)).alias("silent_days"),
            F.max(age).alias("known_days"),
            *(
                count_if(age.between(1, days)).alias(f"active_{days}")
                for days in lookback_days
            ),
        )
        .filter(col("recent_plays") > 0)
    )
    # Expected number of active days since the last play, given the user's usual activity rate.
    missed_days = col("silent_days") * col(f"active_{RECENT_DAYS}") / col("known_days")
    features = [
        "recent_plays",
        "silent_days",
        "known_days",
        *(f"active_{days}" for days in lookback_days),
        missed_days,
    ]
    probability = fit_probability(
        users.filter(period > 0),
        [log1p(feature) for feature in features],
        col("churned"),
    )
    return users.filter(period == 0).select(
        "user_id", "recent_plays", "churned", probability.alias("probability")
    )
