"""Measure distribution drift between archived plays and plays in the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    posexplode,
    try_divide,
    weekday,
    when,
)

from watchmill.functions.numbers import floor_div, total
from watchmill.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds_to_date,
    logged_second,
)
from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.windows import with_running

_SIDES = ("archive", "log")


def _build_feature_columns() -> dict[str, Column]:
    start = col("start")
    return {
        "movie": col("movie_id"),
        "duration": col("duration_watched"),
        "hour": pmod(floor_div(start, SECONDS_PER_HOUR), lit(24)),
        "weekday": weekday(epoch_seconds_to_date(start)).cast("bigint"),
        "gap": col("gap_seconds"),
    }


def _values(gaps: DataFrame, side: str) -> DataFrame:
    tagged_plays = gaps.withColumns(
        {"start": logged_second(col("timestamp")), "side": lit(side)}
    )
    return tagged_plays.select(
        "side",
        posexplode(array(*_build_feature_columns().values())).alias("number", "value"),
    )


def compute_play_drift(archive_gaps: DataFrame, log_gaps: DataFrame) -> DataFrame:
    """Compute, per feature, each input's non-null and null counts and the ``distance`` between the distributions.

    Uses total variation distance for the categorical ``movie`` feature, and Kolmogorov-Smirnov distance for
    ``duration``, ``hour``, ``weekday`` and ``gap``. The distance is exact, and null if either input has no
    non-null values. Both inputs come from ``binge.with_gaps``.
    """
    has_value = col("value").isNotNull()
    values = _values(archive_gaps, "archive").union(_values(log_gaps, "log"))
    count_exprs = (count_if(col("side") == side).alias(side) for side in _SIDES)
    value_counts = checkpoint(values.groupBy("number", "value").agg(*count_exprs))
    sample_sizes = value_counts.groupBy("number").agg(
        *(total(when(has_value, col(side))).alias(f"{side}_values") for side in _SIDES),
        *(
            total(when(~has_value, col(side))).alias(f"{side}_missing")
            for side in _SIDES
        ),
    )
    feature_names = value_counts.sparkSession.range(1).select(
        posexplode(lit(list(_build_feature_columns()))).alias("number", "feature")
    )
    features = checkpoint(feature_names.join(sample_sizes, "number", "left").fillna(0))

    def abs_proportion_diff(suffix: str) -> Column:
        archive_share, log_share = (
            try_divide(side + suffix, f"{side}_values") for side in _SIDES
        )
        return F.abs(archive_share - log_share)

    cumulative_counts = with_running(
        value_counts.filter(has_value),
        "number",
        ["value"],
        {f"{s}_so_far": col(s) for s in _SIDES},
    )
    distance = when(
        col("feature") == "movie", F.sum(abs_proportion_diff("")) / 2
    ).otherwise(F.max(abs_proportion_diff("_so_far")))
    distances = (
        cumulative_counts.join(broadcast(features), "number")
        .groupBy("feature")
        .agg(distance.alias("distance"))
    )
    return features.drop("number").join(distances, "feature", "left")
