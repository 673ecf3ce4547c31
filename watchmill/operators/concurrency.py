"""Concurrent play metrics, computed with a sweep line.

Each play emits a delta of +1 at its start and -1 at its end. A running sum of the deltas gives the concurrency
at every instant without a self-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from watchmill.functions.times import (
    MAX_EPOCH_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    epoch_seconds_to_date,
    play_end_second,
    start_of_period,
)
from watchmill.operators.plays import get_timed_plays
from watchmill.scaling.sampling import sample_rows
from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.windows import with_running


def _build_concurrency_deltas(plays: DataFrame) -> DataFrame:
    """Emit a start row and an end row for each play with a valid timestamp and positive duration.

    Each row holds the ``second`` and the ``change`` in concurrency. End times that overflow 64 bits are
    clamped to ``MAX_EPOCH_SECOND``, so they still sort after every start.
    """
    start = col("start")
    end = col("end")
    delta = col("change")
    return (
        get_timed_plays(plays.filter(col("duration_watched") > 0))
        .withColumn(
            "end",
            coalesce(
                play_end_second(start, col("duration_watched")), lit(MAX_EPOCH_SECOND)
            ),
        )
        .withColumn("change", explode(lit([1, -1])))
        .withColumn("second", when(delta > 0, start).otherwise(end))
        .select("user_id", "second", delta, "duration_watched")
    )


def compute_net_watch_time(plays: DataFrame) -> DataFrame:
    """Compute gross watch time, net watch time (overlaps counted once) and peak concurrency per user.

    Durations in seconds are null if they overflow 64 bits.
    """
    second = col("second")
    delta = col("change")
    concurrency = col("load")
    # Ends sort before starts, so a play that starts just as another ends does not overlap it.
    timeline = with_running(
        _build_concurrency_deltas(plays),
        "user_id",
        ["second", "change"],
        {"load": delta},
        sample=_build_concurrency_deltas(sample_rows(plays)),
    )
    # Net time is the sum of the merged intervals' end times minus the sum of their start times.
    is_boundary = (concurrency == 0) | (concurrency == delta)
    clamped_net_seconds = F.sum(
        when(is_boundary, -delta * second).cast("decimal(20,0)")
    )
    duration_seconds = when(
        delta > 0, col("duration_watched").cast("decimal(20,0)") * SECONDS_PER_MINUTE
    )
    overflow_seconds = greatest(
        F.max(second + duration_seconds) - MAX_EPOCH_SECOND, lit(0)
    )
    return timeline.groupBy("user_id").agg(
        F.sum(duration_seconds).try_cast("bigint").alias("gross_seconds"),
        (clamped_net_seconds + overflow_seconds)
        .try_cast("bigint")
        .alias("net_seconds"),
        F.max(concurrency).alias("peak_streams"),
    )


def compute_daily_peak_concurrency(plays: DataFrame) -> DataFrame:
    """Compute each day's service-wide peak concurrency, measured at play starts, and when it first occurred.

    Deltas are pre-aggregated per second, which caps each daily partition at 86,400 rows. Peaks are computed
    relative to midnight, so the running sum that gives the concurrency at midnight needs only one row per day.
    """
    second = col("second")
    delta = col("change")
    running_delta = col("rise")
    start_count = col("starts")
    daily_stats = (
        _build_concurrency_deltas(plays)
        .groupBy(second)
        .agg(F.sum(delta).alias("change"), count_if(delta > 0).alias("starts"))
        .withColumn("midnight", start_of_period(second, SECONDS_PER_DAY))
        .withColumn(
            "rise", F.sum(delta).over(Window.partitionBy("midnight").orderBy(second))
        )
        .groupBy("midnight")
        .agg(
            F.sum(delta).alias("change"),
            F.sum(start_count).alias("started_plays"),
            F.min(
                when(
                    start_count > 0,
                    struct((-running_delta).alias("descending"), second, running_delta),
                )
            ).alias("peak"),
        )
    )
    return (
        with_running(
            checkpoint(daily_stats), None, ["midnight"], {"closing_load": delta}
        )
        .filter(col("started_plays") > 0)
        .select(
            epoch_seconds_to_date(col("midnight")).alias("day"),
            "started_plays",
            (col("closing_load") - delta + col("peak.rise")).alias("peak_plays"),
            timestamp_seconds("peak.second").alias("peak_time"),
        )
    )
