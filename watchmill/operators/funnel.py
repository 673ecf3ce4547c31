"""Conversion funnel from user activity (logins, searches and previews) to plays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, regexp_extract, when

from watchmill.functions import log_fields
from watchmill.functions.times import (
    SECONDS_PER_MINUTE,
    epoch_seconds_to_date,
    logged_second,
)
from watchmill.operators.plays import get_timed_plays
from watchmill.scaling.columns import with_columns_once
from watchmill.scaling.timeline import aggregate_following_events

# Matches an activity name, either as a whole field or as a field label.
_ACTIVITY_PATTERN = r"\|(Login|Search|Preview)(?:[:|]|\z)"


def parse_activities(lines: DataFrame) -> DataFrame:
    """Parse logins, searches and previews into ``activity``, ``user_id`` and ``second``.

    Events without a valid user or timestamp are dropped.
    """
    line = col("line")
    message = log_fields.message(line)
    return (
        with_columns_once(
            lines.select(line).filter(
                log_fields.is_info_line(line) & line.rlike(_ACTIVITY_PATTERN)
            ),
            activity=regexp_extract(line, _ACTIVITY_PATTERN, 1),
            user_id=log_fields.user_id(message),
            second=logged_second(log_fields.time_field(message)),
        )
        .drop("line")
        .dropna()
    )


def compute_play_conversion(
    events: DataFrame, plays: DataFrame, within_minutes: int = 30
) -> DataFrame:
    """Compute the conversion rate and mean time to conversion per day and activity.

    An event converts if its user starts a play at most ``within_minutes`` later.
    """
    second = col("second")
    starts = get_timed_plays(plays).withColumnRenamed("start", "second")
    seconds_to_play = col("next_start") - second
    seconds_to_conversion = when(
        seconds_to_play <= within_minutes * SECONDS_PER_MINUTE, seconds_to_play
    )
    return (
        aggregate_following_events(events, starts, "user_id", {"next_start": second})
        .groupBy(epoch_seconds_to_date(second).alias("day"), "activity")
        .agg(
            count("*").alias("events"),
            count(seconds_to_conversion).alias("converted"),
            avg(seconds_to_conversion).alias("mean_wait_seconds"),
        )
        .withColumn("conversion_rate", col("converted") / col("events"))
    )
