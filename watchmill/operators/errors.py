"""Parse server errors into typed events and correlate them with each user's plays.

Functions that take ``errors`` expect the output of ``parse_error_events``. Plays and errors are merged into one
timeline per user instead of being joined pairwise, so the cost stays linear for users with many of both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    size,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from watchmill.functions import log_fields
from watchmill.functions.numbers import floor_div, total
from watchmill.functions.times import (
    MAX_EPOCH_SECOND,
    SECONDS_PER_HOUR,
    play_end_second,
    logged_time,
)
from watchmill.operators.logs import error_lines
from watchmill.operators.plays import get_timed_plays
from watchmill.scaling.columns import with_columns_once
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.timeline import aggregate_following_events
from watchmill.scaling.windows import with_position

BASELINE_HOURS = 24
FAILED_START_SECONDS = 120


def parse_error_events(lines: DataFrame) -> DataFrame:
    """Parse error lines into time, user, code and a 503 flag. Columns other than ``line`` are passed through."""
    message = col("message")
    errors = error_lines(lines).withColumn("message", log_fields.message(col("line")))
    return with_columns_once(
        errors,
        error_time=logged_time(log_fields.time_field(message)),
        user_id=log_fields.user_id(message),
        code=log_fields.error_code(message),
        mentions_503=log_fields.mentions_503(message),
    ).drop("line", "message")


def _filter_user_errors(errors: DataFrame) -> DataFrame:
    """Keep errors that have both a timestamp and a user, adding the time in epoch seconds as ``second``."""
    return errors.dropna(subset=["error_time", "user_id"]).withColumn(
        "second", unix_seconds("error_time")
    )


def _find_surge_hours(
    hourly_counts: DataFrame, min_errors: int, surge_factor: int
) -> DataFrame:
    """Find hours with at least ``min_errors`` errors and more than ``surge_factor`` times the trailing mean.

    Each hour's count is exploded into the baselines of the following hours, so error-free hours need no rows.
    """
    hour_offset = col("ahead")
    error_count = col("errors")
    exploded = hourly_counts.withColumn(
        "ahead", explode(sequence(lit(0), lit(BASELINE_HOURS)))
    )
    with_baseline = exploded.groupBy((col("hour") + hour_offset).alias("hour")).agg(
        total(when(hour_offset == 0, error_count)).alias("errors"),
        total(when(hour_offset > 0, error_count)).alias("before"),
    )
    is_surge = error_count * BASELINE_HOURS > surge_factor * col("before")
    return with_baseline.filter((error_count >= min_errors) & is_surge).select("hour")


def detect_incidents(
    errors: DataFrame, min_errors: int = 5, surge_factor: int = 3
) -> DataFrame:
    """Detect outages and report each one's duration, error count, affected users and most frequent code.

    An outage is a run of consecutive clock hours that each have at least ``min_errors`` errors and more than
    ``surge_factor`` times the mean of the preceding 24 hours.
    """
    hour = floor_div(unix_seconds("error_time"), SECONDS_PER_HOUR)
    timed_errors = errors.filter(col("error_time").isNotNull())
    error_counts = checkpoint(
        timed_errors.groupBy(hour.alias("hour"), "code", "user_id").agg(
            count("*").alias("errors")
        )
    )
    surge_hours = _find_surge_hours(
        error_counts.groupBy("hour").agg(F.sum("errors").alias("errors")),
        min_errors,
        surge_factor,
    )
    # Gaps and islands: hour minus position is constant within a run of consecutive hours.
    runs = with_position(checkpoint(surge_hours), None, ["hour"]).select(
        "hour", (col("hour") - col("position")).alias("run")
    )
    incident_errors = checkpoint(lookup_join(error_counts, runs, "hour"))
    incident_stats = incident_errors.groupBy("run").agg(
        timestamp_seconds(F.min("hour") * SECONDS_PER_HOUR).alias("start_hour"),
        (F.max("hour") - F.min("hour") + 1).cast("int").alias("hours"),
        F.sum("errors").alias("error_count"),
        count_distinct("user_id").alias("affected_users"),
    )
    code_counts = incident_errors.groupBy("run", "code").agg(
        F.sum("errors").alias("errors")
    )
    top_codes = code_counts.groupBy("run").agg(
        min_by("code", struct(-col("errors"), "code")).alias("top_code")
    )
    return incident_stats.join(top_codes, "run").drop("run")


def count_errors_during_plays(plays: DataFrame, errors: DataFrame) -> DataFrame:
    """Count, per movie, the plays, the plays during which the user hit an error, and the play-error matches.

    Only plays with a valid timestamp are included. A play's error count is the number of errors at or after
    its start minus the number at or after its end.
    """
    start = col("start")
    end = col("end")
    sign = col("sign")
    duration = greatest("duration_watched", lit(0))
    boundaries = (
        get_timed_plays(plays)
        .withColumn(
            "end", coalesce(play_end_second(start, duration), lit(MAX_EPOCH_SECOND))
        )
        .withColumn("sign", explode(lit([1, -1])))
        .select(
            "user_id",
            when(sign > 0, start).otherwise(end).alias("second"),
            "movie_id",
            end,
            sign,
        )
    )
    return (
        aggregate_following_events(
            boundaries,
            _filter_user_errors(errors),
            "user_id",
            {"next_error": col("second")},
            count="errors_ahead",
        )
        .groupBy("movie_id")
        .agg(
            count_if(sign > 0).alias("plays"),
            count_if((sign > 0) & (col("next_error") < end)).alias("hit_plays"),
            F.sum(sign * col("errors_ahead")).alias("error_hits"),
        )
        .withColumn("hit_share", col("hit_plays") / col("plays"))
    )


def compute_continue_rate_by_error(gaps: DataFrame, errors: DataFrame) -> DataFrame:
    """Compute the share of plays followed by a binge play, by the ``code`` of the first error during the play.

    Only plays with a valid timestamp are included. Error-free plays have a null code and provide the baseline
    rate. ``gaps`` comes from ``binge.with_gaps``.
    """
    # Each binge play emits an extra row for the previous play, flagged as continued.
    entries = array(
        struct(
            "timestamp",
            col("end_time_seconds").alias("end"),
            lit(False).alias("continued"),
        ),
        struct(
            when(col("is_binge"), col("prev_timestamp")).alias("timestamp"),
            col("prev_end_time").alias("end"),
            lit(True).alias("continued"),
        ),
    )
    intervals = get_timed_plays(gaps.select("user_id", inline(entries)))
    starts = intervals.select(
        "user_id", col("start").alias("second"), "end", "continued"
    )
    return (
        aggregate_following_events(
            starts,
            _filter_user_errors(errors),
            "user_id",
            {"next_error": struct("second", "code")},
        )
        .groupBy(
            when(col("next_error.second") < col("end"), col("next_error.code")).alias(
                "code"
            )
        )
        .agg(
            count_if(~col("continued")).alias("plays"),
            count_if("continued").alias("continued_plays"),
        )
        .withColumn("continue_rate", col("continued_plays") / col("plays"))
    )


def compute_recovery_times(plays: DataFrame, errors: DataFrame) -> DataFrame:
    """For each error with a user and timestamp, find the user's next play and the seconds until it started."""
    starts = get_timed_plays(plays).withColumnRenamed("start", "second")
    return aggregate_following_events(
        _filter_user_errors(errors),
        starts,
        "user_id",
        {"next_play": struct("second", "movie_id")},
    ).select(
        *errors.columns,
        col("next_play.movie_id").alias("next_movie_id"),
        (col("next_play.second") - col("second")).alias("wait_seconds"),
    )


def failed_starts(
    starts: DataFrame, errors: DataFrame, within_seconds: int = FAILED_START_SECONDS
) -> DataFrame:
    """Return plays whose user hit an error between ``start`` and ``start + within_seconds``, inclusive.

    Adds ``error_count`` and ``first_error_seconds``, the delay until the first error. Errors are counted per
    second and collected into one array per user and time bucket, so the bucket width bounds the array size.
    Each play then joins only to the array for its own bucket.
    """
    start = col("start")
    bucket_seconds = within_seconds + 1
    error_bucket = floor_div(col("second"), bucket_seconds)
    bucketed_errors = (
        _filter_user_errors(errors)
        .groupBy("user_id", "second")
        .count()
        .withColumn("slot", explode(array(error_bucket, error_bucket - 1)))
        .groupBy("user_id", "slot")
        .agg(collect_list(struct("second", "count")).alias("nearby"))
    )
    bucketed_starts = starts.withColumn("slot", floor_div(start, bucket_seconds))
    candidates = lookup_join(
        bucketed_starts, checkpoint(bucketed_errors), ["user_id", "slot"]
    )
    errors_in_window = F.filter(
        "nearby", lambda error: error["second"].between(start, start + within_seconds)
    )
    return (
        with_columns_once(candidates, hits=errors_in_window)
        .filter(size("hits") > 0)
        .select(
            *starts.columns,
            aggregate(
                "hits.count", lit(0).cast("bigint"), lambda acc, n: acc + n
            ).alias("error_count"),
            (array_min("hits.second") - start).alias("first_error_seconds"),
        )
    )
