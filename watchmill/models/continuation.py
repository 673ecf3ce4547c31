"""Predict the probability that a user continues watching after a play ends."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    substring,
    try_add,
)

from watchmill.functions.times import SECONDS_PER_DAY, SECONDS_PER_MINUTE
from watchmill.models.fitting import fit_probability, smoothed_log_odds
from watchmill.operators.binge import BINGE_LIMIT_MINUTES, with_running_binge_count
from watchmill.operators.plays import get_dated_plays
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint
from watchmill.schemas import PLAY_SCHEMA

# Prior continuation rate for a user or movie with no history.
_PRIOR_RATE = 0.25
# Longer durations are logging errors.
_MAX_MOVIE_MINUTES = 240


def _build_labelled_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays with valid timestamps, add running user counts, and label those followed by a binge play."""
    deduplicated = checkpoint(
        get_dated_plays(plays).select(*PLAY_SCHEMA.names).distinct()
    )
    history = checkpoint(with_running_binge_count(deduplicated))
    continued = history.filter("is_binge").select(
        "user_id", "prev_movie_id", "prev_duration", "prev_timestamp"
    )
    return checkpoint(
        history.select(
            *PLAY_SCHEMA.names,
            "end_time_seconds",
            "is_binge",
            "position",
            "binges_so_far"
        )
        .join(
            continued.toDF(*PLAY_SCHEMA.names).withColumn("continued", lit(True)),
            PLAY_SCHEMA.names,
            "left",
        )
        .fillna(False, "continued")
    )


def predict_continuation(plays: DataFrame, cutoff: date) -> DataFrame:
    """Return the ``continued`` label and its ``probability`` for each distinct play on or after ``cutoff``.

    Plays with invalid timestamps are excluded. The model is a logistic regression on the user's binge rate up to
    this play, the movie's continuation rate before the cutoff, the fraction of the movie watched, and the time of
    day. No feature uses data from after the play being scored.
    """
    labelled = _build_labelled_plays(plays)
    is_before_cutoff = col("timestamp") < cutoff.isoformat()
    label_window_end = try_add(
        "end_time_seconds", lit(BINGE_LIMIT_MINUTES * SECONDS_PER_MINUTE)
    )
    # Exclude plays whose label window extends past the cutoff, to avoid leaking future data.
    is_training = is_before_cutoff & (
        label_window_end <= (cutoff - date(1970, 1, 1)).days * SECONDS_PER_DAY
    )

    duration = col("duration_watched")
    clipped_minutes = least(greatest(duration, lit(0)), lit(_MAX_MOVIE_MINUTES))
    movie_stats = (
        labelled.filter(is_training)
        .groupBy("movie_id")
        .agg(
            count("*").alias("movie_plays"),
            count_if("continued").alias("movie_continued"),
            F.sum(clipped_minutes).alias("movie_minutes"),
        )
    )
    enriched = lookup_join(
        labelled, checkpoint(movie_stats), "movie_id", "left"
    ).fillna(0, movie_stats.columns[1:])

    # Use a leave-one-out movie rate for training plays to avoid target leakage.
    other_plays = col("movie_plays") - is_before_cutoff.cast("int")
    other_continued = col("movie_continued") - (
        is_before_cutoff & col("continued")
    ).cast("int")
    smoothed_avg_minutes = (col("movie_minutes") + _MAX_MOVIE_MINUTES) / (
        col("movie_plays") + 3
    )
    quarter_of_day = floor(substring("timestamp", 12, 2).cast("int") / 6)
    features = [
        smoothed_log_odds(col("binges_so_far"), col("position") - 1, _PRIOR_RATE, 5),
        smoothed_log_odds(other_continued, other_plays, _PRIOR_RATE, 30),
        col("is_binge"),
        least(clipped_minutes / smoothed_avg_minutes, lit(1.5)),
        clipped_minutes >= smoothed_avg_minutes,
        duration > _MAX_MOVIE_MINUTES,
        *(quarter_of_day == quarter for quarter in (1, 2, 3)),
    ]
    probability = fit_probability(
        enriched.filter(is_training), features, col("continued")
    )
    return enriched.filter(~is_before_cutoff).select(
        *PLAY_SCHEMA.names, "continued", probability.alias("probability")
    )
