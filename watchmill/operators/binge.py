"""Binge detection and sessionization based on the idle gaps between a user's plays.

Functions that take ``gaps`` expect the result of ``with_gaps``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    try_subtract,
    when,
)

from watchmill.functions.numbers import total
from watchmill.functions.times import SECONDS_PER_MINUTE, play_end_second, logged_second
from watchmill.operators.catalogue import UNKNOWN_GENRE, get_movie_genres
from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.windows import SlicedWindow, top_rows

# A binge play starts more than 0 and less than this many minutes after the previous play ended.
BINGE_LIMIT_MINUTES = 20
SWEEP_LIMITS = (5, 10, 15, 20, 30, 45, 60)

# Timestamps are sorted as strings, so the order is deterministic even if they cannot be parsed.
PLAY_ORDER = ("timestamp", "movie_id", "duration_watched")


def is_binge_gap(
    gap_seconds: Column, limit_minutes: int = BINGE_LIMIT_MINUTES
) -> Column:
    """Return whether the play after this gap is a binge play. Overlaps and null gaps return false."""
    return coalesce(
        (gap_seconds > 0) & (gap_seconds < limit_minutes * SECONDS_PER_MINUTE),
        lit(False),
    )


def _build_play_window(
    plays: DataFrame, sample: DataFrame | None = None
) -> SlicedWindow:
    tie_breakers = ["line_id"] if "line_id" in plays.columns else []
    return SlicedWindow(plays, "user_id", [*PLAY_ORDER, *tie_breakers], sample)


def _compute_gaps(window: SlicedWindow) -> DataFrame:
    start, gap = col("start"), col("gap_seconds")
    lag_columns = {
        "prev_timestamp": window.previous("timestamp"),
        "prev_movie_id": window.previous("movie_id"),
        "prev_duration": window.previous("duration_watched"),
        "prev_start": window.previous(
            "start", derive=lambda play: logged_second(play["timestamp"])
        ),
    }
    end_time_columns = {
        "end_time_seconds": play_end_second(start, col("duration_watched")),
        "prev_end_time": play_end_second(col("prev_start"), col("prev_duration")),
    }
    # The window needs this shuffle anyway. Parsing the timestamp afterwards keeps the shuffled rows narrow.
    return (
        window.rows.repartition(*window.partition_columns)
        .withColumn("start", logged_second(col("timestamp")))
        .withColumns(lag_columns)
        .withColumns(end_time_columns)
        .withColumn("gap_seconds", try_subtract(start, col("prev_end_time")))
        .withColumns(
            {"diff_minutes": gap / SECONDS_PER_MINUTE, "is_binge": is_binge_gap(gap)}
        )
        .drop("start", "prev_start")
    )


def with_gaps(plays: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Add each play's end time, the user's previous play, the idle gap between the two and the binge flag.

    The gap is in ``gap_seconds`` and ``diff_minutes``. It is negative where plays overlap, and null for a
    user's first play or where either timestamp cannot be parsed. To handle skew, a shared account with a large
    fraction of all plays is split across tasks; see ``SlicedWindow``, which also documents ``sample``.
    """
    window = _build_play_window(plays, sample)
    return window.finish(_compute_gaps(window))


def with_running_binge_count(plays: DataFrame) -> DataFrame:
    """Add the ``with_gaps`` columns, a per-user row number (``position``) and an inclusive ``binges_so_far`` count."""
    window = _build_play_window(plays)
    running_sums = {"position": lit(1), "binges_so_far": col("is_binge").cast("int")}
    return window.finish(window.with_running(_compute_gaps(window), sums=running_sums))


def binge_counts(gaps: DataFrame) -> DataFrame:
    """Count binge plays per user, omitting users with none."""
    return (
        gaps.filter("is_binge")
        .groupBy("user_id")
        .agg(F.count("*").alias("binge_count"))
    )


def top_binge_users(gaps: DataFrame, count: int = 10) -> DataFrame:
    """Return the users with the most binge plays, breaking ties by lowest user ID."""
    top_users = top_rows(binge_counts(gaps), [desc("binge_count"), "user_id"], count)
    return top_users.select("position", "user_id", "binge_count")


def build_user_timelines(plays: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Return all plays of the given users, numbered in order, with gaps and binge and overlap flags."""
    user_plays = plays.filter(col("user_id").isin(list(user_ids))).select(
        "user_id", *PLAY_ORDER
    )
    return with_running_binge_count(checkpoint(user_plays)).select(
        "user_id",
        "position",
        "timestamp",
        "duration_watched",
        "diff_minutes",
        "is_binge",
        coalesce(col("gap_seconds") < 0, lit(False)).alias("is_overlap"),
    )


def _sessionize_binge_plays(plays: DataFrame) -> DataFrame:
    """Return the binge plays with their ``session_no`` and a session-start flag (``opens``).

    Gaps are computed only once. The last play of each slice is also retained, so that the first play of the next
    slice can check whether it follows a binge play.
    """
    window = _build_play_window(plays)
    binge_flag = col("binge")
    flagged = (
        _compute_gaps(window)
        .withColumn("binge", col("is_binge").cast("int"))
        .withColumns(
            {
                "part": window.slice_number,
                "place": window.within_slice(row_number()),
                "follows_binge": window.within_slice(lag(binge_flag)),
                "ends_part": window.within_slice(lead(binge_flag)).isNull(),
            }
        )
    )
    order_by = ["part", "place", "binge"]
    fields = [
        "movie_id",
        "duration_watched",
        "gap_seconds",
        "prev_timestamp",
        "prev_movie_id",
        "prev_duration",
    ]
    filtered = checkpoint(
        flagged.filter("is_binge OR ends_part").select(
            "user_id", *order_by, "follows_binge", *fields
        )
    )
    user_window = SlicedWindow(filtered, "user_id", order_by)
    is_start = binge_flag * (
        1 - coalesce("follows_binge", user_window.previous("binge"), lit(0))
    )
    numbered = user_window.with_running(
        user_window.rows.withColumn("opens", is_start),
        sums={"session_no": col("opens")},
    )
    return numbered.filter(binge_flag == 1)


def build_binge_sessions(plays: DataFrame) -> DataFrame:
    """Build sessions, numbered per user, each consisting of an initial play and one or more binge plays."""

    def build_play(movie_col: str, minutes_col: str, idle: Column) -> Column:
        return struct(
            col(movie_col).alias("movie"),
            col(minutes_col).alias("minutes"),
            idle.alias("idle"),
        )

    # The first binge play of a session also emits a row for the preceding play.
    play = build_play("movie_id", "duration_watched", col("gap_seconds"))
    is_start = col("opens") == 1
    entries = when(
        is_start, array(build_play("prev_movie_id", "prev_duration", lit(0)), play)
    ).otherwise(array(play))
    return (
        _sessionize_binge_plays(plays)
        .select("*", inline(entries))
        .groupBy("user_id", "session_no")
        .agg(
            F.min(when(is_start, col("prev_timestamp"))).alias("start_time"),
            F.min(when(is_start, col("prev_movie_id"))).alias("first_movie_id"),
            F.count("*").alias("plays"),
            count_distinct("movie").alias("movie_count"),
            F.sum("minutes").alias("watched_minutes"),
            F.sum("idle").alias("idle_seconds"),
        )
    )


def compute_continue_rate_by_genre(gaps: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the share of each genre's plays that are followed by a binge play."""
    # Each play counts towards its own movie; a binge play also counts as a continuation of the previous movie.
    movie_ids = array("movie_id", when(col("is_binge"), col("prev_movie_id")))
    side = col("side")
    per_movie = (
        gaps.select(posexplode(movie_ids).alias("side", "movie_id"))
        .filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            count_if(side == 0).alias("plays"),
            count_if(side == 1).alias("continued_plays"),
        )
    )
    return (
        per_movie.join(get_movie_genres(movies), "movie_id", "left")
        .groupBy(coalesce("genre", lit(UNKNOWN_GENRE)).alias("genre"))
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("continued_plays").alias("continued_plays"),
        )
        .withColumn("continue_rate", col("continued_plays") / col("plays"))
    )


def sweep_thresholds(
    gaps: DataFrame, limits: Sequence[int] = SWEEP_LIMITS
) -> DataFrame:
    """Compute binge plays, binge users and the binge share of non-null gaps for each limit in minutes."""
    gap = col("gap_seconds")
    per_user = gaps.groupBy("user_id").agg(
        F.count(gap).alias("gaps"),
        array(*(count_if(is_binge_gap(gap, limit)) for limit in limits)).alias(
            "binges"
        ),
    )
    metrics = [
        struct(
            lit(limit).alias("limit_minutes"),
            total(col("binges")[index]).alias("binge_plays"),
            count_if(col("binges")[index] > 0).alias("binge_users"),
            try_divide(F.sum(col("binges")[index]), F.sum("gaps")).alias("binge_share"),
        )
        for index, limit in enumerate(limits)
    ]
    return per_user.agg(array(*metrics).alias("outcomes")).select(inline("outcomes"))


def summarize_overlaps_by_user(gaps: DataFrame) -> DataFrame:
    """Return statistics for users with overlapping plays, which indicate shared accounts or faulty clients."""
    return (
        gaps.groupBy("user_id")
        .agg(
            F.count("*").alias("plays"),
            count_if(col("gap_seconds") < 0).alias("overlapping_plays"),
            (count_if(col("gap_seconds") < 0) / F.count("*")).alias("overlap_share"),
            F.min("diff_minutes").alias("worst_gap_minutes"),
        )
        .filter(col("overlapping_plays") > 0)
    )
