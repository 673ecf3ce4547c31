"""Parse raw log lines into play records and profile their data quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    replace,
    struct,
    when,
)

from watchmill.functions import log_fields
from watchmill.functions.log_fields import (
    DURATION_LABEL,
    ERROR_PREFIX,
    MOVIE_LABEL,
    USER_LABEL,
)
from watchmill.functions.numbers import strict_long, total
from watchmill.functions.times import parse_log_date, logged_second
from watchmill.scaling.columns import with_columns_once
from watchmill.scaling.sampling import sample_rows
from watchmill.schemas import PLAY_SCHEMA


def with_play_fields(lines: DataFrame) -> DataFrame:
    """Add the parsed play fields and a rejection ``reason`` to every line.

    A play is an ``[INFO]`` line with exactly four fields: timestamp (not validated), user, movie and minutes
    watched. Only the movie field requires its label. ``reason`` is null for a valid play.
    """
    line, fields = col("line"), col("fields")
    split_lines = lines.withColumn(
        "fields", when(log_fields.is_info_line(line), log_fields.message_fields(line))
    )
    unlabelled = split_lines.withColumns(
        {
            "user_text": replace(get(fields, 1), lit(USER_LABEL)),
            "movie_text": replace(get(fields, 2), lit(MOVIE_LABEL)),
            "duration_text": replace(get(fields, 3), lit(DURATION_LABEL)),
        }
    )
    parsed_lines = with_columns_once(
        unlabelled,
        user_id=strict_long(col("user_text")),
        movie_id=strict_long(col("movie_text")),
        duration_watched=strict_long(col("duration_text")),
        timestamp=get(fields, 0),
        field_count=array_size(fields),
        names_movie=coalesce(get(fields, 2).startswith(MOVIE_LABEL), lit(False)),
    )
    reason = (
        when(~log_fields.is_info_line(line), "bad_prefix")
        .when(col("field_count").isNull(), "no_message")
        .when(~col("names_movie"), "not_a_play")
        .when(col("field_count") != len(PLAY_SCHEMA), "field_count")
        .when(col("user_id").isNull(), "bad_user")
        .when(col("movie_id").isNull(), "bad_movie")
        .when(col("duration_watched").isNull(), "bad_duration")
    )
    return parsed_lines.select(
        *lines.columns, *PLAY_SCHEMA.names, reason.alias("reason")
    )


def parse_plays(lines: DataFrame) -> DataFrame:
    """Parse play records from the log. Columns other than ``line`` are passed through."""
    line = col("line")
    # Full validation implies both predicates, but here they are pushed down to the scan and skip most non-play lines.
    candidates = lines.filter(
        log_fields.is_info_line(line) & line.contains(MOVIE_LABEL)
    )
    return (
        with_play_fields(candidates)
        .filter(col("reason").isNull())
        .drop("line", "reason")
    )


def sample_plays(lines: DataFrame) -> DataFrame:
    """Sample plays for detecting skewed user and movie keys. Only the sampled lines are parsed."""
    return parse_plays(sample_rows(lines))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that no job uses (neither plays nor ``[ERROR]`` lines), with their rejection ``reason``."""
    non_error_lines = with_play_fields(
        lines.filter(~col("line").startswith(ERROR_PREFIX))
    )
    return non_error_lines.filter(col("reason").isNotNull()).select(
        *lines.columns, "reason"
    )


def get_timed_plays(plays: DataFrame) -> DataFrame:
    """Return plays with a valid timestamp, adding it in epoch seconds as ``start``."""
    return with_columns_once(plays, start=logged_second(col("timestamp"))).filter(
        col("start").isNotNull()
    )


def get_dated_plays(plays: DataFrame) -> DataFrame:
    """Return plays with a valid timestamp, adding its date as ``day``."""
    return with_columns_once(plays, day=parse_log_date(col("timestamp"))).filter(
        col("day").isNotNull()
    )


def profile_data_quality(plays: DataFrame) -> DataFrame:
    """Report the affected rows, users and minutes for each of five data quality checks.

    The checks are ``repeated`` (each copy of a row after the first), ``bad_time``, ``negative_duration``,
    ``zero_duration`` and ``same_start`` (the user has a different play with the same timestamp string).
    """
    occurrences = col("copies")
    duration = col("duration_watched")

    def sum_rows_and_minutes(row_count: Column) -> Column:
        return struct(
            F.sum(row_count).alias("rows"), F.sum(row_count * duration).alias("minutes")
        )

    distinct_plays = plays.groupBy(*PLAY_SCHEMA.names).agg(count("*").alias("copies"))
    checks = {
        "repeated": sum_rows_and_minutes(occurrences - 1),
        "bad_time": when(
            parse_log_date(col("timestamp")).isNull(), sum_rows_and_minutes(occurrences)
        ),
        "negative_duration": sum_rows_and_minutes(when(duration < 0, occurrences)),
        "zero_duration": sum_rows_and_minutes(when(duration == 0, occurrences)),
        "same_start": when(count("*") > 1, sum_rows_and_minutes(occurrences)),
    }
    per_start = distinct_plays.groupBy("user_id", "timestamp").agg(
        *(metrics.alias(check) for check, metrics in checks.items())
    )
    per_user = per_start.groupBy("user_id").agg(
        *(
            F.sum(col(check)[metric]).alias(f"{check}_{metric}")
            for check in checks
            for metric in ("rows", "minutes")
        )
    )
    summaries = [
        struct(
            lit(check).alias("fault"),
            total(f"{check}_rows").alias("row_count"),
            count_if(col(f"{check}_rows") > 0).alias("user_count"),
            total(f"{check}_minutes").alias("total_minutes"),
        )
        for check in checks
    ]
    return per_user.agg(array(*summaries).alias("faults")).select(inline("faults"))
