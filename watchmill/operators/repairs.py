"""Optional data repairs based on lenient parsing and normalisation.

The jobs use their input as is, so that their metrics can be traced back to the source. These repairs are
separate steps whose output can be inspected or passed to any other operator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    size,
    split,
    struct,
    trim,
    when,
)

from watchmill.functions import log_fields
from watchmill.functions.numbers import percentage, strict_long
from watchmill.functions.times import parse_log_date, normalise_timestamp
from watchmill.operators.catalogue import explode_genres, count_genre_mentions
from watchmill.scaling.columns import with_columns_once
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint
from watchmill.schemas import PLAY_SCHEMA

_LOG_LEVEL_LOOKAHEAD = r"(?i)(?=\[(?:INFO|ERROR|WARN|DEBUG)\])"


def _extract_labelled_integer(record: Column, label: str) -> Column:
    """Extract the integer after ``label``, ignoring case and padding; null unless exactly one field matches."""
    matches = regexp_extract_all(record, lit(rf"(?i)\| *\Q{label}\E([^|]*)"), 1)
    return when(size(matches) == 1, strict_long(trim(get(matches, 0))))


def recover_plays(rejected: DataFrame) -> DataFrame:
    """Recover unambiguous plays from ``rejected`` lines. Columns other than ``line`` are passed through.

    Parsing ignores case, padding, extra fields and the order of labelled fields, and splits concatenated
    lines. Records with a missing, repeated or non-integer value are dropped; values are never inferred.
    """
    record = col("record")
    records = rejected.withColumn(
        "record", explode(split("line", _LOG_LEVEL_LOOKAHEAD))
    )
    plays = with_columns_once(
        records.filter(record.rlike(r"(?i)\A\[INFO\]")),
        user_id=_extract_labelled_integer(record, log_fields.USER_LABEL),
        movie_id=_extract_labelled_integer(record, log_fields.MOVIE_LABEL),
        duration_watched=_extract_labelled_integer(record, log_fields.DURATION_LABEL),
        timestamp=trim(log_fields.time_field(log_fields.message(record))),
    )
    return plays.dropna(subset=PLAY_SCHEMA.names).drop("line", "record")


def repair_timestamps(plays: DataFrame) -> DataFrame:
    """Return plays with malformed timestamps, which time-based analyses exclude, adding ``repaired_timestamp``.

    The repaired value is null unless the original can be resolved to an exact second.
    """
    timestamp = col("timestamp")
    return plays.filter(parse_log_date(timestamp).isNull()).withColumn(
        "repaired_timestamp", normalise_timestamp(timestamp)
    )


def find_spelling_variants(movies: DataFrame) -> DataFrame:
    """Return each genre or country ``spelling`` with its count (``uses``) and canonical form (``standard``).

    Variants differ only in case and padding. The canonical form is the most frequent variant, trimmed.
    """
    genres = movies.select(
        lit("genres").alias("field"), explode_genres()
    ).withColumnRenamed("genre", "spelling")
    variants = checkpoint(
        genres.union(movies.select(lit("country"), "country"))
        .groupBy("field", "spelling")
        .agg(count("*").alias("uses"))
        .withColumn("folded", lower(trim("spelling")))
        .filter(col("folded") != "")
    )
    most_frequent = min_by("spelling", struct(-col("uses"), "spelling"))
    canonical_spellings = variants.groupBy("field", "folded").agg(
        trim(most_frequent).alias("standard")
    )
    return lookup_join(variants, canonical_spellings, ["field", "folded"]).drop(
        "folded"
    )


def compute_corrected_genre_minutes(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Compare the genre ranking's minutes with the corrected minutes watched, per canonical genre.

    The correction deduplicates plays, counts each genre once per movie and clamps negative durations to 0.
    Empty and blank genre values are grouped under the empty string, so ``counted_minutes`` reconciles with
    the ranking's total.
    """
    duration = col("duration_watched")
    counted = col("counted_minutes")
    corrected = col("corrected_minutes")
    per_movie = (
        plays.groupBy(*PLAY_SCHEMA.names)
        .agg(F.sum(duration).alias("minutes"))
        .groupBy("movie_id")
        .agg(
            F.sum("minutes").alias("minutes"),
            F.sum(greatest(duration, lit(0))).alias("real_minutes"),
        )
    )
    canonical_genres = (
        find_spelling_variants(movies)
        .filter(col("field") == "genres")
        .select(col("spelling").alias("genre"), "standard")
    )
    genres = (
        lookup_join(count_genre_mentions(movies), canonical_genres, "genre", "left")
        .groupBy("movie_id", coalesce("standard", lit("")).alias("genre"))
        .agg(F.sum("mentions").alias("mentions"))
    )
    return (
        per_movie.join(genres, "movie_id")
        .groupBy("genre")
        .agg(
            F.sum(col("minutes") * col("mentions")).alias("counted_minutes"),
            F.sum("real_minutes").alias("corrected_minutes"),
        )
        .withColumn("overstated_pct", percentage(counted - corrected, corrected))
    )
