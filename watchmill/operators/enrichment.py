"""Join plays to the catalogue, and audit the join for dropped rows and fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from watchmill.functions.log_fields import is_info_line
from watchmill.functions.numbers import total
from watchmill.functions.times import lenient_year
from watchmill.operators.catalogue import get_listed_movies, get_movie_genres
from watchmill.operators.plays import parse_plays, sample_plays, with_play_fields
from watchmill.scaling.joins import lookup_join
from watchmill.schemas import MOVIE_SCHEMA


def enrich_plays(
    plays: DataFrame, movies: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Join each play to every raw catalogue row for its movie. Unmatched plays are dropped."""
    lookup = movies.filter(col("id").isNotNull()).withColumn("movie_id", col("id"))
    return lookup_join(plays, lookup, "movie_id", sample=sample).select(
        *plays.columns, *movies.columns
    )


def enrich_log(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Parse plays from the log and apply ``enrich_plays``. Columns other than ``line`` are passed through."""
    return enrich_plays(parse_plays(lines), movies, sample_plays(lines))


def with_year(plays: DataFrame) -> DataFrame:
    """Add the ``year`` partition column; null if the timestamp does not start with a valid date."""
    return plays.withColumn("year", lenient_year(col("timestamp")))


def with_genre(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per play and distinct ``genre`` of its movie. Plays of movies without genres are dropped."""
    return lookup_join(plays, get_movie_genres(movies), "movie_id")


def aggregate_info_lines(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` and ``minutes`` played per movie, grouping non-play INFO lines under a null movie id.

    This single pass over the log feeds both the genre ranking and ``reconcile_join``.
    """
    is_play = col("reason").isNull()
    return (
        with_play_fields(lines.filter(is_info_line(col("line"))))
        .groupBy(when(is_play, col("movie_id")).alias("movie_id"))
        .agg(
            count("*").alias("lines"),
            F.sum(when(is_play, col("duration_watched"))).alias("minutes"),
        )
    )


def reconcile_join(info_counts: DataFrame, movies: DataFrame) -> DataFrame:
    """Reconcile row counts between the INFO lines and the enriched plays, returning one summary row."""
    catalogue_counts = movies.groupBy(col("id").alias("movie_id")).agg(
        count("*").alias("listings")
    )
    line_count = col("lines")
    listing_count = col("listings")
    play_count = when(col("movie_id").isNotNull(), line_count)
    return info_counts.join(catalogue_counts, "movie_id", "full").agg(
        total(line_count).alias("info_lines"),
        total(play_count).alias("plays"),
        (total(line_count) - total(play_count)).alias("rejected_lines"),
        total(listing_count).alias("catalogue_rows"),
        total(when(listing_count.isNull(), play_count)).alias("unmatched_plays"),
        total(play_count * listing_count).alias("joined_rows"),
        total(play_count * (listing_count - 1)).alias("surplus_rows"),
    )


def audit_join(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Report the joined row count and a ``status`` for each movie id in either input.

    The status is the first match among ``unlisted``, ``conflicting`` (its catalogue rows differ),
    ``repeated``, ``unwatched`` and ``ok``.
    """
    play_counts = plays.groupBy("movie_id").agg(count("*").alias("plays"))
    record_counts = get_listed_movies(movies.groupBy(*MOVIE_SCHEMA.names).count())
    catalogue_counts = record_counts.groupBy("movie_id").agg(
        F.sum("count").alias("catalogue_rows"), count("*").alias("distinct_rows")
    )
    status = (
        when(col("catalogue_rows") == 0, "unlisted")
        .when(col("distinct_rows") > 1, "conflicting")
        .when(col("catalogue_rows") > 1, "repeated")
        .when(col("plays") == 0, "unwatched")
        .otherwise("ok")
    )
    return (
        play_counts.join(catalogue_counts, "movie_id", "full")
        .fillna(0, ["plays", "catalogue_rows", "distinct_rows"])
        .withColumns(
            {"joined_rows": col("plays") * col("catalogue_rows"), "status": status}
        )
    )
