"""Cluster viewers into segments with similar genre distributions."""

from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    format_string,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from watchmill.models.fitting import cluster_users
from watchmill.operators.enrichment import with_genre
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.windows import with_position


class Segmentation(NamedTuple):
    """Clustering result: ``members`` has one row per user; ``mixes`` has each segment's size and mean genre shares."""

    members: DataFrame
    mixes: DataFrame


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector. Deserializing it from JSON is the only way to do so without a Python UDF."""
    fields = (
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(struct(*fields).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _build_genre_share_vectors(counts: DataFrame) -> DataFrame:
    """Build a ``features`` vector of genre shares for each user, with one dimension per genre."""
    genres = checkpoint(
        with_position(checkpoint(counts.select("genre").distinct()), None, ["genre"])
    )
    entry = struct((col("position") - 1).alias("dimension"), "plays")
    users = (
        lookup_join(counts, genres, "genre")
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            F.sum("plays").alias("all"),
        )
    )
    shares = transform("entries", lambda entry: entry["plays"] / col("all"))
    return users.select(
        "user_id",
        _sparse_vector(genres.count(), col("entries.dimension"), shares).alias(
            "features"
        ),
    )


def describe_segments(mixes: DataFrame) -> DataFrame:
    """Format one summary ``line`` per ``segment`` with its size and all genre shares in descending order."""
    share_text = format_string("%s %.3g%%", "genre", 100 * col("mean_share"))
    sorted_shares = sort_array(
        collect_list(struct(-col("mean_share"), share_text.alias("text")))
    )["text"]
    line = format_string(
        "Segment %d, %d users: %s", "segment", "users", array_join(sorted_shares, ", ")
    )
    return mixes.groupBy("segment", "users").agg(line.alias("line")).drop("users")


def segment_viewers(
    plays: DataFrame, movies: DataFrame, num_segments: int = 8
) -> Segmentation:
    """Cluster users by each genre's share of their plays, counting a play once for each of its genres.

    ``distance`` is the Euclidean distance, over all genres, from a user to the centroid of their ``segment``.
    """
    counts = checkpoint(
        with_genre(plays, movies)
        .groupBy("user_id", "genre")
        .agg(count("*").alias("plays"))
    )
    users = cluster_users(
        _build_genre_share_vectors(counts), num_segments
    ).withColumnRenamed("cluster", "segment")
    totals = counts.groupBy("user_id").agg(F.sum("plays").alias("genre_plays"))
    share, mean = col("share"), col("mean_share")
    shares = checkpoint(
        counts.join(totals, "user_id")
        .join(users, "user_id")
        .withColumn("share", col("plays") / col("genre_plays"))
    )

    # Both broadcast tables below are small, with one row per segment.
    sizes = broadcast(users.groupBy("segment").agg(count("*").alias("users")))
    share_sums = (
        shares.groupBy("segment", "genre")
        .agg(F.sum(share).alias("share"))
        .join(sizes, "segment")
    )
    mixes = checkpoint(
        share_sums.select(
            "segment", "users", "genre", (share / col("users")).alias("mean_share")
        )
    )
    sq_norms = broadcast(
        mixes.groupBy("segment").agg(F.sum(mean * mean).alias("squared_length"))
    )

    sq_sums = (
        lookup_join(shares, mixes, ["segment", "genre"])
        .groupBy("user_id", "genre_plays", "segment")
        .agg(
            F.sum((share - mean) ** 2).alias("over_own_genres"),
            F.sum(mean * mean).alias("covered"),
        )
    )
    # Genres that a user never played have a share of zero, so each contributes its squared centroid value.
    unplayed_sq_distance = greatest(col("squared_length") - col("covered"), lit(0.0))
    distance = sqrt(col("over_own_genres") + unplayed_sq_distance).alias("distance")
    return Segmentation(
        sq_sums.join(sq_norms, "segment").select(
            "user_id", "genre_plays", "segment", distance
        ),
        mixes,
    )
