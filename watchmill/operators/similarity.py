"""Exact audience similarity between movies, without materializing a row per user and movie pair.

Shared viewer counts are computed as a blockwise sparse matrix product. Movies are partitioned into *bands* with a
bounded number of movies and views, and each band is stored once as a single packed row. A *tile* is a pair of bands.
Its task reads those two rows, so views are not reshuffled or rewritten for each pairing. Counts within a tile are
final, so it emits only each movie's top matches.

A blockbuster is a movie with too many viewers for one band. Its viewers are hash-partitioned across several bands,
and Spark sums the partial counts.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from watchmill.functions.numbers import floor_div
from watchmill.operators import similarity_tile
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint, materialize_as_parquet
from watchmill.scaling.tasks import compute_task_count
from watchmill.scaling.windows import top_per_group, with_running

# Pickle the tile module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(similarity_tile)


def find_co_watched_movies(
    plays: DataFrame,
    partners: int = 5,
    min_shared: int = 3,
    band_movies: int = 1 << 16,
    band_views: int = 1 << 21,
) -> DataFrame:
    """Return each movie's top ``partners`` matches by Jaccard ``similarity``.

    A pair must share at least ``min_shared`` viewers. ``band_movies`` and ``band_views`` bound per-task memory
    and do not affect the result.
    """
    top_pairs = _select_most_similar(
        generate_candidate_pairs(plays, partners, min_shared, band_movies, band_views),
        [],
        partners,
    )
    return top_pairs.select(
        "movie_id", "position", "other_movie_id", "shared_viewers", "similarity"
    )


def generate_candidate_pairs(
    plays: DataFrame, partners: int, min_shared: int, band_movies: int, band_views: int
) -> DataFrame:
    """Return up to ``partners`` candidates per movie and band, a superset of each movie's overall top matches."""
    view_keys = ["user_id", "movie_id"]
    num_tasks = compute_task_count(plays)
    views = (
        plays.select(view_keys)
        .dropna(subset="movie_id")
        .repartition(num_tasks, *view_keys)
        .distinct()
    )
    views = materialize_as_parquet(views.sortWithinPartitions("movie_id"), "views")
    movies = _assign_bands(
        views, min_shared, min(band_movies, similarity_tile.MAX_MOVIES), band_views
    )
    is_blockbuster = col("size") > band_views
    bands = _pack_bands(views, movies.filter(~is_blockbuster), col("band"), num_tasks)
    find_top_pairs = partial(
        similarity_tile.best_partners, partners=partners, min_shared=min_shared
    )
    candidates = _map_band_pairs(bands, bands, find_top_pairs).drop("band")
    blockbusters = movies.filter(is_blockbuster)
    if blockbusters.isEmpty():
        return candidates

    # A blockbuster also spans the bands preceding its own, so no other movie is assigned those band numbers.
    salted_band = col("band") - pmod(
        xxhash64("user_id"), floor_div(col("size"), band_views)
    )
    blockbuster_bands = _pack_bands(views, blockbusters, salted_band, num_tasks)
    partial_counts = _map_band_pairs(
        bands.unionByName(blockbuster_bands),
        blockbuster_bands,
        similarity_tile.all_partners,
    )
    return candidates.unionByName(
        _merge_partial_counts(partial_counts, partners, min_shared)
    )


def _select_most_similar(pairs: DataFrame, keys: list[str], partners: int) -> DataFrame:
    shared = col("shared_viewers")
    scored = pairs.withColumn("similarity", shared / (col("both_sizes") - shared))
    return top_per_group(
        scored, ["movie_id", *keys], [desc("similarity"), "other_movie_id"], partners
    )


def _assign_bands(
    views: DataFrame, min_shared: int, band_movies: int, band_views: int
) -> DataFrame:
    """Assign a ``band`` to each movie with at least ``min_shared`` viewers, by ascending audience ``size``."""
    size = col("size")
    movies = checkpoint(
        views.groupBy("movie_id")
        .agg(count("*").alias("size"))
        .filter(size >= min_shared)
    )
    weight = greatest(size, lit(-(-band_views // band_movies)))
    cumulative = with_running(
        movies, None, ["size", "movie_id"], sums={"filled": weight}
    )
    return checkpoint(
        cumulative.select(
            "movie_id", size, floor_div(col("filled") - 1, band_views).alias("band")
        )
    )


def _pack_bands(
    views: DataFrame, movies: DataFrame, band: Column, num_tasks: int
) -> DataFrame:
    """Pack the views of ``movies`` into one row per ``band``, with one partition per band up to ``num_tasks``."""
    banded = lookup_join(views.dropna(subset="user_id"), movies, "movie_id").withColumn(
        "band", band.cast("int")
    )
    last_band = movies.agg(F.max("band")).first()[0] or 0
    bands = banded.repartitionById(min(last_band + 1, num_tasks), "band").groupBy(
        "band"
    )
    return checkpoint(bands.applyInArrow(similarity_tile.pack, similarity_tile.BAND))


def _map_band_pairs(
    left: DataFrame, right: DataFrame, count_fn: Callable[..., Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``count_fn`` to every pair of bands where ``left.band <= right.band``."""

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(*batch.columns):
                yield from count_fn(*map(similarity_tile.unpack, tile))

    left = left.select(struct("*").alias("left"))
    right = right.select(struct("*").alias("right"))
    tiles = left.crossJoin(right.hint("shuffle_replicate_nl")).filter(
        col("left.band") <= col("right.band")
    )
    return tiles.mapInArrow(process_tiles, similarity_tile.RESULT)


def _merge_partial_counts(
    partial_counts: DataFrame, partners: int, min_shared: int
) -> DataFrame:
    """Sum the partial counts from blockbuster bands and return the top candidate pairs in both directions."""
    ids = array("movie_id", "other_movie_id")
    side = col("side")
    pairs = (
        partial_counts.groupBy("movie_id", "other_movie_id", "both_sizes")
        .agg(
            F.sum("shared_viewers").alias("shared_viewers"), F.max("band").alias("band")
        )
        .filter(col("shared_viewers") >= min_shared)
        .withColumn("side", explode(lit([0, 1])))
        .withColumns({"movie_id": ids[side], "other_movie_id": ids[1 - side]})
    )
    return _select_most_similar(pairs, ["band"], partners).select(
        "movie_id", "other_movie_id", "shared_viewers", "both_sizes"
    )
