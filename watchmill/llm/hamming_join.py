"""Hamming-distance self-join of 64-bit fingerprints, implemented as a range join on per-segment bit counts.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segments' bit counts. Flipping
a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints.

Points within Manhattan distance ``d`` differ on at most ``d`` axes. The axes are assigned round-robin to bands, and a
grid of unit cells is built for every combination of all but ``d`` bands. Two such points share a cell in at least one
grid, so neighbouring cells never need to be searched. Within a cell, candidate pairs are pruned by Manhattan distance
and then verified by exact Hamming distance.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    ceil,
    col,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from watchmill.llm.columns import collection_literal
from watchmill.llm.components import local_connected_components
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import materialize_as_parquet

_BITS = 64
# Replicating a point to one more grid costs about as much as this many comparisons.
_COMPARISONS_PER_ROW = 100
_SAMPLES_PER_PART = 16
_MAX_BUFFERED_EDGES = 1 << 20


def _to_signed_int64(value: int) -> int:
    return value - (value >> _BITS - 1 << _BITS)


def embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a point by unary-encoding each segment's bit count in that segment's low bits.

    With this encoding, the Manhattan distance between two points is the number of bits in which they differ.
    """
    unary = collection_literal(
        [(1 << count) - 1 for count in range(segment_bits + 1)], "array<bigint>"
    )
    point = lit(0)
    for shift in range(0, _BITS, segment_bits):
        count = bit_count(
            shiftrightunsigned(fingerprint, shift).bitwiseAND((1 << segment_bits) - 1)
        )
        point = point.bitwiseOR(shiftleft(get(unary, count), shift))
    return point


def build_grid_masks(
    point_count: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Return one bit mask per grid, selecting the bits of a point that form its cell key.

    More bands give more grids with smaller cells. The band count minimises the estimated cost for ``point_count``
    random points and does not affect the join result.
    """
    n_axes = _BITS // segment_bits
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(band_count: int) -> float:
        points_per_cell = point_count * collision_prob ** (
            n_axes * (1 - max_distance / band_count)
        )
        return comb(band_count, max_distance) * (
            _COMPARISONS_PER_ROW + points_per_cell / 2
        )

    n_bands = min(range(max_distance + 1, n_axes + 1), key=estimate_cost)
    mask = (1 << segment_bits) - 1
    band_masks = [
        sum(mask << axis * segment_bits for axis in range(band, n_axes, n_bands))
        for band in range(n_bands)
    ]
    return [
        _to_signed_int64(sum(subset))
        for subset in combinations(band_masks, n_bands - max_distance)
    ]


def _assign_tiles(points: DataFrame, masks: list[int], part_size: int) -> DataFrame:
    """Return one row per point and ``tile`` in which it must be compared.

    A tile is either a whole cell or a pair of salt buckets of a skewed cell. Skew is detected from a sample, which
    only affects how the work is distributed.
    """

    def assign_cells(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "mask", explode(collection_literal(masks, "array<bigint>"))
        )
        return exploded.withColumn(
            "cell", xxhash64("mask", col("point").bitwiseAND(col("mask")))
        )

    sample_modulus = max(part_size // _SAMPLES_PER_PART, 1)
    sampled = assign_cells(
        points.filter(pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0)
    )
    n_parts = ceil(F.count("*") * sample_modulus / part_size).cast("int").alias("parts")
    skewed = materialize_as_parquet(
        sampled.groupBy("cell").agg(n_parts).filter(col("parts") > 2), "crowded-cells"
    )

    salt = pmod(F.hash("fingerprint"), col("parts"))
    other_salt = col("other")
    other_salts = array_remove(sequence(lit(0), col("parts") - 1), salt)
    paired = lookup_join(assign_cells(points), skewed, "cell", "left").withColumn(
        "other", explode_outer(other_salts)
    )
    tile = xxhash64("cell", least(salt, other_salt), greatest(salt, other_salt))
    return paired.select(tile.alias("tile"), "point", "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile into column arrays, so that no tile spans two batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.concatenate(
            [pending, [column.to_numpy() for column in batch.columns]], axis=1
        )
        complete, pending = np.split(
            columns, np.searchsorted(columns[0], columns[0, -1:]), axis=1
        )
        yield complete
    yield pending


def _find_edges_within_tiles(columns: np.ndarray, max_distance: int) -> np.ndarray:
    """Find spanning edges by comparing each point with the one ``offset`` rows ahead, for all offsets in its tile."""
    tiles, points, fingerprints = columns

    def filter_by_distance(
        values: np.ndarray, indices: np.ndarray, offset: int
    ) -> np.ndarray:
        return indices[
            np.bitwise_count(
                (values[indices] ^ values[indices + offset]).view(np.uint64)
            )
            <= max_distance
        ]

    remaining_in_tile = (
        np.searchsorted(tiles, tiles, side="right") - np.arange(len(tiles)) - 1
    )
    active = np.arange(len(tiles))
    edges = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        active = active[remaining_in_tile[active] >= offset]
        matches = filter_by_distance(
            fingerprints, filter_by_distance(points, active, offset), offset
        )
        edges.append(np.stack([fingerprints[matches], fingerprints[matches + offset]]))
        n_buffered += len(matches)
        if n_buffered > _MAX_BUFFERED_EDGES:
            edges = [local_connected_components(np.concatenate(edges, axis=1))]
            n_buffered = 0
    return local_connected_components(np.concatenate(edges, axis=1))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    part_size: int = 2_048,
) -> DataFrame:
    """Return edges that span the connected components formed by all pairs within ``max_distance`` bits.

    Each edge links a ``node`` to a smaller ``root``. ``fingerprints`` must be distinct and is scanned several times.
    Narrower segments preserve more of a fingerprint and so give smaller cells. No task compares much more than twice
    ``part_size`` points with each other.
    """
    if segment_bits not in (2, 4, 8) or not 0 <= max_distance < _BITS // segment_bits:
        raise ValueError(
            "Segments have 2, 4 or 8 bits, and there must be more of them than bits may differ."
        )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_by_tile(batches):
            yield pa.record_batch(
                list(_find_edges_within_tiles(columns, max_distance)),
                names=["node", "root"],
            )

    points = fingerprints.select(
        "fingerprint",
        embed_fingerprint(col("fingerprint"), segment_bits).alias("point"),
    )
    tiles = _assign_tiles(
        points, build_grid_masks(points.count(), max_distance, segment_bits), part_size
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(join_tiles, "node bigint, root bigint")
    )
