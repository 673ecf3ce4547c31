"""Compute one block of the sparse matrix product in ``similarity``.

Within a band, a movie is identified by its 16-bit index into the sorted ids, so a pair of movies fits in a 32-bit
key. Shared viewers are counted by sorting those keys in batches of bounded size.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_MOVIES = 1 << 16
BAND = "band int, ids binary, sizes binary, users binary, lengths binary, movies binary"
RESULT = "movie_id bigint, other_movie_id bigint, shared_viewers bigint, both_sizes bigint, band bigint"

_TYPES = {
    "ids": np.int64,
    "sizes": np.int64,
    "users": np.int64,
    "lengths": np.int32,
    "movies": np.uint16,
}
_PAIRS_AT_ONCE = 1 << 19
_MASK_BITS = 64


class Band(NamedTuple):
    """A band's movie ``ids``, audience ``sizes`` and ``users``, with per-user lists concatenated in ``movies``."""

    number: int
    ids: np.ndarray
    sizes: np.ndarray
    users: np.ndarray
    lengths: np.ndarray
    movies: np.ndarray

    def lists(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of the movie lists for the given user indices."""
        lengths = self.lengths[users].astype(np.int64)
        return np.cumsum(self.lengths)[users] - lengths, lengths


def pack(views: pa.Table) -> pa.Table:
    """Serialize the views of one band into a single row."""
    user_ids = views["user_id"].to_numpy()
    ids, first_indices, movies = np.unique(
        views["movie_id"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes = views["size"].to_numpy()[first_indices]
    arrays = (
        ids,
        sizes,
        *np.unique(user_ids, return_counts=True),
        movies[np.argsort(user_ids)],
    )
    packed = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_TYPES.items(), arrays)
    }
    return pa.table({"band": views["band"][:1], **packed})


def unpack(row: pa.StructScalar) -> Band:
    """Deserialize a row produced by ``pack`` into a ``Band``."""
    return Band(
        row["band"].as_py(),
        *(np.frombuffer(row[name].as_buffer(), dtype) for name, dtype in _TYPES.items())
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _exclude_views(
    band: Band, users: np.ndarray, max_per_movie: int
) -> tuple[Band, np.ndarray, np.ndarray]:
    """Remove each movie's first ``max_per_movie`` views by the users at the given indices.

    Return the filtered band and two bitmasks per movie: which of those users watched it, and which were excluded.
    """
    viewed, excluded = np.zeros((2, len(band.ids)), np.uint64)
    lengths = band.lengths.copy()
    keep_mask = np.ones(len(band.movies), bool)
    for bit, (user, start, length) in enumerate(zip(users, *band.lists(users))):
        movies = band.movies[start : start + length]
        should_exclude = np.bitwise_count(viewed[movies]) < max_per_movie
        viewed[movies] |= np.uint64(1 << bit)
        excluded[movies[should_exclude]] |= np.uint64(1 << bit)
        keep_mask[start : start + length] = ~should_exclude
        lengths[user] -= should_exclude.sum()
    return (
        band._replace(lengths=lengths, movies=band.movies[keep_mask]),
        viewed,
        excluded,
    )


def _iter_sorted_pair_keys(
    left: Band, right: Band, left_users: np.ndarray, right_users: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield sorted batches of pair keys, with each key repeated once per shared viewer.

    All keys for a left movie are in the same batch, and it has at most one key per view in the right band.
    """
    starts, lengths = left.lists(left_users)
    movies = left.movies[_concat_ranges(starts, lengths)]
    order = np.argsort(movies, kind="stable")
    movies = movies[order].astype(np.uint32) * MAX_MOVIES
    users = np.repeat(np.arange(len(left_users)), lengths)[order]
    starts, lengths = (values[users] for values in right.lists(right_users))
    split_points = np.searchsorted(
        np.cumsum(lengths), np.arange(0, lengths.sum(), _PAIRS_AT_ONCE)
    )
    for start, end in pairwise(
        [*np.unique(np.searchsorted(movies, movies[split_points])), len(movies)]
    ):
        batch = slice(start, end)
        yield np.sort(
            np.repeat(movies[batch], lengths[batch])
            + right.movies[_concat_ranges(starts[batch], lengths[batch])]
        )


def _count_shared_viewers(
    left: Band, right: Band, min_shared: int
) -> Iterator[np.ndarray]:
    """Yield stacked left movie indices, right movie indices and counts for pairs with at least ``min_shared`` viewers.

    Uses prefix filtering: a qualifying pair still shares a viewer after each movie's ``min_shared - 1`` heaviest users
    are excluded. Their views are therefore skipped when generating pairs, then added back to the candidates' counts.
    """
    insertion_points = np.minimum(
        np.searchsorted(right.users, left.users), len(right.users) - 1
    )
    left_users = np.flatnonzero(right.users[insertion_points] == left.users)
    right_users = insertion_points[left_users]
    pairs_per_user = (
        left.lengths[left_users].astype(np.int64) * right.lengths[right_users]
    )
    heavy_users = np.flatnonzero(pairs_per_user > len(left.movies) + len(right.movies))
    heavy_users = heavy_users[np.argsort(-pairs_per_user[heavy_users])[:_MASK_BITS]]
    max_excluded = max(min_shared - 1, 0)
    left, left_viewed, left_excluded = _exclude_views(
        left, left_users[heavy_users], max_excluded
    )
    right, right_viewed, right_excluded = _exclude_views(
        right, right_users[heavy_users], max_excluded
    )
    offset = max(max_excluded - len(heavy_users), 0)
    for pair_keys in _iter_sorted_pair_keys(left, right, left_users, right_users):
        shifted = pair_keys[offset:]
        pair_keys, counts = np.unique(
            shifted[shifted == pair_keys[: len(shifted)]], return_counts=True
        )
        left_idx = (pair_keys // MAX_MOVIES).astype(np.int64)
        right_idx = (pair_keys % MAX_MOVIES).astype(np.int64)
        uncounted = (left_excluded[left_idx] & right_viewed[right_idx]) | (
            left_viewed[left_idx] & right_excluded[right_idx]
        )
        shared = counts + offset + np.bitwise_count(uncounted)
        qualifies = (shared >= min_shared) & (
            left.ids[left_idx] != right.ids[right_idx]
        )
        yield np.stack([left_idx[qualifies], right_idx[qualifies], shared[qualifies]])


def _select_top_pairs(
    band: Band, other_band: Band, pairs: np.ndarray, partners: int
) -> np.ndarray:
    movies, other_movies, shared = pairs
    similarity = shared / (band.sizes[movies] + other_band.sizes[other_movies] - shared)
    # Split each movie's pairs into k = partners buckets. The smallest bucket maximum is a lower bound on its
    # top-k scores, so pairs below that can be pruned before sorting.
    bucket_max = np.zeros((max(partners, 1), len(band.ids)))
    np.maximum.at(
        bucket_max.ravel(),
        other_movies % len(bucket_max) * len(band.ids) + movies,
        similarity,
    )
    indices = np.flatnonzero(similarity >= bucket_max.min(axis=0)[movies])
    indices = indices[
        np.lexsort(
            (
                other_movies[indices].astype(np.uint16),
                -similarity[indices],
                movies[indices].astype(np.uint16),
            )
        )
    ]
    return pairs[
        :,
        indices[
            np.arange(len(indices)) - np.searchsorted(movies[indices], movies[indices])
            < partners
        ],
    ]


def _to_record_batch(band: Band, other_band: Band, pairs: np.ndarray) -> pa.RecordBatch:
    movies, other_movies, shared = pairs
    value_columns = (
        shared,
        band.sizes[movies] + other_band.sizes[other_movies],
        np.full_like(shared, band.number),
    )
    names = ["movie_id", "other_movie_id", "shared_viewers", "both_sizes", "band"]
    return pa.record_batch(
        [band.ids[movies], other_band.ids[other_movies], *value_columns], names
    )


def all_partners(left: Band, right: Band) -> Iterator[pa.RecordBatch]:
    """Yield every pair of a left-band movie and a right-band movie that share at least one viewer."""
    return (
        _to_record_batch(left, right, pairs)
        for pairs in _count_shared_viewers(left, right, 1)
    )


def best_partners(
    left: Band, right: Band, partners: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """For each movie in either band, yield its top ``partners`` matches in the other band."""
    reversed_pairs = []
    for pairs in _count_shared_viewers(left, right, min_shared):
        yield _to_record_batch(
            left, right, _select_top_pairs(left, right, pairs, partners)
        )
        if left.number != right.number:
            reversed_pairs.append(pairs[[1, 0, 2]])
            if sum(
                batch.shape[1] for batch in reversed_pairs
            ) > _PAIRS_AT_ONCE + 2 * partners * len(right.ids):
                reversed_pairs = [
                    _select_top_pairs(right, left, np.hstack(reversed_pairs), partners)
                ]
    if reversed_pairs:
        yield _to_record_batch(
            right,
            left,
            _select_top_pairs(right, left, np.hstack(reversed_pairs), partners),
        )
