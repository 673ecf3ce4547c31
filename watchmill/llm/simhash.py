"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are read once to compute fingerprints and are never shuffled during clustering. Identical fingerprints are
aggregated before the join, so each text enters the join once regardless of how many duplicates it has.
"""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from xxhash import xxh64_intdigest

from watchmill.llm.batches import map_column_in_batches
from watchmill.llm.columns import text_or_empty
from watchmill.llm.components import connected_components
from watchmill.llm.hamming_join import find_spanning_edges
from watchmill.llm.survivors import identity, apply_dedup_decisions
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import materialize_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprints(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's ``keep`` columns and its 64-bit SimHash ``fingerprint`` as a bigint.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of ``shingle_words`` words, or all words
    of a shorter text, is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than
    half of the hashes, so a text that is null or has no words gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()]
        ]

    return map_column_in_batches(
        docs,
        text_or_empty().cast("binary"),
        lambda: fingerprint_batch,
        "fingerprint bigint",
        keep,
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint`` with its cluster's representative (``leader``) and ``size``."""
    keyed_df = docs.select(identity().alias("identity"), "text")
    fingerprints_df = materialize_as_parquet(
        fingerprints(keyed_df, ["identity"], shingle_words), "fingerprints"
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("identity").alias("leader"), count("*").alias("size")
    )
    distinct_df = materialize_as_parquet(distinct_df, "distinct-fingerprints")

    roots_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_root_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    clusters_df = with_root_df.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("size").alias("size")
    )
    clusters_df = materialize_as_parquet(clusters_df.filter(col("size") > 1), "classes")
    members_df = lookup_join(roots_df, clusters_df, "root").drop("root")
    cluster_lookup_df = members_df.unionByName(
        clusters_df.withColumnRenamed("root", "fingerprint")
    )
    singleton_defaults = {
        "leader": coalesce("leader", "identity"),
        "size": coalesce("size", lit(1)),
    }
    return lookup_join(
        fingerprints_df, cluster_lookup_df, "fingerprint", "left"
    ).withColumns(singleton_defaults)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per row.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``, with no false negatives. Each
    cluster is a connected component, identified by its smallest ID, or null if all of its IDs are null.

    Null and empty texts get fingerprint 0 and are linked like any other. Texts are never truncated. Duplicate rows
    each produce an output row, and sharing an ID does not by itself link rows. Other columns are ignored, and empty
    input produces empty output.
    """
    return _assign_clusters(docs, shingle_words, max_distance).select(
        "identity.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``cluster_near_duplicates`` cluster: the one with the smallest ID."""
    duplicates_df = _assign_clusters(docs, shingle_words, max_distance).filter(
        col("size") > 1
    )
    return apply_dedup_decisions(
        docs, duplicates_df.withColumn("kept", col("identity") == col("leader"))
    )
