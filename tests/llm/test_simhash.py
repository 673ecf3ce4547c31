"""Check SimHash fingerprints against a reference implementation, and clusters against an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_docs_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_rows
from watchmill.llm import hamming_join, queries
from watchmill.llm.components import connected_components
from watchmill.llm.hamming_join import (
    embed_fingerprint,
    build_grid_masks,
    find_spanning_edges,
)
from watchmill.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from watchmill.session import session_settings

ARTICLE = random_text(3, 2_000)
NEAR_DUPLICATES = [
    (5, ARTICLE),
    (4, f"{ARTICLE} and more"),
    (6, ARTICLE.upper().replace(" ", "\n ")),
    (3, random_text(4, 2_000)),
]


def signed(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def reference_fingerprint(text) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: list[int], max_distance: int = 4
) -> list[set[int]]:
    clusters = []
    for value in set(fingerprints):
        matching_clusters = [
            members
            for members in clusters
            if any((value ^ other).bit_count() <= max_distance for other in members)
        ]
        clusters = [
            members for members in clusters if members not in matching_clusters
        ] + [{value}.union(*matching_clusters)]
    return clusters


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for cluster in cluster_fingerprints([value for _, value in fingerprints]):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in cluster
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, value, min_doc_id, len(members)) for doc_id, value in members
        )


def flip_random_bits(
    value: int, count: int, rng: random.Random, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), count))


def create_fingerprints_df(spark, fingerprints):
    return create_df(
        spark, "fingerprint bigint", [(signed(value),) for value in set(fingerprints)]
    )


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_embedded_hamming_distance_equals_manhattan_distance_of_popcounts(
    spark, segment_bits
):
    fingerprints = [
        0,
        2**64 - 1,
        *(random.Random(n).getrandbits(64) for n in range(20)),
    ]
    points = dict(
        create_fingerprints_df(spark, fingerprints)
        .select("fingerprint", embed_fingerprint(col("fingerprint"), segment_bits))
        .collect()
    )
    segment_masks = [
        (1 << segment_bits) - 1 << shift for shift in range(0, 64, segment_bits)
    ]
    for a, b in zip(fingerprints, fingerprints[1:]):
        manhattan = sum(
            abs((a & mask).bit_count() - (b & mask).bit_count())
            for mask in segment_masks
        )
        assert (
            ((points[signed(a)] ^ points[signed(b)]) % 2**64).bit_count()
            == manhattan
            <= (a ^ b).bit_count()
        )


@pytest.mark.parametrize("point_count", [0, 10**5, 10**7, 10**10])
def test_any_four_axes_are_excluded_by_at_least_one_grid_mask(point_count):
    masks = build_grid_masks(point_count, 4, 2)
    rng = random.Random(0)
    for _ in range(3_000):
        changed_bits = sum(3 << 2 * axis for axis in rng.sample(range(32), 4))
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "part_size"),
    [(4, 2, 2_048), (4, 2, 16), (3, 8, 32)],
)
def test_spanning_edge_components_match_brute_force(
    spark, as_if_large, max_distance, segment_bits, part_size
):
    rng = random.Random(part_size)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    fingerprints += [
        flip_random_bits(fingerprints[2], rng.randint(1, 6), rng, among=12)
        for _ in range(200)
    ]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.randint(3, 5), rng)
        )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        components_df = connected_components(
            find_spanning_edges(
                create_fingerprints_df(spark, fingerprints),
                max_distance,
                segment_bits,
                part_size,
            )
        )
    clusters = [
        sorted(map(signed, members))
        for members in cluster_fingerprints(fingerprints, max_distance)
    ]
    assert collect_rows(components_df) == sorted(
        (node, root) for root, *others in clusters for node in others
    )


def test_skewed_cell_is_split_into_tiles(spark):
    points_df = create_fingerprints_df(spark, range(1_000)).withColumn(
        "point", lit(0).cast("bigint")
    )
    tile_sizes_df = (
        hamming_join._assign_tiles(points_df, [1], part_size=64).groupBy("tile").count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 3 * 64


def test_long_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges_df = create_df(
        spark,
        "node bigint, root bigint",
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
    )
    assert collect_rows(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 200)
    ]


def test_clusters_near_duplicates_and_edge_case_rows(spark):
    rows = NEAR_DUPLICATES + EDGE_CASE_DOCS
    actual = collect_rows(
        cluster_near_duplicates(with_conflicting_columns(create_docs_df(spark, rows)))
    )
    assert actual == sort_rows(
        (doc_id, signed(value), *rest)
        for doc_id, value, *rest in brute_force_clusters(rows)
    )
    assert [row[2] for row in actual if row[0] in (3, 4, 5, 6, 9003)] == [
        3,
        4,
        4,
        4,
        9001,
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, NEAR_DUPLICATES + EDGE_CASE_DOCS)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df.select("doc_id")) == [
        (n,) for n in (None, -9006, 3, 4, 9001, 9004, 9005, 9005, 2**63 - 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_near_duplicates(create_docs_df(spark, [])).count()
        == cluster_near_duplicates(create_docs_df(spark, [])).count()
        == 0
    )


def test_simhash_dedup_query_on_sample_data(spark, medium_tables):
    docs = read_table_rows(medium_tables, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, f"{value:016x}", *rest)
        for doc_id, value, *rest in brute_force_clusters(docs)
    )
    assert collect_rows(queries.simhash_dedup(spark, medium_tables)) == expected
