"""Tests for shard balance, contiguous positions and data movement during rebalancing."""

import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_docs_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, get_physical_plan, collect_rows
from watchmill.llm import queries
from watchmill.llm.sharding import (
    SlotMapStore,
    assign_shards,
    plan_shards,
    rebalance,
    with_shard_keys,
    write_shards,
)

DOCS = [(n, random_text(n, 5 + n % 90)) for n in range(3_000)]


def plan_and_assign_shards(spark, rows, shard_count=8):
    records_df = with_shard_keys(with_conflicting_columns(create_docs_df(spark, rows)))
    return assign_shards(records_df, plan_shards(records_df, shard_count))


def shard_imbalance(rows) -> float:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row["size"]
    return (
        (max(shard_sizes.values()) - min(shard_sizes.values()))
        * len(shard_sizes)
        / shard_sizes.total()
    )


def assert_no_gaps(rows, column="position"):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_and_duplicates_are_colocated(spark):
    rows = plan_and_assign_shards(
        spark, DOCS + [(5_000 + n, "a copied text") for n in range(30)]
    ).collect()
    assert {row.shard for row in rows} == set(range(8)) and shard_imbalance(rows) < 0.01
    assert len({row.shard for row in rows if row.text == "a copied text"}) == 1
    assert_no_gaps(rows)


def test_hot_key_is_spread_across_shards(spark):
    rows = plan_and_assign_shards(
        spark, DOCS + [(5_000 + n, random_text(1, 50)) for n in range(1_500)]
    ).collect()
    assert shard_imbalance(rows) < 0.01
    assert max(Counter(row.virtual_slot for row in rows).values()) < 20
    assert_no_gaps(rows)


def test_all_edge_case_rows_are_assigned_a_shard(spark):
    rows = plan_and_assign_shards(spark, EDGE_CASE_DOCS).collect()
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in EDGE_CASE_DOCS
    ]
    assert sort_rows((row.doc_id, row["size"]) for row in rows) == sort_rows(
        expected_sizes
    )
    assert {row["a.b"] for row in rows} == {"a.b"}
    assert_no_gaps(rows)


def test_empty_input_assigns_slots_round_robin(spark):
    assert plan_and_assign_shards(spark, []).count() == 0
    assert plan_shards(
        with_shard_keys(create_docs_df(spark, [])), 2, slot_count=4
    ).shard_of_slot == (0, 1, 0, 1)


def test_adding_or_removing_a_shard_moves_minimal_data(spark):
    records_df = with_shard_keys(create_docs_df(spark, DOCS))
    initial_map = plan_shards(records_df, 8)
    assert rebalance(records_df, initial_map).moves_since(initial_map) == {}

    expanded_map = rebalance(records_df, initial_map, 9)
    before, after = (
        assign_shards(records_df, slot_map).orderBy("doc_id").collect()
        for slot_map in (initial_map, expanded_map)
    )
    moved_bytes = sum(
        old["size"] for old, new in zip(before, after) if old.shard != new.shard
    )
    assert (
        shard_imbalance(after) <= 0.01
        and moved_bytes < 1.1 * sum(row["size"] for row in after) / 9
    )
    assert {
        old
        for old, _ in rebalance(records_df, initial_map, 7)
        .moves_since(initial_map)
        .values()
    } == {7}


def test_store_retains_all_versions_and_rejects_stale_update(spark, tmp_path):
    records_df = with_shard_keys(create_docs_df(spark, DOCS[:50] + EDGE_CASE_DOCS))
    store = SlotMapStore(spark, str(tmp_path))
    map_v1 = plan_shards(records_df, 4, slot_count=64)
    map_v2 = rebalance(records_df, map_v1, 5)
    assert map_v1.scattered and [store.publish(map_v1), store.publish(map_v2)] == [
        map_v1,
        map_v2,
    ]
    assert (store.load(1), store.load()) == (map_v1, map_v2)
    with pytest.raises(ValueError, match="does not follow"):
        store.publish(rebalance(records_df, map_v1, 6))


def test_write_shards_round_trip(spark, tmp_path):
    records_df = with_shard_keys(create_docs_df(spark, DOCS[:100]))
    sharded_df = assign_shards(records_df, plan_shards(records_df, 2, slot_count=8))
    write_shards(sharded_df, f"{tmp_path}/shards")
    columns = ["doc_id", "text", "shard", "position"]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(columns)
    ) == collect_rows(sharded_df.select(columns))


def test_sharding_query_on_sample_data(spark, medium_tables, tmp_path):
    result_df = queries.sharding(spark, medium_tables, map_dir=str(tmp_path))
    rows = result_df.collect()
    docs = read_table_rows(medium_tables, "documents", "doc_id", "text")
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in docs
    }
    assert {row.shard for row in rows} == set(range(40)) and shard_imbalance(
        rows
    ) < 0.01
    assert_no_gaps(rows, "slot")
    assert "Arrow" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    assert (
        queries.sharding(spark, medium_tables, 41, str(tmp_path)).first().map_version
        == 2
    )
