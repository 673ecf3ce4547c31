"""Tests that lookup joins broadcast tables measured to be small and otherwise salt hot keys."""

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from tests.support import create_df, get_physical_plan, collect_rows
from watchmill.scaling.joins import BROADCAST_LIMIT_SETTING, RepeatedJoin, lookup_join
from watchmill.session import session_settings


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where key 1 has about half of the rows and some keys are null."""
    join_key = when(col("id") % 2 == 0, 1).otherwise(nullif(col("id") % 11, lit(10)))
    return spark.range(0, 2_000, numPartitions=16).select("id", join_key.alias("key"))


@pytest.fixture
def lookup(spark):
    return create_df(
        spark,
        "key bigint, text string",
        [(1, "a"), (1, "b"), (2, "x" * 5_000), (None, "c"), (50, None)],
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(6_000, "BroadcastHashJoin"), (4_000, "SortMergeJoin")]
)
def test_measured_lookup_size_determines_join_strategy(
    spark, facts, lookup, limit, strategy
):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        assert strategy in get_physical_plan(lookup_join(facts, lookup, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how, as_if_large):
    assert collect_rows(lookup_join(facts, lookup, "key", how)) == collect_rows(
        facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("by_key", [False, True])
def test_hot_key_is_spread_across_partitions(spark, facts, lookup, as_if_large, by_key):
    facts = facts.repartition("key") if by_key else facts.drop("id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        key_partitions = collect_rows(
            lookup_join(facts, lookup, "key")
            .select("key", spark_partition_id())
            .distinct()
        )
    assert sum(key == 1 for key, _ in key_partitions) > 1


def test_repeated_join_selects_strategy_from_max_rows(spark, facts):
    repeated_join = RepeatedJoin(facts, "key")
    lookup_df = spark.range(5).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        repeated_join.join(lookup_df, max_rows=5)
    )
    assert "SortMergeJoin" in get_physical_plan(
        repeated_join.join(lookup_df, max_rows=10**9)
    )


def test_repeated_join_broadcast_limit_is_cumulative(spark, facts):
    repeated_join = RepeatedJoin(facts, "key")
    lookup_df = spark.range(5).toDF("key")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "300"}):
        is_broadcast = [
            "BroadcastHashJoin"
            in get_physical_plan(repeated_join.join(lookup_df, max_rows=5))
            for _ in range(3)
        ]
    assert is_broadcast == [True, True, False]


def test_repeated_join_shuffles_and_sorts_facts_only_once(spark, facts, as_if_large):
    lookup_df = spark.range(5).toDF("key")
    with RepeatedJoin(facts, "key") as repeated_join:
        joined_df = repeated_join.join(lookup_df, max_rows=5)
        downstream_plan, cache_scan, _ = get_physical_plan(joined_df).partition(
            "InMemoryTableScan"
        )
        assert (
            cache_scan
            and "Exchange" not in downstream_plan
            and "Sort " not in downstream_plan
        )
        assert collect_rows(joined_df) == collect_rows(facts.join(lookup_df, "key"))


def test_rejects_mismatched_join_key_types(facts, lookup):
    with pytest.raises(TypeError, match="types"):
        lookup_join(facts, lookup.withColumn("key", col("key").cast("int")), "key")
