"""Tests that sliced windows match native Spark windows while keeping every slice small."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit

from tests.support import create_df, get_physical_plan, collect_rows
from watchmill.scaling.windows import (
    SlicedWindow,
    top_per_group,
    with_position,
    with_running,
)

ORDER_COLUMNS = ["text", "number"]


def _generate_skewed_rows() -> list[tuple]:
    rng = random.Random(11)
    texts = ["", "a", "B", '"\\', "\0", "é", "\uffff", "😀"]
    keys = [-1] * 10 + [2**63 - 1] * 10 + list(range(10))
    return [
        (rng.choice(keys), rng.choice(texts), rng.randint(-40, 40))
        for _ in range(3_000)
    ]


ROWS_BY_DISTRIBUTION = {
    "two_large_keys": _generate_skewed_rows(),
    "many_copies_of_a_row": _generate_skewed_rows() + [(5, "a", 1)] * 2_000,
    "only_copies": [(5, "a", 1)] * 3_000,
}


@pytest.fixture(params=ROWS_BY_DISTRIBUTION)
def rows(request, spark, as_if_large):
    return create_df(
        spark,
        "key bigint, text string, number bigint",
        ROWS_BY_DISTRIBUTION[request.param],
    )


def test_slice_size_is_bounded_on_skewed_data(rows):
    window = SlicedWindow(rows, "key", ORDER_COLUMNS)
    max_slice_rows = (
        window.rows.groupBy(*window.partition_columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < rows.count() / 6


def test_previous_equals_lag(rows):
    window = SlicedWindow(rows, "key", ORDER_COLUMNS)
    native_window = Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    actual_df = window.finish(
        window.rows.withColumns(
            {f"last_{name}": window.previous(name) for name in ORDER_COLUMNS}
        )
    )
    assert collect_rows(actual_df) == collect_rows(
        rows.withColumns(
            {f"last_{name}": lag(name).over(native_window) for name in ORDER_COLUMNS}
        )
    )


@pytest.mark.parametrize("key", ["key", None])
def test_running_aggregates_match_native_window(rows, key):
    number_col = col("number")
    running_window = (
        Window.partitionBy(key or lit(0))
        .orderBy(*ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows if key else rows.drop("key")
    expected_df = rows.withColumns(
        {
            "sum": F.sum(number_col).over(running_window),
            "least": F.min(-number_col).over(running_window),
        }
    )
    assert collect_rows(
        with_running(
            rows, key, ORDER_COLUMNS, {"sum": number_col}, {"least": -number_col}
        )
    ) == collect_rows(expected_df)


def test_unskewed_keys_use_single_shuffle_and_no_join(spark):
    plan = get_physical_plan(
        with_position(spark.range(100).withColumn("key", col("id") % 7), "key", ["id"])
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_df = top_per_group(df, ["key"], [desc("id")], 2)
    assert get_physical_plan(top_df).count("WindowGroupLimit") == 2
    assert collect_rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
