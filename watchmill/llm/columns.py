"""Column expressions shared by several operators."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from watchmill.scaling.joins import JoinType, lookup_join

_SAMPLING_BUCKETS = 2**53


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def collection_literal(value: list | Mapping, ddl_type: str) -> Column:
    """Build an array or map literal of ``ddl_type``. Passing it as JSON takes one JVM call instead of one per item."""
    return from_json(lit(json.dumps(value)), ddl_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_key(
    df: DataFrame, key: Column, keys_df: DataFrame, how: JoinType
) -> DataFrame:
    """Keep rows whose ``key`` is (``left_semi``) or is not (``left_anti``) in the single-column ``keys_df``."""
    join_key = unique_column_name(df, "key")
    return lookup_join(
        df.withColumn(join_key, key), keys_df.toDF(join_key), join_key, how
    ).drop(join_key)


def in_stratified_sample(
    label: Column, label_counts: Mapping, samples_per_label: int
) -> Column:
    """Return a deterministic filter for about ``samples_per_label`` documents per label, given ``label_counts``."""
    fractions = collection_literal(
        {
            str(value): samples_per_label / count
            for value, count in label_counts.items()
        },
        "map<string,double>",
    )
    return pmod(
        xxhash64("doc_id"), lit(_SAMPLING_BUCKETS)
    ) / _SAMPLING_BUCKETS < try_element_at(fractions, label.cast("string"))
