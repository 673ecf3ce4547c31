"""Apply deduplication decisions to documents, including those with null or duplicate IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, struct, xxhash64

from watchmill.llm.columns import filter_by_key, unique_column_name
from watchmill.scaling.scratch import materialize_as_parquet


def identity() -> Column:
    """Return a composite row key built from the ID and text hash, which sorts by ID with nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("content"),
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, given the ``identity`` and ``kept`` flag of every row that has duplicates.

    Kept rows that share an identity are reduced to one. Only those rows are shuffled for that step.
    """
    counts_df = decisions.groupBy("identity").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_df = materialize_as_parquet(
        counts_df.filter(~col("kept") | (col("rows") > 1)), "copies"
    )
    unaffected_df = filter_by_key(
        docs, identity(), affected_df.select("identity"), "left_anti"
    )
    duplicate_keys_df = affected_df.filter("kept").select("identity")
    if not duplicate_keys_df.count():
        return unaffected_df
    key_col = unique_column_name(docs, "identity")
    duplicates_df = filter_by_key(
        docs, identity(), duplicate_keys_df, "left_semi"
    ).withColumn(key_col, identity())
    return unaffected_df.union(duplicates_df.dropDuplicates([key_col]).drop(key_col))
