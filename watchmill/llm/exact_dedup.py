"""Sort-based exact deduplication.

Rows are range-partitioned in byte order on sampled boundaries. Spark's external sorter sorts each range, and every
text is compared in full with the previous one. Equality is never decided by a hash.

A boundary is a prefix of a normalised text followed by tie-breakers: its digest, then rank and id. This keeps
boundaries small and lets them split a heavily duplicated text or a common prefix across ranges. The runs of equal
texts at the ends of the ranges are then compared in full in a second pass, using one text per run.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    lag,
    last,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    struct,
    substring,
    when,
)

from watchmill.llm.columns import text_or_empty
from watchmill.llm.survivors import identity, apply_dedup_decisions
from watchmill.scaling.sampling import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    SLICES_PER_TASK,
    parallelism,
)
from watchmill.scaling.scratch import materialize_as_parquet
from watchmill.scaling.windows import SlicedWindow

_SPLITTER_CHARS = 32
_PREFERENCE = ["rank", "id_order"]
_LAST = 2**63 - 1


def remove_whitespace(text: Column) -> Column:
    """Remove spaces, tabs and line breaks (U+0020 and U+0009 to U+000D) from ``text``."""
    return regexp_replace(text, r"\s+", "")


def _build_sort_keys(docs: DataFrame, content: Column, rank: Column) -> DataFrame:
    df = docs.select(
        "doc_id",
        identity().alias("identity"),
        coalesce(content, lit("")).alias("content"),
        coalesce(rank.cast("bigint"), lit(_LAST)).alias("rank"),
        coalesce("doc_id", lit(_LAST)).alias("id_order"),
    )
    return df.withColumns(
        {
            "opening": substring("content", 1, _SPLITTER_CHARS),
            "digest": sha2("content", 256),
        }
    )


def _range_partition(docs: DataFrame, content: Column, rank: Column) -> DataFrame:
    """Build the sort keys and assign each row a ``range`` number using sampled boundaries.

    The boundaries are embedded in the query plan, so their number is capped. If the session's parallelism needs
    more, each range is split into buckets by digest, which keeps equal texts together.
    """
    target_ranges = SLICES_PER_TASK * parallelism(docs.sparkSession)
    sample_size = 2 * SAMPLES_PER_SLICE * min(target_ranges, MAX_SLICES)
    buckets_per_range = math.ceil(target_ranges / MAX_SLICES)
    sample_df = docs.sample(
        fraction=min(1.0, sample_size / max(docs.count(), 1)), seed=17
    )
    sort_columns = ["opening", "digest", *_PREFERENCE]
    ranges = SlicedWindow(
        _build_sort_keys(docs, content, rank),
        None,
        sort_columns,
        _build_sort_keys(sample_df, content, rank),
    )
    return ranges.rows.withColumn(
        "range",
        ranges.slice_number * buckets_per_range
        + pmod(F.hash("digest"), lit(buckets_per_range)),
    )


def _find_duplicate_runs(df: DataFrame) -> DataFrame:
    """Sort each range and label rows with their run of equal texts. Boundary runs retain one copy of the text."""
    ordered_window = Window.partitionBy("range").orderBy("content", *_PREFERENCE)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key = struct("opening", "digest")
    is_run_start = ~col("content").eqNullSafe(lag("content").over(ordered_window))
    is_boundary = (key == F.min(key).over(unbounded_window)) | (
        key == F.max(key).over(unbounded_window)
    )
    flagged_df = df.withColumns(
        {
            "opens": is_run_start,
            "at_end": is_boundary,
            "place": row_number().over(ordered_window),
        }
    )
    pruned_df = flagged_df.withColumn(
        "content", when(col("opens") & col("at_end"), col("content"))
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run_start = last(
        when(col("opens"), struct("place", "doc_id")), ignorenulls=True
    ).over(running_window)
    return (
        pruned_df.withColumn("opener", run_start)
        .withColumns({"run": col("opener.place"), "keep_id": col("opener.doc_id")})
        .withColumn("group_size", count("*").over(Window.partitionBy("range", "run")))
        .select(
            "identity",
            "digest",
            "range",
            "run",
            "opens",
            "keep_id",
            "group_size",
            "content",
            *_PREFERENCE
        )
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge runs of equal texts that were split across ranges. Each range has at most two boundary runs."""
    content_window = Window.partitionBy("content").orderBy(*_PREFERENCE, "range")
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return runs.filter(col("content").isNotNull()).select(
        "range",
        "run",
        first("keep_id").over(unbounded_window).alias("joined_keep_id"),
        F.sum("group_size").over(unbounded_window).alias("joined_size"),
        (row_number().over(content_window) == 1).alias("leads"),
    )


def _decisions(
    docs: DataFrame, content: Column | None, rank: Column | None
) -> DataFrame:
    content = remove_whitespace(text_or_empty()) if content is None else content
    runs = materialize_as_parquet(
        _find_duplicate_runs(
            _range_partition(docs, content, lit(0) if rank is None else rank)
        ),
        "runs",
    )
    return runs.join(
        broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    ).select(
        "identity",
        coalesce("joined_keep_id", "keep_id").alias("keep_id"),
        coalesce("joined_size", "group_size").alias("group_size"),
        (col("opens") & coalesce("leads", lit(True))).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def find_exact_duplicates(
    docs: DataFrame, content: Column | None = None, rank: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` flag and content hash (``text_sha256``).

    Rows are duplicates if they have the same ``content``, which defaults to the text with whitespace removed. Each
    group keeps the row with the lowest integer ``rank``, or the smallest id if ranks are tied or not given.

    Null texts are treated as empty, and null ranks and ids sort last. Among rows with the same id and text, exactly
    one is kept. Texts are compared in full. Other columns are ignored, and empty input returns an empty result.
    """
    return _decisions(docs, content, rank).select(
        "identity.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, rank: Column | None = None
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return apply_dedup_decisions(
        docs, _decisions(docs, content, rank).filter(col("group_size") > 1)
    )
