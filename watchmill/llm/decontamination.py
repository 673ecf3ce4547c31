"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from watchmill.llm.columns import filter_by_key
from watchmill.llm.phrase_index import PhraseIndex, doc_key
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import new_scratch_path, materialize_as_parquet

WINDOW_WORDS = 10


def build_temporary_index(docs: DataFrame) -> PhraseIndex:
    """Build an index in the shared scratch directory. To check many benchmarks, build a persistent ``PhraseIndex``."""
    return PhraseIndex.build(docs, new_scratch_path(docs.sparkSession, "postings"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``, which must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        new_word_count = greatest(
            span["end"] - greatest(span["start"], acc["reach"]), lit(0)
        )
        return struct(
            (acc["words"] + new_word_count).alias("words"),
            greatest(acc["reach"], span["end"]).alias("reach"),
        )

    return aggregate(
        spans, struct(lit(0).alias("words"), lit(0).alias("reach")), add_span
    )["words"]


def contamination_report(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 1,
) -> DataFrame:
    """Report each indexed document's overlap with ``benchmark`` (``item_id``, ``text``).

    * ``doc_id`` and ``n_words``.
    * ``spans``: (start, end) word offsets of exact matches of ``ngram_size`` consecutive words of an item, or of the
      whole item if it is shorter. ``n_hit`` counts the covered words, and ``contaminated`` is true if there are any.
    * ``items``: sorted ids of the exactly matched items. ``near_items``: ids of items that match only within ``slop``.

    Only A-Z are lowercased, and words are split on ASCII punctuation and whitespace. Null and empty texts have no
    words, and texts are never truncated. Items with a null id still match but are not listed. Duplicate items count
    once, and duplicate documents each get a row. Other columns are ignored. An empty benchmark matches nothing.
    """
    is_exact = col("exact")
    matches_by_doc = (
        index.search(benchmark, ngram_size, slop)
        .groupBy("doc_key")
        .agg(
            sort_array(collect_set(when(is_exact, struct("start", "end")))).alias(
                "spans"
            ),
            sort_array(collect_set(when(is_exact, col("item_id")))).alias("items"),
            sort_array(collect_set("item_id")).alias("all_items"),
        )
    )
    report = lookup_join(
        index.documents(),
        materialize_as_parquet(matches_by_doc, "leaks"),
        "doc_key",
        "left",
    )
    return report.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "items", "all_items")}
    ).select(
        "doc_id",
        "n_words",
        _count_covered_words(col("spans")).cast("bigint").alias("n_hit"),
        (size("spans") > 0).alias("contaminated"),
        "spans",
        "items",
        array_except("all_items", "items").alias("near_items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that match a benchmark n-gram exactly or within ``slop``, leaving other rows unchanged."""
    matches = build_temporary_index(docs).search(benchmark, ngram_size, slop)
    return filter_by_key(
        docs,
        doc_key(),
        materialize_as_parquet(matches.select("doc_key").distinct(), "leaks"),
        "left_anti",
    )
