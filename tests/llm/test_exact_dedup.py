"""Test exact deduplication against an in-memory reference that groups by normalized text."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_docs_df,
    random_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_table, sort_rows, collect_rows
from watchmill.llm import exact_dedup, queries, queries_sql
from watchmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

HEAVILY_DUPLICATED_DOCS = [
    (n, random_text(n % 40, 6) if n % 3 else "one  and the same" + " " * (n % 7))
    for n in range(900)
]


def brute_force_duplicates(rows, rank=lambda text: 0):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (rank(text or ""), doc_id is None, doc_id)
        )
    return sort_rows(
        (
            doc_id,
            min(members)[2],
            len(members),
            pos == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for pos, (_, _, doc_id) in enumerate(sorted(members))
    )


def test_keeps_lowest_id(spark):
    docs = create_docs_df(
        spark, [(7, "a b"), (3, "ab"), (5, "a\n\tb "), (4, "A b"), (6, "a\u00a0b")]
    )
    assert collect_rows(find_exact_duplicates(docs).drop("text_sha256")) == [
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 3, 3, False),
        (6, 6, 1, True),
        (7, 3, 3, False),
    ]


def test_edge_cases_and_long_texts_differing_in_last_character(spark):
    rows = [*EDGE_CASE_DOCS, (1, LONG_TEXT + "\n"), (2, LONG_TEXT + ".")]
    assert collect_rows(
        find_exact_duplicates(with_conflicting_columns(create_docs_df(spark, rows)))
    ) == brute_force_duplicates(rows)


def test_skewed_group_is_split_across_range_partitions_and_merged(spark):
    docs = create_docs_df(spark, HEAVILY_DUPLICATED_DOCS)
    assert collect_rows(
        find_exact_duplicates(docs, rank=-length("text"))
    ) == brute_force_duplicates(HEAVILY_DUPLICATED_DOCS, lambda text: -len(text))
    partitioned = exact_dedup._range_partition(
        docs, exact_dedup.remove_whitespace(col("text")), lit(0)
    )
    assert (
        partitioned.filter("content = 'oneandthesame'")
        .select("range")
        .distinct()
        .count()
        > 2
    )


def test_more_tasks_than_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_SLICES", 4)
    assert collect_rows(
        find_exact_duplicates(create_docs_df(spark, HEAVILY_DUPLICATED_DOCS))
    ) == brute_force_duplicates(HEAVILY_DUPLICATED_DOCS)


def test_keeps_one_of_many_identical_rows(spark, as_if_large):
    rows = [(1, "again")] * 400 + HEAVILY_DUPLICATED_DOCS[:100]
    assert collect_rows(
        find_exact_duplicates(create_docs_df(spark, rows))
    ) == brute_force_duplicates(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("always the same"))
    rows = [(n, "a long shared opening " * 5 + str(n % 3)) for n in range(300)]
    assert collect_rows(
        find_exact_duplicates(create_docs_df(spark, rows)).drop("text_sha256")
    ) == [row[:4] for row in brute_force_duplicates(rows)]


def test_drop_exact_duplicates_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_rows(deduplicated.select("doc_id", "text")) == sort_rows(
        [EDGE_CASE_DOCS[0], EDGE_CASE_DOCS[3], *EDGE_CASE_DOCS[6:]]
    )


def test_empty_input(spark):
    assert (
        find_exact_duplicates(create_docs_df(spark, [])).count()
        == drop_exact_duplicates(create_docs_df(spark, [])).count()
        == 0
    )


def test_query_matches_reference_sql(spark, medium_tables):
    expected = run_corpus_sql(queries_sql.EXACT_DEDUP, medium_tables)
    assert_same_table(queries.exact_dedup(spark, medium_tables).toArrow(), expected)
