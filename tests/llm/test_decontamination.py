"""Test index-based decontamination against a brute-force scan of every position."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_docs_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_rows
from watchmill.llm import queries
from watchmill.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    build_temporary_index,
)
from watchmill.llm.phrase_index import PhraseIndex


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


def split_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def sliding_windows(text, window_size):
    words = split_words(text)
    return [
        words[start : start + window_size]
        for start in range(max(len(words) - window_size, 0) + 1)
        if words
    ]


def brute_force_contamination(docs, items, window_size=10):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in sliding_windows(text, window_size):
            item_ids_by_window[window].add(item_id)
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_window[words[start : start + size]]
        yield doc_id, len(words), len(hit_positions), bool(hit_positions), sorted(
            matched_item_ids - {None}
        )


def report(spark, docs, items):
    index = build_temporary_index(with_conflicting_columns(create_docs_df(spark, docs)))
    return collect_rows(
        contamination_report(
            index, with_conflicting_columns(create_benchmark_df(spark, items))
        ).drop("spans", "near_items")
    )


def test_report_matches_brute_force_for_varied_item_lengths_and_edge_cases(spark):
    long_item = random_text(5, 300).split()
    items = [
        (1, "one two three four five six seven eight nine ten eleven"),
        (2, " ".join(long_item)),
        (3, "Same ROW"),
        (3, "same row"),
        (4, "?!"),
        (5, None),
        (None, "quite another"),
        (6, "été"),
        (7, "Straße ÉtÉ"),
        (8, LONG_TEXT[-200:]),
    ]
    docs = [
        *EDGE_CASE_DOCS,
        (1, "So: TWO three-four five_six seven\neight nine ten eleven, twelve"),
        (2, "one two three four five six seven eight nine"),
        (3, " ".join(long_item[40:130] + ["pause"] + long_item[290:] * 2)),
    ]
    actual = report(spark, docs, items)
    assert actual == sort_rows(brute_force_contamination(docs, items))
    assert [row[:3] for row in actual if row[0] in (1, 2, 3)] == [
        (1, 12, 10),
        (2, 9, 0),
        (3, 111, 110),
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_with_small_vocabulary(
    spark, as_if_large, tmp_path, slop
):
    rng = random.Random(slop)
    docs, items = (
        [
            (n, " ".join(rng.choices("abcde", k=rng.randint(1, max_words))))
            for n in range(8)
        ]
        for max_words in (200, 12)
    )
    PhraseIndex.build(create_docs_df(spark, docs), f"{tmp_path}/index")
    index = PhraseIndex(spark, f"{tmp_path}/index")
    matches = index.search(create_benchmark_df(spark, items), 4, slop).join(
        index.documents(), "doc_key"
    )
    expected = [
        (
            doc_id,
            item_id,
            item_position,
            start,
            words[start : start + len(window)] == window,
        )
        for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs)
        for item_id, text in items
        for item_position, window in enumerate(sliding_windows(text, 4))
        for start in range(len(words))
        if words[start] == window[0]
        and all(
            word in words[max(pos - slop, 0) : pos + slop + 1]
            for pos, word in enumerate(window, start)
        )
    ]
    assert collect_rows(
        matches.select("doc_id", "item_id", "item_position", "start", "exact")
    ) == sorted(expected)


def test_inserted_word_is_near_match_but_not_contamination(spark):
    docs = create_docs_df(spark, [(1, "a b c d e and f g h i j")])
    row = contamination_report(
        build_temporary_index(docs),
        create_benchmark_df(spark, [(7, "a b c d e f g h i j")]),
    ).first()
    assert (row.n_hit, row.contaminated, row["items"], row.near_items) == (
        0,
        False,
        [],
        [7],
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    decontaminated = drop_contaminated(
        docs,
        create_benchmark_df(
            spark, [(1, "without an id"), (2, "this text"), (3, "twice")]
        ),
    )
    assert decontaminated.columns == docs.columns
    assert collect_rows(decontaminated.select("doc_id", "text")) == sort_rows(
        EDGE_CASE_DOCS[:3] + EDGE_CASE_DOCS[4:5] + EDGE_CASE_DOCS[8:]
    )


def test_empty_tables(spark):
    assert report(spark, [], [(1, "a b")]) == []
    assert report(spark, [(1, "a b")], []) == [(1, 2, 0, False, [])]


def test_query_matches_brute_force_on_sample_data(spark, medium_tables):
    docs = read_table_rows(medium_tables, "documents", "doc_id", "text")
    expected = [
        (
            *counts,
            len(items),
            hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest(),
            contaminated,
        )
        for *counts, contaminated, items in brute_force_contamination(
            docs, read_table_rows(medium_tables, "benchmark", "item_id", "text")
        )
    ]
    assert collect_rows(
        queries.decontamination(spark, medium_tables).drop("n_near_items")
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
