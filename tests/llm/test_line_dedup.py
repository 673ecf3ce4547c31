"""Test per-site boilerplate line removal."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    create_docs_df,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_rows,
)
from watchmill.llm import queries, queries_sql
from watchmill.llm.line_dedup import extract_host, remove_boilerplate
from watchmill.scaling.joins import BROADCAST_LIMIT_SETTING
from watchmill.session import session_settings


def get_cleaned_texts(spark, pages, **options):
    docs = create_docs_df(
        spark, [(n, text, None, site) for n, (site, text) in enumerate(pages)]
    )
    return [
        row.text
        for row in remove_boilerplate(docs, **options).orderBy("doc_id").collect()
    ]


def test_max_ratio_is_per_site_and_must_be_exceeded(spark):
    small_site = [("small", "menu\na"), ("small", "b\n  menu\r\n\nc"), ("small", "d")]
    large_site = [
        ("large", "menu\ne"),
        ("large", "menu"),
        ("large", "f\n"),
        ("large", None),
    ]
    expected = ["a", "b\n\nc", "d", "menu\ne", "menu", "f\n", None]
    assert (
        get_cleaned_texts(spark, small_site + large_site, max_ratio=0.5, min_pages=1)
        == expected
    )


def test_counts_line_once_per_page_and_removes_all_occurrences(spark, as_if_large):
    pages = [
        (None, "echo\necho\necho\nfoot"),
        (None, "foot\n\nx\nfoot"),
        (None, "foot"),
        ("other", "foot"),
    ]
    assert get_cleaned_texts(spark, pages, max_ratio=0.1, min_pages=3) == [
        "echo\necho\necho",
        "\nx",
        "",
        "foot",
    ]


def test_count_copies_once_applies_to_numerator_and_denominator(spark, as_if_large):
    pages = [("site", "story\nfoot")] * 20 + [
        ("site", "a\nfoot\nad"),
        ("site", "ad\nb"),
        ("site", None),
        (None, "ad"),
    ]
    options = {"max_ratio": 0.4, "min_pages": 2}
    assert get_cleaned_texts(spark, pages, **options) == [""] * 20 + [
        "a\nad",
        "ad\nb",
        None,
        "ad",
    ]
    assert get_cleaned_texts(spark, pages, **options, count_copies_once=True) == [
        "story"
    ] * 20 + ["a", "b", None, "ad"]


def test_handles_page_with_many_lines(spark):
    lines = [f"line {n}" for n in range(100_000)]
    pages = [("site", "\n".join(lines)), ("site", "\n".join(lines[::2]))]
    assert get_cleaned_texts(spark, pages, min_pages=2) == ["\n".join(lines[1::2]), ""]


def test_lookup_finds_all_boilerplate_lines_for_varied_list_lengths(spark):
    menus = [[f"menu {n}" for n in range(length)] for length in range(35)]
    pages = [
        (f"site {len(menu)}", "\n".join([*menu, body]))
        for menu in menus
        for body in ("a", "b")
    ]
    assert get_cleaned_texts(spark, pages, min_pages=2) == ["a", "b"] * len(menus)


def test_avoids_shuffling_texts_for_many_pages_from_few_sites(spark):
    docs = create_docs_df(
        spark, [(n, f"menu\nstory {n}", None, f"site {n % 3}") for n in range(3_000)]
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        result = remove_boilerplate(docs)
    assert "hashpartitioning" not in get_physical_plan(result)
    assert collect_rows(result.select("doc_id", "text")) == [
        (n, f"story {n}") for n in range(3_000)
    ]


def test_rejects_zero_max_ratio(spark):
    with pytest.raises(ValueError, match="ratio"):
        get_cleaned_texts(spark, [], max_ratio=0)


def test_preserves_all_columns_for_edge_cases(spark):
    docs = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    result = remove_boilerplate(docs, min_pages=2)
    assert result.columns == [*docs.columns, "n_lines", "n_lines_dropped"]
    rows = result.collect()
    expected = [
        (doc_id, "" if doc_id == 9004 else text) for doc_id, text in EDGE_CASE_DOCS
    ]
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(expected)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def test_empty_input(spark):
    assert get_cleaned_texts(spark, []) == []


def test_extracts_host_from_url(spark):
    urls = create_df(
        spark,
        "url string",
        [("https://WWW.Example.com:8080/a?b",), ("not a url",), (None,)],
    )
    assert collect_rows(urls.select(extract_host(col("url")))) == [
        (None,),
        (None,),
        ("example.com",),
    ]


def test_query_matches_reference_sql(spark, medium_tables):
    result = queries.line_dedup(spark, medium_tables).toArrow()
    assert_same_table(result, run_corpus_sql(queries_sql.LINE_DEDUP, medium_tables))
    assert sum(result["n_lines_dropped"].to_pylist()) > 0
