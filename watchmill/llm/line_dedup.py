"""Boilerplate removal: drop lines that appear on too large a share of a site's pages.

Texts are scanned twice, once to count lines and once to rewrite them. Counting only shuffles partial aggregates per
(site, line), so even a site with a third of all pages causes no skew.

Each page is then joined to its site's boilerplate list. That list is shorter than the site's mean lines per page
divided by the ratio, so the lookup table grows with the number of sites rather than pages. Texts are shuffled only if
there are too many sites to broadcast it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    log2,
    lower,
    regexp_replace,
    sequence,
    sort_array,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zip_with,
)

from watchmill.llm.columns import unique_column_name
from watchmill.scaling.columns import with_columns_once
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import materialize_as_parquet


def extract_host(url: Column) -> Column:
    """Return a URL's lowercased host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\r"))
    return when(trimmed != "", xxhash64(trimmed))


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check whether ``sorted_array`` contains ``value`` using binary search. Return false if either is null."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    bits = sequence(ceil(log2(array_size(sorted_array))).cast("int"), lit(0))
    return coalesce(
        get(sorted_array, aggregate(bits, lit(0), advance)) == value, lit(False)
    )


def _hash_pages(docs: DataFrame, site_hash: Column) -> DataFrame:
    """Hash each page's ``site``, ``content`` and distinct ``lines``. ``lines`` always includes a null sentinel."""
    hashes = array_append(
        coalesce(transform(_split_lines(), _line_hash), array()),
        lit(None).cast("bigint"),
    )
    return docs.select(site_hash, xxhash64("text"), array_distinct(hashes)).toDF(
        "site", "content", "lines"
    )


def _find_boilerplate(
    page_hashes: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted hashes of the ``lines`` to drop per ``site``. The null sentinel counts the site's pages."""
    counts = (
        page_hashes.select("site", explode_outer("lines").alias("line"))
        .groupBy("site", "line")
        .count()
    )
    counts = materialize_as_parquet(
        counts.filter(col("count") >= min_pages), "line-counts"
    )
    site_totals = counts.filter(col("line").isNull()).select(
        "site", col("count").alias("site_pages")
    )
    line_stats = lookup_join(
        counts.filter(col("line").isNotNull()), site_totals, "site"
    )
    frequent = line_stats.filter(col("count") / col("site_pages") > max_ratio)
    return frequent.groupBy("site").agg(sort_array(collect_list("line")).alias("lines"))


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
    count_copies_once: bool = False,
) -> DataFrame:
    """Remove boilerplate from ``text``, adding the original line count ``n_lines`` and ``n_lines_dropped``.

    All rows and columns are preserved. A line is dropped from every page of a site if it appears on more than
    ``max_ratio`` of that site's pages and on at least ``min_pages``. For web pages, pass ``extract_host(url)`` as
    ``site``. Lines are split on LF and compared by 64-bit hash after trimming spaces, tabs and CR. Blank lines are
    retained, and retained lines are not modified.

    Every row counts as a page, including duplicates, so a text repeated often enough within a site loses all its
    lines. With ``count_copies_once``, identical texts within a site count as one page and are left for downstream
    deduplication.

    A line counts once per page. Rows with a null site are treated as one site. A null text counts as a page with no
    lines and stays null. A page containing only boilerplate becomes empty. Empty input gives empty output.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1.")
    key, blocklist, lines, kept = (
        unique_column_name(docs, name)
        for name in ("site", "dropped", "lines", "staying")
    )
    page_hashes = _hash_pages(docs, xxhash64(site))
    boilerplate = _find_boilerplate(
        page_hashes.distinct() if count_copies_once else page_hashes,
        max_ratio,
        min_pages,
    )
    boilerplate = materialize_as_parquet(boilerplate, "boilerplate").toDF(
        key, blocklist
    )

    def null_if_boilerplate(line: Column, line_hash: Column) -> Column:
        return when(~_sorted_array_contains(line_hash, col(blocklist)), line)

    pages = lookup_join(docs.withColumn(key, xxhash64(site)), boilerplate, key, "left")
    pages = with_columns_once(pages, **{lines: _split_lines()})
    filtered_lines = array_compact(
        zip_with(lines, transform(lines, _line_hash), null_if_boilerplate)
    )
    n_lines, n_kept = (
        coalesce(array_size(name), lit(0)).cast("bigint") for name in (lines, kept)
    )
    output_columns = {
        "text": array_join(kept, "\n"),
        "n_lines": n_lines,
        "n_lines_dropped": n_lines - n_kept,
    }
    return (
        with_columns_once(pages, **{kept: filtered_lines})
        .withColumns(output_columns)
        .drop(key, blocklist, lines, kept)
    )
