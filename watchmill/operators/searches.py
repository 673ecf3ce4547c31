"""Search term counts and their coverage in the movie catalogue."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    translate,
)

from watchmill.functions import log_fields
from watchmill.operators.catalogue import get_listed_movies
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint

_SEARCH_LABEL = "|Search:"
# Captures the rest of a line whose third field starts with the search label.
_SEARCH_TEXT_PATTERN = rf"(?s)\A[^|]*\|[^|]*\Q{_SEARCH_LABEL}\E(.*)"


def _words(text: Column) -> Column:
    """Tokenize text into runs of ASCII alphanumeric or non-ASCII characters, lowercasing only A-Z."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(r"[a-z0-9\P{ASCII}]+"), 0
    )


def count_search_terms(lines: DataFrame) -> DataFrame:
    """Count ``searches`` and distinct known ``searchers`` per ``term`` (a search's tokens joined by spaces)."""
    line = col("line")
    term = array_join(_words(regexp_extract(line, _SEARCH_TEXT_PATTERN, 1)), " ")
    return (
        lines.filter(log_fields.is_info_line(line) & line.contains(_SEARCH_LABEL))
        .select(
            term.alias("term"),
            log_fields.user_id(log_fields.message(line)).alias("user_id"),
        )
        .filter(col("term") != "")
        .groupBy("term")
        .agg(count("*").alias("searches"), count_distinct("user_id").alias("searchers"))
    )


def _match_terms_to_titles(terms: DataFrame, titles: DataFrame) -> DataFrame:
    """Match each term to the titles containing all its words, joining on its rarest word to limit comparisons."""
    term_words = array_distinct(split("term", " "))
    postings = titles.withColumn("word", explode("words"))
    title_counts = checkpoint(postings.groupBy("word").agg(count("*").alias("titles")))
    rarest_words = (
        lookup_join(
            terms.select("term", explode(term_words).alias("word")),
            title_counts,
            "word",
            "left",
        )
        .groupBy("term")
        .agg(min_by("word", struct("titles", "word")).alias("word"))
    )
    return lookup_join(postings, checkpoint(rarest_words), "word").filter(
        size(array_except(term_words, "words")) == 0
    )


def compute_search_demand(
    terms: DataFrame, movies: DataFrame, plays: DataFrame
) -> DataFrame:
    """Add the ``matching_movies`` count and ``top_movie_id`` to the output of ``count_search_terms``.

    A movie matches if one of its titles contains all the words of the term, in any order. The top movie is the
    most played match, with ties broken by lowest movie id.
    """
    terms = checkpoint(terms)
    words = array_distinct(_words(col("title"))).alias("words")
    titles = get_listed_movies(movies).select("movie_id", words).distinct()
    titles = checkpoint(
        titles.join(plays.groupBy("movie_id").count(), "movie_id", "left").fillna(
            {"count": 0}
        )
    )
    match_stats = (
        _match_terms_to_titles(terms, titles)
        .groupBy("term")
        .agg(
            count_distinct("movie_id").alias("matching_movies"),
            min_by("movie_id", struct(-col("count"), "movie_id")).alias("top_movie_id"),
        )
    )
    return terms.join(match_stats, "term", "left").fillna({"matching_movies": 0})
