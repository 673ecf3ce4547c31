"""Positional inverted index and phrase search over a corpus.

The index is a Parquet directory of postings: ``term``, ``doc_key`` and ``position``. Each task sorts its partition's
postings by term and writes them as one segment, so building needs no shuffle and frequent words cause no skew. Terms
and documents are identified by 64-bit hashes.

A posting for the word at phrase offset ``o`` implies that the phrase starts at ``position - o``. Matches for the same
start are combined into a bit mask. Candidate starts are generated from the posting lists of the rarest terms, and the
postings of all other terms are read only around those candidates.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    get,
    getbit,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from watchmill.llm.columns import text_or_empty
from watchmill.scaling.columns import with_columns_once
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import materialize_as_parquet

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Term of the extra posting after each document's last word. Only this posting stores the document id.
_END_SENTINEL = -(2**63)
_POSTINGS_SCHEMA = "term bigint, doc_key bigint, position int, doc_id bigint"

_NUM_RARE_TERMS = 2
# Items are searched in overlapping chunks, sized so that one bit per word fits in a positive bigint.
_CHUNK_WORDS = 62
_BLOCK_BITS = 6
# A Bloom filter of at most 2**20 words has a false-positive rate of about 1 in 15 at ten million documents.
_BLOOM_WORD_BITS = 20
_ALIGNMENT_KEYS = ["doc_key", "piece", "origin"]


def doc_key() -> Column:
    """Return a document's key in the index. Rows share a key only if they have the same id and text."""
    return xxhash64("doc_id", text_or_empty())


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    """Hash a word after lowercasing only A-Z. ``lower`` is faster, but is only equivalent for ASCII words."""
    is_ascii = octet_length(word) == length(word)
    return xxhash64(
        when(is_ascii, lower(word)).otherwise(
            translate(word, ascii_uppercase, ascii_lowercase)
        )
    )


def _bit_mask(offset: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), offset)


def _bloom_filter_postings(postings: DataFrame, documents: DataFrame) -> DataFrame:
    """Filter postings to those of ``documents`` with a bounded-size Bloom filter. A few false positives may remain."""
    key = col("doc_key")
    word = shiftrightunsigned(key, 64 - _BLOOM_WORD_BITS).alias("word")
    first, second, third = (
        _bit_mask(shiftright(key, shift).bitwiseAND(63).cast("int"))
        for shift in (0, 6, 12)
    )
    bits = first.bitwiseOR(second).bitwiseOR(third)
    bloom = broadcast(documents.groupBy(word).agg(bit_or(bits).alias("bits")))
    return (
        postings.select("*", word)
        .join(bloom, "word")
        .filter(bits.bitwiseAND(col("bits")) == bits)
    )


def _chunk_items(items: DataFrame, window: int) -> DataFrame:
    """Split items into overlapping chunks of ``terms`` so that each ``width``-word window is in exactly one chunk."""
    words = col("words")
    chunk_start = col("first")
    tokenized = with_columns_once(
        items.select("item_id", "text").distinct(), words=_words()
    ).filter(size(words) > 0)
    starts = sequence(
        lit(0), greatest(size(words) - window, lit(0)), lit(_CHUNK_WORDS - window + 1)
    )

    def build_chunk(start: Column) -> Column:
        terms = transform(F.slice(words, start + 1, lit(_CHUNK_WORDS)), _hash_term)
        return struct(start.alias("first"), terms.alias("terms"))

    width = least(size(words), lit(window)).alias("width")
    chunks = tokenized.select(
        "item_id", width, inline(transform(starts, build_chunk))
    ).distinct()
    return chunks.withColumns(
        {"piece": xxhash64("item_id", chunk_start, "terms"), "length": size("terms")}
    )


def _window_offsets() -> Column:
    return sequence(lit(0), col("length") - col("width"))


class PhraseIndex:
    """A positional index persisted at ``path`` and reusable across searches."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)
        self.postings = self._rows.filter(col("term") != _END_SENTINEL).drop("doc_id")

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index every word in ``docs`` and write the postings to a new directory. Null text is treated as empty."""
        word, is_end = col("word"), col("word") == ""
        keyed = docs.select(
            "doc_id",
            doc_key().alias("doc_key"),
            array_append(_words(), "").alias("words"),
        )
        postings = keyed.select(
            "doc_id", "doc_key", posexplode_outer("words").alias("position", "word")
        ).select(
            when(is_end, _END_SENTINEL).otherwise(_hash_term(word)).alias("term"),
            "doc_key",
            "position",
            when(is_end, col("doc_id").cast("bigint")).alias("doc_id"),
        )
        postings.sortWithinPartitions("term").write.option(
            "compression", "zstd"
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc_key``, ``doc_id`` and ``n_words`` for every indexed row."""
        sentinels = self._rows.filter(col("term") == _END_SENTINEL)
        return sentinels.select(
            "doc_key", "doc_id", col("position").cast("bigint").alias("n_words")
        )

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Find all occurrences of each ``window``-word n-gram in ``items`` (``item_id``, ``text``).

        A shorter item with at least one word is searched as a single window. The output columns are ``doc_key``,
        ``item_id``, ``item_position``, the ``start`` and ``end`` word offsets in the document, and ``exact``.
        ``exact`` is false for proximity matches, where the window's first word is at ``start`` but the others are
        only within ``slop`` of their expected positions, for example after an insertion or a transposition.
        """
        if not 1 <= window <= _CHUNK_WORDS or slop < 0:
            raise ValueError(
                f"A window has 1 to {_CHUNK_WORDS} words, and the slop is not negative."
            )
        chunks = materialize_as_parquet(_chunk_items(items, window), "pieces")
        terms = chunks.select("piece", posexplode("terms").alias("offset", "term"))
        chunks = materialize_as_parquet(
            self._with_rare_offsets(chunks, terms), "ranked-pieces"
        )
        candidates = materialize_as_parquet(
            self._candidates(chunks, slop), "candidates"
        )
        chunk_metadata = chunks.select("piece", "item_id", "first", "length", "width")
        aligned = lookup_join(
            self._votes_around(candidates, terms, slop), chunk_metadata, "piece"
        )

        offset = col("offset")
        start = col("origin") + col("offset")
        window_mask = (_bit_mask(col("width")) - 1) * _bit_mask(offset)
        return (
            aligned.withColumn("offset", explode(_window_offsets()))
            .filter(
                (col("nearby").bitwiseAND(window_mask) == window_mask)
                & (getbit("in_place", offset) == 1)
            )
            .select(
                "doc_key",
                "item_id",
                (col("first") + offset).alias("item_position"),
                start.alias("start"),
                (start + col("width")).alias("end"),
                (col("in_place").bitwiseAND(window_mask) == window_mask).alias("exact"),
            )
        )

    def _with_rare_offsets(self, chunks: DataFrame, terms: DataFrame) -> DataFrame:
        """Add ``rare``: for each window, the offsets of the terms with the shortest posting lists.

        Windows containing a term that is not in the corpus cannot match and are skipped.
        """
        matched = lookup_join(
            self.postings.select("term"), terms.select("term"), "term", "left_semi"
        )
        term_counts = materialize_as_parquet(
            matched.groupBy("term").agg(count("*").alias("size")), "list-sizes"
        )
        entry = struct(coalesce("size", lit(0)).alias("size"), "offset")
        terms_with_counts = lookup_join(terms, term_counts, "term", "left")
        ranked = terms_with_counts.groupBy("piece").agg(
            sort_array(collect_list(entry)).alias("ranked")
        )

        def find_rarest_offsets(start: Column) -> Column:
            in_window = F.filter(
                "ranked",
                lambda entry: entry["offset"].between(start, start + col("width") - 1),
            )
            return when(
                in_window[0]["size"] > 0,
                F.slice(in_window["offset"], 1, _NUM_RARE_TERMS),
            )

        rare_offsets = array_distinct(
            array_compact(transform(_window_offsets(), find_rarest_offsets))
        )
        return (
            chunks.join(ranked, "piece").withColumn("rare", rare_offsets).drop("ranked")
        )

    def _candidates(self, chunks: DataFrame, slop: int) -> DataFrame:
        """Return the chunk-to-document alignments where all rare terms of at least one window match."""
        offset = col("offset")
        anchors = chunks.withColumn(
            "offset", explode(array_distinct(flatten("rare")))
        ).select(
            get("terms", offset).alias("term"),
            "piece",
            offset,
            least("width", lit(_NUM_RARE_TERMS)).alias("quorum"),
        )
        origin = col("position") - offset
        anchor_matches = (
            lookup_join(self.postings, anchors, "term")
            .withColumn("origin", explode(sequence(origin - slop, origin + slop)))
            .groupBy(*_ALIGNMENT_KEYS, "quorum")
            .agg(bit_or(_bit_mask(offset)).alias("votes"))
            .filter(bit_count("votes") >= col("quorum"))
        )
        is_match = exists(
            "rare",
            lambda offsets: forall(
                offsets, lambda offset: getbit("votes", offset) == 1
            ),
        )
        chunk_metadata = chunks.select("piece", "rare", "length")
        return (
            lookup_join(anchor_matches, chunk_metadata, "piece")
            .filter(is_match)
            .select(*_ALIGNMENT_KEYS, "length")
        )

    def _votes_around(
        self, candidates: DataFrame, terms: DataFrame, slop: int
    ) -> DataFrame:
        """Return each candidate's bit masks of words matched exactly (``in_place``) and within slop (``nearby``)."""
        first = col("origin") - slop
        last = col("origin") + col("length") - 1 + slop
        blocks = explode(
            sequence(shiftright(first, _BLOCK_BITS), shiftright(last, _BLOCK_BITS))
        )
        # Prefilter the postings to reduce the shuffle if there are too many candidates to broadcast.
        postings = _bloom_filter_postings(self.postings, candidates).drop(
            "word", "bits"
        )
        nearby_postings = lookup_join(
            postings.withColumn("block", shiftright("position", _BLOCK_BITS)),
            candidates.select(*_ALIGNMENT_KEYS, blocks.alias("block")),
            ["doc_key", "block"],
        )
        distance = F.abs(col("position") - col("offset") - col("origin"))
        bit = _bit_mask(col("offset"))
        return (
            lookup_join(nearby_postings, terms, ["piece", "term"])
            .filter(distance <= slop)
            .groupBy(*_ALIGNMENT_KEYS)
            .agg(
                bit_or(when(distance == 0, bit)).alias("in_place"),
                bit_or(bit).alias("nearby"),
            )
        )
