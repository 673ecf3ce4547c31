"""Queries that run the corpus operators on the tables in a data directory, replacing large outputs with digests.

Each query takes a Spark session and the directory, and processes every row of its table.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from watchmill.llm.bpe import Vocabulary, encode, load_vocabulary
from watchmill.llm.chat import format_chats, extract_loss_texts, parse_turns
from watchmill.llm.columns import text_or_empty
from watchmill.llm.decontamination import contamination_report, build_temporary_index
from watchmill.llm.exact_dedup import find_exact_duplicates
from watchmill.llm.language_id import fit_languages, identify_languages
from watchmill.llm.line_dedup import remove_boilerplate
from watchmill.llm.secret_scan import PATTERN_KINDS, scan_secrets
from watchmill.llm.sharding import (
    SlotMapStore,
    assign_shards,
    plan_shards,
    rebalance,
    with_shard_keys,
)
from watchmill.llm.simhash import cluster_near_duplicates
from watchmill.llm.tables import read_table
from watchmill.llm.toxicity import fit_toxicity, score_toxicity
from watchmill.scaling.scratch import new_scratch_path, materialize_as_parquet

VOCABULARY_FILE = "byte_bpe_50k.json"


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sharding(
    spark: SparkSession,
    data_dir: str,
    shard_count: int = 40,
    map_dir: str | None = None,
) -> DataFrame:
    """Assign each document a ``shard`` and a position within it (``slot``), balancing shards by size in bytes.

    If ``map_dir`` already contains a slot map, it is rebalanced and published as the next version.
    """
    keyed = with_shard_keys(read_table(spark, data_dir, "documents"))
    checksum = crc32(text_or_empty()).alias("text_crc32")
    records = materialize_as_parquet(
        keyed.select("doc_id", "size", "group_key", "record_key", checksum), "records"
    )
    store = SlotMapStore(spark, map_dir or new_scratch_path(spark, "slot-map"))
    if store.latest_version():
        slot_map = store.publish(rebalance(records, store.load(), shard_count))
    else:
        slot_map = store.publish(plan_shards(records, shard_count))
    return assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained without the labels of the ``held_out`` quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "worst_start",
        "worst_end",
        "n_windows",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace. Mark the longest as kept, breaking ties by smallest id."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), rank=-length(text_or_empty())
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), site="source"
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_dropped")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model trained without the ``held_out`` third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 3)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    spans = _format_spans(col("spans"), "lang").alias("spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", spans
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    index = build_temporary_index(read_table(spark, data_dir, "documents"))
    items = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination_report(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("bigint").alias("n_near_items"),
    )


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span["start"], span["end"])
        ),
        ",",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets. Return counts and a digest of pattern matches, and the ``spans`` of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans(filter_by_kind(*PATTERN_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back from their windows, and return digests of their turns and loss targets.

    SHA-256 digests cannot be merged, so unlike the formatting step, this audit collects each conversation into one row.
    """
    text, parts = col("text"), col("parts")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= col("repeated_turns")
    )
    lines = transform(
        new_turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    targets = array_join(extract_loss_texts(text, col("loss_spans")), "")
    part = struct("first_turn", lines.alias("lines"), targets.alias("targets"))
    conversations = (
        format_chats(turns)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(part)).alias("parts"),
            F.sum(length(text)).alias("formatted_chars"),
        )
    )
    all_lines = flatten(parts["lines"])
    all_targets = array_join(parts["targets"], "")
    return conversations.select(
        "conv_id",
        size(all_lines).cast("bigint").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(all_targets).cast("bigint").alias("loss_chars"),
        sha2(all_targets, 256).alias("loss_sha256"),
        "formatted_chars",
        size(parts).cast("bigint").alias("n_windows"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component of near-duplicates."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode(
        docs, default_vocabulary(tokenizer_dir), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
