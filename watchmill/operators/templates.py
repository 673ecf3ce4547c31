"""Mine templates from free-text error logs so that errors can be grouped by cause.

A message is treated as one *phrase* and a stack trace as one phrase per frame. Numbers and hexadecimal ids are
always masked. Variable words are inferred from the distinct phrases with the same punctuation: a template's
constant words recur in all its variants, so a word that is much rarer at its position than the surrounding words
is replaced with a wildcard. This needs only frequency counts, with no pairwise text comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from watchmill.functions import log_fields
from watchmill.operators.logs import error_lines
from watchmill.scaling.columns import with_columns_once
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint

WILDCARD = "<*>"
FRAME_SEPARATOR = " < "

_HEX_ID_PATTERN = r"\b(?:0x\p{XDigit}++|(?=[a-f-]{0,32}\d)[\da-f][\da-f-]{7,}+)\b"
_NUMBER_PATTERN = r"\d++(?:[.:]\d++)*+"
_WORD_PATTERN = r"[\p{L}\p{M}]+"
_TOKEN_PATTERN = rf"{_WORD_PATTERN}|[^\p{{L}}\p{{M}}]+"


def _text_id(text_column: str) -> Column:
    """Hash the source and text into a compact key, so exploded rows do not each carry the full text."""
    return unhex(md5(concat_ws(":", "source", text_column)))


def _count_masked_error_texts(lines: DataFrame) -> DataFrame:
    """Mask numbers and hex ids in error messages and traces, then count by source, masked text and code."""
    message = log_fields.message(col("line"))
    fields = error_lines(lines).select(
        log_fields.error_code(message).alias("code"),
        log_fields.extract_labelled_value(message, log_fields.TEXT_LABEL).alias(
            "message"
        ),
        log_fields.extract_labelled_value(message, log_fields.TRACE_LABEL).alias(
            "trace"
        ),
    )
    return (
        fields.unpivot("code", ["message", "trace"], "source", "text")
        .filter(col("text") != "")
        .groupBy(
            "source",
            regexp_replace(
                "text", f"{_HEX_ID_PATTERN}|{_NUMBER_PATTERN}", WILDCARD
            ).alias("masked"),
            "code",
        )
        .agg(count("*").alias("errors"))
        .withColumn("text_id", _text_id("masked"))
    )


def _learn_patterns(phrases: DataFrame, min_variants: int) -> DataFrame:
    """Derive each distinct phrase's ``pattern`` by replacing its variable words with wildcards."""
    layouts = with_columns_once(
        phrases,
        phrase_id=_text_id("phrase"),
        layout=xxhash64("source", regexp_replace("phrase", _WORD_PATTERN, "w")),
    )
    token_columns = posexplode(
        regexp_extract_all("phrase", lit(_TOKEN_PATTERN), 0)
    ).alias("place", "piece")
    tokens = checkpoint(layouts.select("phrase_id", "layout", token_columns))
    token_keys = ["layout", "place", "piece"]
    frequencies = (
        tokens.filter(col("piece").rlike(_WORD_PATTERN)).groupBy(*token_keys).count()
    )
    phrase_tokens = (
        lookup_join(tokens, frequencies, token_keys, "left")
        .groupBy("phrase_id")
        .agg(
            sort_array(collect_list(struct("place", "piece", "count"))).alias("tokens"),
            sort_array(collect_list("count")).alias("counts"),
        )
    )
    phrase_tokens = with_columns_once(
        phrase_tokens, typical=get("counts", (size("counts") / 2).cast("int"))
    )

    def mask_if_rare(token: Column) -> Column:
        return when(
            token["count"] * min_variants <= col("typical"), WILDCARD
        ).otherwise(token["piece"])

    return phrase_tokens.select(
        "phrase_id", array_join(transform("tokens", mask_if_rare), "").alias("pattern")
    )


def mine_error_templates(lines: DataFrame, min_variants: int = 4) -> DataFrame:
    """Return the ``error_count`` per ``source`` (message or trace), ``template`` and ``code``.

    A word becomes a wildcard once about ``min_variants`` distinct words appear at its position. Consecutive frames
    with the same pattern are collapsed, so traces that differ only in depth share a template. ``variants`` is the
    number of distinct texts in each group after masking numbers and hex ids.
    """
    texts = checkpoint(_count_masked_error_texts(lines))
    masked = col("masked")
    phrase_array = when(
        col("source") == "trace", split(masked, FRAME_SEPARATOR)
    ).otherwise(array(masked))
    phrases = (
        texts.select("text_id", "source", masked)
        .distinct()
        .select("text_id", "source", posexplode(phrase_array).alias("place", "phrase"))
    )
    patterns = checkpoint(
        _learn_patterns(phrases.select("source", "phrase").distinct(), min_variants)
    )
    keyed_phrases = phrases.select(
        "text_id", "place", _text_id("phrase").alias("phrase_id")
    )
    pattern_sequences = (
        lookup_join(keyed_phrases, patterns, "phrase_id", "left")
        .groupBy("text_id")
        .agg(
            sort_array(collect_list(struct("place", "pattern")))["pattern"].alias(
                "chain"
            )
        )
    )
    collapsed = F.filter(
        "chain", lambda pattern, i: ~pattern.eqNullSafe(get("chain", i - 1))
    )
    templates = checkpoint(
        pattern_sequences.select(
            "text_id", array_join(collapsed, FRAME_SEPARATOR).alias("template")
        )
    )
    return (
        lookup_join(texts, templates, "text_id")
        .groupBy("source", "template", "code")
        .agg(F.sum("errors").alias("error_count"), count("*").alias("variants"))
    )
