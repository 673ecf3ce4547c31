"""Span-level language identification.

A word's candidate languages are those that use its script. Each candidate is scored with character trigrams, and
Viterbi decoding over the words, with a penalty for every language switch, produces the spans.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col

from watchmill.llm.batches import (
    CHUNK_SIZE,
    map_column_in_batches,
    chunk_bounds,
    valid_utf8_text,
)
from watchmill.llm.columns import collection_literal, in_stratified_sample
from watchmill.llm.viterbi import decode_labels
from watchmill.llm.words import SCRIPT_COUNT, TokenizedBatch, WordTokenizer

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NUM_FEATURES = _NUM_BUCKETS + SCRIPT_COUNT
# A language is a candidate for any script that accounts for at least this share of its words.
_MIN_SCRIPT_SHARE = 0.02
# Smoothing weight for interpolating each language's trigram frequencies with the mean over all languages.
_POOLED_WEIGHT = 0.02
_UNITS_PER_NAT = 16
_OUTPUT_SCHEMA = (
    "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """``languages``, most frequent first, with their log-likelihood ratios per trigram bucket and their scripts."""

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray


def _trigram_buckets(words: TokenizedBatch) -> np.ndarray:
    return (words.grams([3])[0] >> 32 - _BUCKET_BITS).astype(np.intp)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer()
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(batch["language"].to_numpy() == language)
            counts = np.zeros(_NUM_FEATURES, np.int64)
            for start, end in chunk_bounds(texts):
                words = tokenizer.split(texts[start:end].to_pylist())
                counts[:_NUM_BUCKETS] += np.bincount(
                    _trigram_buckets(words), minlength=_NUM_BUCKETS
                )
                counts[_NUM_BUCKETS:] += np.bincount(
                    words.scripts, minlength=SCRIPT_COUNT
                )
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "feature": language * _NUM_FEATURES + nonzero,
                    "count": counts[nonzero],
                }
            )


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def fit_languages(
    docs: DataFrame, label_col: str = "lang", docs_per_language: int = 5_000
) -> LanguageModel:
    """Fit a model on the full texts of about ``docs_per_language`` documents per language, or all if it has fewer.

    Unlabelled rows are ignored; if no row is labelled, the model has no languages. Features are counted on the
    executors. The model uses half a megabyte per language. More than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    labelled = docs.filter(col(label_col).isNotNull())
    doc_counts = dict(
        labelled.groupBy(label_col).count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_col} holds more than {MAX_LANGUAGES} languages."
        )
    languages = sorted(
        doc_counts, key=lambda language: (-doc_counts[language], language)
    )
    language_index = (
        array_position(collection_literal(languages, "array<string>"), col(label_col))
        - 1
    )
    totals = (
        labelled.filter(
            in_stratified_sample(col(label_col), doc_counts, docs_per_language)
        )
        .select(language_index.alias("language"), valid_utf8_text().alias("text"))
        .mapInArrow(_count_features, "feature bigint, count bigint")
        .groupBy("feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    counts.flat[totals["feature"].to_numpy()] = totals["count"].to_numpy()
    # Bucket 0 represents the gaps between words.
    counts[:, 0] = 0
    frequencies = _normalise_counts(counts[:, :_NUM_BUCKETS])
    pooled = frequencies.sum(axis=0) / max(len(languages), 1)
    ratios = np.divide(
        frequencies, pooled, out=np.ones_like(frequencies), where=pooled > 0
    )
    weights = np.log1p((1 - _POOLED_WEIGHT) * (ratios - 1))
    return LanguageModel(
        tuple(languages),
        weights,
        _normalise_counts(counts[:, _NUM_BUCKETS:]) >= _MIN_SCRIPT_SHARE,
    )


class _LanguagePredictor:
    """Computes the prediction columns for a chunk of texts."""

    def __init__(self, model: LanguageModel, switch_penalty: float):
        self._model = model
        self._penalty = round(switch_penalty * _UNITS_PER_NAT)
        self._splitter = WordTokenizer()
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._unknown = len(model.languages)

    def __call__(self, texts: pa.Array) -> list:
        if not self._model.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        words = self._splitter.split(texts.to_pylist())
        text_ids = words.owners
        candidates = self._model.writes.take(words.scripts, axis=1)
        scores = self._word_scores(words, candidates)
        is_first = np.diff(text_ids, prepend=-1) != 0
        labels = np.where(
            candidates.any(axis=0),
            decode_labels(scores, is_first, self._penalty),
            self._unknown,
        )
        predicted, confidence = self._decisions(words, text_ids, labels, scores)
        has_letter = self._splitter.has_letter(words)
        names = self._names.take(np.where(has_letter, predicted, self._unknown))
        return [
            names,
            confidence * has_letter,
            self._spans(words, text_ids, labels, is_first),
        ]

    def _word_scores(self, words: TokenizedBatch, candidates: np.ndarray) -> np.ndarray:
        """Return language-by-word scores, at most 0. One outlier cannot force a switch, but a script change does."""
        buckets = _trigram_buckets(words)
        masked_score = np.finfo(np.float32).min / (2 * _UNITS_PER_NAT)
        logits = np.full(candidates.shape, masked_score, np.float32)
        for language in np.flatnonzero(candidates.any(axis=1)):
            sums = words.per_word(self._model.weights[language].take(buckets))
            np.copyto(logits[language], sums, where=candidates[language])
        relative_scores = np.maximum(
            np.rint((logits - logits.max(axis=0)) * _UNITS_PER_NAT), -self._penalty
        )
        return np.where(candidates, relative_scores, -3 * self._penalty).astype(
            np.int32
        )

    def _decisions(
        self,
        words: TokenizedBatch,
        text_ids: np.ndarray,
        labels: np.ndarray,
        scores: np.ndarray,
    ) -> tuple:
        """Return each text's top language by letter count, and its letter share times its probability on its words."""
        rows, cols = len(words.counts), self._unknown + 1
        n_letters = np.bincount(
            text_ids * cols + labels, words.ends - words.starts, rows * cols
        ).reshape(rows, cols)
        predicted = n_letters[:, :-1].argmax(axis=1)
        letter_share = n_letters[np.arange(rows), predicted] / np.maximum(
            n_letters.sum(axis=1), 1
        )
        matches_prediction = labels == predicted[text_ids]
        logits = (
            np.array(
                [
                    np.bincount(text_ids, score * matches_prediction, rows)
                    for score in scores
                ]
            )
            / _UNITS_PER_NAT
        )
        odds = np.exp(logits - logits.max(axis=0))
        return predicted, letter_share * odds[predicted, np.arange(rows)] / odds.sum(
            axis=0
        )

    def _spans(
        self,
        words: TokenizedBatch,
        text_ids: np.ndarray,
        labels: np.ndarray,
        is_first: np.ndarray,
    ) -> pa.Array:
        is_span_start = is_first | (np.diff(labels, prepend=-1) != 0)
        first = np.flatnonzero(is_span_start)
        last = np.flatnonzero(np.roll(is_span_start, -1))
        text_offsets = words.text_starts[text_ids[first]]
        fields = [
            words.starts[first] - text_offsets,
            words.ends[last] - text_offsets,
            self._names.take(labels[first]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return pa.ListArray.from_arrays(
            np.searchsorted(first, words.first_words), spans
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Return each row's ``keep`` columns with ``lang_pred``, ``score`` and ``spans``, predicted from the text alone.

    ``spans`` are (start, end, lang) in code points, from the first letter of a single-language run to just past its
    last. ``lang_pred`` is the language with the most letters, and ``score`` is its share of the letters times the
    model's probability for it. ``switch_penalty`` is the cost of a language switch, in nats.

    Texts that are null, empty or have no letters are ``und`` with score 0, as is every text if the model has no
    languages. Spans in a script that no known language uses are ``und``; a text with only such spans gets the most
    frequent language with score 0. Ties go to the more frequent language. Texts are never truncated, duplicate rows
    get the same labels, and empty input gives empty output.
    """
    if switch_penalty * _UNITS_PER_NAT < 1:
        raise ValueError(f"The switch penalty must be at least 1/{_UNITS_PER_NAT}.")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make_predictor() -> _LanguagePredictor:
        return _LanguagePredictor(
            LanguageModel(**broadcast_model.value), switch_penalty
        )

    # A chunk holds one score per word and language, so use smaller chunks when there are many languages.
    chunk_size = CHUNK_SIZE // max(1, len(model.languages) // 16)
    return map_column_in_batches(
        docs, valid_utf8_text(), make_predictor, _OUTPUT_SCHEMA, keep, chunk_size
    )
