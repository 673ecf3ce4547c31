"""What the toxicity network reads, and how it learns from labels that are given for whole texts.

Each word enters as two learned vectors: that of the word, and the sum of those of its character n-grams, which
carries over to forms that training never saw. A text is as toxic as the worst of its overlapping windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from watchmill.llm.batches import chunk_bounds
from watchmill.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from watchmill.llm.words import TokenizedBatch, WordTokenizer

WINDOW_WORDS = 64
WINDOW_STRIDE = 48

_NGRAM_LENGTHS = (4, 6)
_BUCKET_BITS = 20
_NUM_BUCKETS = 1 << _BUCKET_BITS
_EMBEDDING_SIZE = 4
_HIDDEN_SIZE = 8
_WINDOWS_PER_PASS = 1_024

_EPOCHS = 3
_STEPS_PER_EPOCH = 50
_WINDOWS_PER_CLASS = 32
_NETWORK_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.05
# The share of worst windows that do not show their text's label, be it wrong or about another passage.
_NOISE_RATE = 0.05

_PASSAGE_WORDS = 32
# About the logarithm of the number of buckets in use, so that next to none is this significant by chance.
_MIN_SIGNIFICANCE = 12
_MIN_ENRICHMENT = 4
_EM_ITERATIONS = 15
_LEAK_PROBABILITY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` (dimension × hash bucket, 16 MB whatever the corpus) and the weights of the ``network``."""

    embeddings: np.ndarray
    network: Weights


def _hash_features(words: TokenizedBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """The bucket of each word, and per n-gram length that of each place. Bucket 0 stands for the gaps."""
    grams = words.grams(_NGRAM_LENGTHS)
    mixed = (grams[-1] ^ grams[-1] >> 15) * np.uint32(0x85EBCA6B)
    whole, *parts = (
        (hashes >> 32 - _BUCKET_BITS).astype(np.intp)
        for hashes in (words.per_word(mixed), *grams)
    )
    return whole, parts


class _Windows:
    """All windows of some texts. The last one of a text ends with the text, and a text without words has none."""

    def __init__(self, model: ToxicityModel, words: TokenizedBatch):
        self._model, self._words = model, words
        self._word_buckets, self._gram_buckets = _hash_features(words)
        spelling = [
            words.per_word(sum(map(row.take, self._gram_buckets)))
            for row in model.embeddings
        ]
        self._inputs = np.concatenate(
            [model.embeddings.take(self._word_buckets, axis=1), spelling]
        )

        overhang = np.maximum(words.counts - WINDOW_WORDS, 0)
        self.counts = np.where(words.counts > 0, 1 - (-overhang // WINDOW_STRIDE), 0)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)
        numbers = (
            np.arange(len(self.owners))
            - (np.cumsum(self.counts) - self.counts)[self.owners]
        )
        self.firsts = words.first_words[self.owners] + np.minimum(
            numbers * WINDOW_STRIDE, overhang[self.owners]
        )
        self.lasts = (
            self.firsts + np.minimum(words.counts, WINDOW_WORDS)[self.owners] - 1
        )

    def _run(
        self, chosen: slice, learning: bool = False
    ) -> tuple[ForwardPass, np.ndarray]:
        places = self.firsts[chosen] + np.arange(WINDOW_WORDS)[:, None]
        mask = places <= self.lasts[chosen]
        places = np.minimum(places, self.lasts[chosen])
        return (
            ForwardPass(
                self._model.network,
                self._inputs.take(places, axis=1).swapaxes(0, 1),
                mask,
                learning,
            ),
            places,
        )

    def logits(self) -> np.ndarray:
        """The network's logit for every window."""
        logits = np.empty(len(self.owners))
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            chosen = slice(start, start + _WINDOWS_PER_PASS)
            logits[chosen] = self._run(chosen)[0].logits
        return logits

    def learn(self, labels: np.ndarray, optimiser: Adam) -> None:
        """One step for the network and the embeddings in use, against a cross-entropy that expects some noise."""
        run, places = self._run(slice(None), learning=True)
        misses = sigmoid(run.logits) - labels[self.owners]
        explained = (1 - 2 * _NOISE_RATE) * (1 - np.abs(misses))
        errors = misses * explained / (explained + _NOISE_RATE) / len(self.owners)
        gradients, d_steps = run.gradients(errors.astype(np.float32))
        optimiser.step(self._model.network, gradients)
        words = self._words
        inside = np.flatnonzero(self._words.letters)
        d_inputs = [
            np.bincount(places.ravel(), row.ravel(), len(words.starts))
            for row in d_steps.swapaxes(0, 1)
        ]
        moves = (-_EMBEDDING_LEARNING_RATE * np.array(d_inputs)).astype(np.float32)
        for row, word_moves, spelling_moves in zip(
            self._model.embeddings, moves, moves[_EMBEDDING_SIZE:]
        ):
            np.add.at(row, self._word_buckets, word_moves)
            for buckets in self._gram_buckets:
                np.add.at(
                    row,
                    buckets[inside],
                    np.repeat(spelling_moves, words.ends - words.starts),
                )
            row[0] = 0


def find_most_toxic_windows(
    model: ToxicityModel, words: TokenizedBatch
) -> list[np.ndarray]:
    """Per text: the highest window probability, that window's start and end, and the number of windows."""
    windows = _Windows(model, words)
    logits = windows.logits()
    has_words = windows.counts > 0
    worst = np.lexsort([-logits, windows.owners])[
        (np.cumsum(windows.counts) - windows.counts)[has_words]
    ]
    score, (start, end) = np.zeros(len(has_words)), np.zeros(
        (2, len(has_words)), np.int32
    )
    score[has_words] = sigmoid(logits[worst])
    start[has_words] = (
        words.starts[windows.firsts[worst]] - words.text_starts[has_words]
    )
    end[has_words] = words.ends[windows.lasts[worst]] - words.text_starts[has_words]
    return [score, start, end, windows.counts]


def _tokenize_in_chunks(
    splitter: WordTokenizer, texts: pa.Array
) -> Iterator[tuple[list[str], TokenizedBatch]]:
    for start, end in chunk_bounds(texts):
        piece = texts[start:end].to_pylist()
        yield piece, splitter.split(piece)


def _bucket_occurrences(
    splitter: WordTokenizer, texts: pa.Array, by_passage: bool = False
) -> Iterator[np.ndarray]:
    """The distinct pairs of a text, or of a short passage, and a bucket in it, each packed into one integer."""
    done = 0
    for piece, words in _tokenize_in_chunks(splitter, texts):
        word_buckets, gram_buckets = _hash_features(words)
        owners = _NUM_BUCKETS * (
            np.arange(len(words.starts)) // _PASSAGE_WORDS
            if by_passage
            else done + words.owners
        )
        letter_owners, inside = (
            np.repeat(owners, words.ends - words.starts),
            words.letters != 0,
        )
        pairs = np.concatenate(
            [
                owners + word_buckets,
                *(letter_owners + part[inside] for part in gram_buckets),
            ]
        )
        pairs.sort()
        yield pairs[np.diff(pairs, prepend=-1) != 0]
        done += len(piece)


def _bucket_frequencies(occurrences: Iterator[np.ndarray]) -> np.ndarray:
    return sum(
        np.bincount(pairs % _NUM_BUCKETS, minlength=_NUM_BUCKETS)
        for pairs in occurrences
    )


def _compute_enrichment(
    splitter: WordTokenizer, clean: pa.Array, toxic: pa.Array
) -> np.ndarray:
    """A tenth of the log-ratio of each bucket's rates in toxic and clean passages, if a G-test bears it out."""
    in_clean, in_toxic = (
        _bucket_frequencies(_bucket_occurrences(splitter, texts, by_passage=True))
        for texts in (clean, toxic)
    )
    share = (in_toxic.sum() + 1) / (in_toxic.sum() + in_clean.sum() + 2)
    raised = (
        np.flatnonzero(
            in_toxic[1:] * (1 - share) > _MIN_ENRICHMENT * in_clean[1:] * share
        )
        + 1
    )
    good, bad = in_clean[raised], in_toxic[raised]
    both = good + bad
    significance = bad * np.log(bad / (both * share)) + good * np.log(
        np.maximum(good, 1) / (both * (1 - share))
    )
    values = np.zeros(_NUM_BUCKETS)
    values[raised] = (
        np.log((bad / share + 1) / (good / (1 - share) + 1))
        / 10
        * (significance > _MIN_SIGNIFICANCE)
    )
    return values


def _fit_noisy_or(
    splitter: WordTokenizer, clean: pa.Array, toxic: pa.Array, suspect: np.ndarray
) -> np.ndarray:
    """How surely each suspect bucket alone makes a text toxic, by expectation-maximisation of a noisy-or model.

    A bucket that only keeps company with the real causes is explained away.
    """
    pairs = np.concatenate(
        [
            pairs[suspect[pairs % _NUM_BUCKETS]]
            for pairs in _bucket_occurrences(splitter, toxic)
        ]
    )
    texts = pairs // _NUM_BUCKETS
    causes = (np.cumsum(suspect) - 1)[pairs % _NUM_BUCKETS]
    in_toxic = np.bincount(causes, minlength=suspect.sum())
    exposures = (
        _bucket_frequencies(_bucket_occurrences(splitter, clean))[suspect]
        + in_toxic
        + 2
    )
    strengths = np.where(in_toxic > 1, 0.01, 0)
    for _ in range(_EM_ITERATIONS):
        explained = 1 - (1 - _LEAK_PROBABILITY) * np.exp(
            np.bincount(texts, np.log1p(-strengths)[causes], len(toxic))
        )
        strengths *= (
            np.bincount(causes, 1 / explained[texts], len(exposures)) / exposures
        )
    values = np.zeros(_NUM_BUCKETS)
    values[suspect] = -np.log1p(-strengths)
    return values


def _find_most_toxic_passages(
    model: ToxicityModel, splitter: WordTokenizer, texts: pa.Array
) -> list[str]:
    passages = []
    for piece, words in _tokenize_in_chunks(splitter, texts):
        _, starts, ends, _ = find_most_toxic_windows(model, words)
        passages += [
            text[start:end]
            for text, start, end in zip(piece, starts, ends)
            if end > start
        ]
    return passages


def _sample_passages(passages: Sequence[str], random: np.random.Generator) -> list[str]:
    return [
        passages[place]
        for place in random.integers(len(passages), size=_WINDOWS_PER_CLASS)
    ]


def train(
    clean: pa.Array, toxic: pa.Array, prior_odds: float, seed: int = 0
) -> ToxicityModel:
    """Fit the network to whole texts of both classes. Without words in both, it scores by ``prior_odds`` alone.

    A few words in thousands carry a text's label, and gradient descent from a random start learns the texts by heart
    before it finds them. So two dimensions of the embeddings start from counts.

    Each epoch scores all windows and then learns from every text's worst one: the likely offence in a toxic text,
    and the likeliest false alarm in a clean one. The classes are drawn equally often, and the prior is added last.
    """
    random = np.random.default_rng(seed)
    splitter = WordTokenizer(with_digits=True)
    optimiser = Adam(_NETWORK_LEARNING_RATE)
    embeddings = np.zeros((_EMBEDDING_SIZE, _NUM_BUCKETS), np.float32)
    model = ToxicityModel(
        embeddings, init_weights(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, random)
    )
    if len(clean) and len(toxic):
        embeddings[0] = _compute_enrichment(splitter, clean, toxic)
        embeddings[1] = _fit_noisy_or(splitter, clean, toxic, embeddings[0] > 0)
    labels = np.repeat([0, 1], _WINDOWS_PER_CLASS)
    for _ in range(_EPOCHS):
        harmless, offending = (
            _find_most_toxic_passages(model, splitter, texts)
            for texts in (clean, toxic)
        )
        for _ in range(_STEPS_PER_EPOCH if harmless and offending else 0):
            passages = _sample_passages(harmless, random) + _sample_passages(
                offending, random
            )
            _Windows(model, splitter.split(passages)).learn(labels, optimiser)
    model.network["bias"] += np.log(prior_odds)
    return model
