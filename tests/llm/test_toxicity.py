"""Tests for the toxicity GRU's gradients, windowing and predictions. The toxic words are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_docs_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows
from watchmill.llm import queries
from watchmill.llm.gru import ForwardPass, init_weights
from watchmill.llm.toxicity import fit_toxicity, score_toxicity


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


def random_toxic_text(seed: int, length: int) -> str:
    words = random_text(seed, length).split()
    rng = random.Random(seed)
    for _ in range(2):
        words.insert(
            rng.randrange(length), rng.choice(["blargh", f"zorgu{rng.choice(words)}"])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                random_text(n, 20 + n % 150)
                if n % 4
                else random_toxic_text(n, 20 + n % 150)
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
        (9004, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(create_docs_df(spark, rows + EDGE_CASE_DOCS)),
        with_conflicting_columns(create_labels_df(spark, labels)),
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    return weights, rng.normal(size=(5, 3, 2)), np.arange(5)[:, None] < [5, 3]


def test_gradients_equal_finite_differences(network):
    weights, inputs, mask = network
    d_logits = np.array([0.7, -1.3])
    gradients, d_inputs = ForwardPass(weights, inputs, mask, learning=True).gradients(
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                ForwardPass(weights, inputs, mask).logits @ d_logits - baseline
            ) / 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_logits_ignore_padding_but_depend_on_token_order(network):
    weights, inputs, mask = network
    assert ForwardPass(weights, inputs, mask).logits[1] == pytest.approx(
        ForwardPass(weights, inputs[:3], mask[:3]).logits[1]
    )
    assert ForwardPass(weights, inputs, mask).logits[0] != pytest.approx(
        ForwardPass(weights, inputs[::-1], mask).logits[0]
    )


def test_generalises_to_unseen_texts_and_word_forms(spark, model):
    rows = [
        (n, random_text(n, 300) if n % 2 else random_toxic_text(n, 300))
        for n in range(1_000, 1_060)
    ] + [(0, "ka ZORGUXX!")]
    assert all(
        row.predicted == 1 - row.doc_id % 2
        for row in score_toxicity(create_docs_df(spark, rows), model).collect()
    )


def test_detects_toxic_word_at_any_position(spark, model):
    words = random_text(7, 170).split()
    texts = [" ".join([*words[:n], "blargh", *words[n:]]) for n in range(171)] + [
        f"{LONG_TEXT} blargh"
    ]
    for row in score_toxicity(
        create_docs_df(spark, list(enumerate(texts))), model
    ).collect():
        assert (
            row.predicted
            and "blargh" in texts[row.doc_id][row.worst_start : row.worst_end]
        )


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    rows = score_toxicity(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS)),
        model,
        keep=["doc_id", "score"],
    ).collect()
    has_words = [
        (doc_id, bool((text or "").strip())) for doc_id, text in EDGE_CASE_DOCS
    ]
    assert sort_rows((row.doc_id, row.n_windows > 0) for row in rows) == sort_rows(
        has_words
    )
    assert all(0 <= row.score < 0.3 and row.predicted == 0 for row in rows)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert score_toxicity(create_docs_df(spark, []), model).count() == 0
    untrained_model = fit_toxicity(
        create_docs_df(spark, []), create_labels_df(spark, [])
    )
    scores = [
        row.score
        for row in score_toxicity(
            create_docs_df(spark, [(1, "blargh"), (2, None)]), untrained_model
        ).collect()
    ]
    assert scores == pytest.approx([0.1, 0])


def test_held_out_auc_exceeds_threshold(spark, medium_tables):
    labels = dict(read_table_rows(medium_tables, "labels", "doc_id", "toxic"))
    rows = [
        row
        for row in queries.toxicity(spark, medium_tables).collect()
        if row.held_out and row.doc_id in labels
    ]
    toxic_scores, non_toxic_scores = (
        np.array([row.score for row in rows if labels[row.doc_id] == label])
        for label in (1, 0)
    )
    assert np.mean(toxic_scores[:, None] > non_toxic_scores) > 0.9
