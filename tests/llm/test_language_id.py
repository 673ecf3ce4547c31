"""Test span detection on synthetic languages, Viterbi decoding against a reference, and held-out accuracy."""

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_docs_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows
from watchmill.llm import queries
from watchmill.llm.language_id import fit_languages, identify_languages
from watchmill.llm.viterbi import decode_labels
from watchmill.llm.words import WordTokenizer

SYLLABLES = {
    "aa": "ka lo mi ne tu ra si po de vu",
    "bb": "sch ung ber ä ich ten ka st",
    "cy": "да не ко ло ми ту",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa", "aa", "bb", "cy"] * 8)
    ]
    return fit_languages(
        with_conflicting_columns(
            create_docs_df(spark, [*rows, (None, None, "aa"), (50, "unlabelled", None)])
        )
    )


def best_path_score(scores, start_mask, penalty):
    path_scores = np.zeros(len(scores), int)
    for step_scores, is_start in zip(scores.T, start_mask):
        path_scores = (
            np.maximum(path_scores, path_scores.max() - (0 if is_start else penalty))
            + step_scores
        )
    return path_scores.max()


@pytest.mark.parametrize("penalty", [1, 7, 60, 100_000])
@pytest.mark.parametrize("starts", [0, 0.002, 0.5])
def test_path_score_matches_sequential_viterbi(penalty, starts):
    rng = np.random.default_rng(penalty)
    scores = -rng.integers(0, 9, (3, 3_000), np.int32)
    start_mask = rng.random(3_000) < starts
    start_mask[0] = True
    labels = decode_labels(scores, start_mask, penalty)
    switches = np.count_nonzero((np.diff(labels) != 0) & ~start_mask[1:])
    assert scores[
        labels, np.arange(3_000)
    ].sum() - penalty * switches == best_path_score(scores, start_mask, penalty)


def test_tokenizer_splits_on_script_change_and_keeps_combining_marks():
    texts = ["Été, e\u0301t2漢字かな", "", "हिन्दी", "мои\u0306\u0301ка", "\u0301"]
    words = WordTokenizer().split(texts)
    joined = " " + " ".join(texts)
    assert [joined[start:end] for start, end in zip(words.starts, words.ends)] == [
        "Été",
        "e\u0301t",
        "漢字",
        "かな",
        *texts[2:4],
    ]
    assert words.counts.tolist() == [4, 0, 1, 1, 0]


def test_splits_mixed_text_at_language_boundaries(spark, model):
    segments = [
        ("aa", random_text(101, 30)),
        ("bb", "schung berich ästten ungsch ichber"),
        ("cy", "да"),
        ("aa", random_text(102, 30)),
    ]
    text = ". ".join(segment for _, segment in segments)
    row = identify_languages(create_docs_df(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "aa" and 0.8 < row.score < 0.95


def test_switch_penalty_suppresses_span_for_single_foreign_word(spark, model):
    row = identify_languages(
        create_docs_df(
            spark, [(1, f"{random_text(1, 9)} schungberich {random_text(2, 9)}")]
        ),
        model,
    ).first()
    assert [span.lang for span in row.spans] == ["aa"]


def test_long_text_is_not_truncated(spark, model):
    text = random_text(1, 50_000) + " " + random_text(2, 60_000, SYLLABLES["bb"])
    assert (
        identify_languages(create_docs_df(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_handles_edge_cases(spark, model):
    rows = [*EDGE_CASE_DOCS, (1, "12 + 3 \u0301"), (2, "ελληνικά")]
    predictions = identify_languages(
        with_conflicting_columns(create_docs_df(spark, rows)),
        model,
        keep=["doc_id", "a.b", "score"],
    ).collect()
    expected_undetermined = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows(expected_undetermined)
    assert all(
        0 <= row.score <= (row.lang_pred != "und") and row["a.b"] == "a.b"
        for row in predictions
    )
    assert [tuple(row[2:]) for row in predictions if row.doc_id == 2] == [
        ("aa", 0.0, [(0, 8, "und")])
    ]


def test_empty_input_empty_text_and_empty_training_set(spark, model):
    assert identify_languages(create_docs_df(spark, []), model).count() == 0
    assert identify_languages(create_docs_df(spark, [(1, "")]), model).first() == (
        1,
        "und",
        0.0,
        [],
    )
    empty_model = fit_languages(create_docs_df(spark, []))
    assert identify_languages(
        create_docs_df(spark, [(1, "kalo")]), empty_model
    ).first() == (1, "und", 0.0, [])


def test_held_out_accuracy(spark, medium_tables):
    true_labels = dict(read_table_rows(medium_tables, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, medium_tables).collect()
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
