"""Test that each pipeline stage is applied and clean documents are preserved. All texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import SimulatedCrash, create_df, collect_rows
from watchmill.llm.tables import SCHEMAS
from watchmill.sources.snapshots import SnapshotTable

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

FOOTER = random_text(900, 6)
QUESTION = random_text(901, 15)
CLEAN_DOCS = [(n, random_text(n, 60), "aa" if n else None, "site") for n in range(20)]
DIRTY_DOCS = [
    (20, "404 - 17:30", "aa", "site"),
    (21, "ελληνικά λόγια", None, "site"),
    *((n, f"{random_text(n, 60)}\n{FOOTER}", "aa", "site") for n in range(30, 35)),
    (35, FOOTER, "aa", "site"),
    (40, random_text(30, 60).upper(), "aa", "elsewhere"),
    (50, f"{random_text(50, 60)} {QUESTION}", "aa", "site"),
]


def write_corpus(spark, data_dir, docs) -> str:
    create_docs_df(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, SCHEMAS["benchmark"], [(1, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_resumes_after_crash(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCS + DIRTY_DOCS)
    output_dir = f"{tmp_path}/out"
    stages = corpus_pipeline.STAGES

    def simulate_crash(*_):
        raise SimulatedCrash

    failing_stages = [(name, simulate_crash) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    tokenized = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    stage_outputs = [
        SnapshotTable(spark, f"{output_dir}/{name}").read().collect()
        for name, _ in stages
    ]
    doc_ids = [
        {row[0] for row in rows} for rows in [CLEAN_DOCS + DIRTY_DOCS, *stage_outputs]
    ]
    assert [before - after for before, after in zip(doc_ids, doc_ids[1:])] == [
        {20, 21},
        {35},
        {40},
        {50},
        set(),
    ]
    assert all(
        row.text == random_text(row.doc_id, 60) and row.lang == "aa"
        for row in stage_outputs[3]
    )
    assert all(
        row.n_chars == len(row.text) for row in stage_outputs[3] if row.doc_id >= 30
    )
    assert all(row.lossless and row.n_tokens == len(row.ids) > 0 for row in tokenized)


def test_keeps_one_copy_of_heavily_duplicated_document(spark, tmp_path):
    duplicates = [
        (n, f"{random_text(60, 30)}\n{random_text(61, 30)}", "aa", "site")
        for n in range(60, 70)
    ]
    tokenized = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, CLEAN_DOCS + duplicates)
    )
    assert sorted(row.doc_id for row in tokenized.collect()) == [*range(20), 60]


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(corpus_pipeline.STAGES), [7, 11, 7, 11, 11]))
)
def test_each_stage_handles_edge_cases(spark, tmp_path, stage, kept):
    docs = create_docs_df(spark, [(*row, "aa") for row in EDGE_CASE_DOCS])
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, with_conflicting_columns(docs), write_corpus(spark, tmp_path, [])
    )
    assert result.count() == kept
    assert stage == "bpe" or result.dtypes == docs.dtypes


def test_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])))
        == []
    )
