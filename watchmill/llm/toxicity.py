"""Toxicity scoring with a recurrent network trained on a bounded sample and applied to the full text of each document."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from watchmill.llm.batches import BatchFunction, map_column_in_batches, valid_utf8_text
from watchmill.llm.columns import in_stratified_sample
from watchmill.llm.toxicity_model import ToxicityModel, train, find_most_toxic_windows
from watchmill.llm.words import WordTokenizer

_OUTPUT_SCHEMA = (
    "score double, worst_start int, worst_end int, n_windows bigint, predicted int"
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    docs_per_class: int = 1_500,
    bytes_per_class: int = 8 << 20,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels``, which has ``doc_id`` and a 0/1 label in ``label_col``.

    Samples about ``docs_per_class`` full texts per class by hash, capped at ``bytes_per_class``. Texts larger than a
    quarter of that budget are excluded. Training is deterministic for the same input rows.

    Null labels and IDs are ignored. Documents with conflicting labels count as toxic, and duplicate texts count
    once. If either class has no examples, every text containing a word scores the smoothed fraction of toxic labels.
    """
    doc_labels_df = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
    )
    class_counts = dict(doc_labels_df.groupBy("label").count().collect())
    # Safe to broadcast: about 2 * docs_per_class IDs, regardless of how many documents are labelled.
    sampled_labels_df = broadcast(
        doc_labels_df.filter(
            in_stratified_sample(col("label"), class_counts, docs_per_class)
        )
    )
    text_bytes = octet_length("text") + 1
    hash_order_window = Window.partitionBy("label").orderBy(xxhash64("text"), "text")
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .select("label", valid_utf8_text().alias("text"))
        .filter(4 * text_bytes.cast("bigint") <= bytes_per_class)
        .distinct()
        .withColumn("bytes_so_far", F.sum(text_bytes).over(hash_order_window))
        .filter(col("bytes_so_far") <= bytes_per_class)
        .toArrow()
        .sort_by("bytes_so_far")
    )
    clean, toxic = (
        sample.filter(pc.field("label") == value)["text"].combine_chunks()
        for value in (0, 1)
    )
    # Add pseudocounts (one toxic, nine clean) to keep the prior finite.
    return train(
        clean,
        toxic,
        prior_odds=(class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 9),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep: Sequence[str] = ("doc_id",),
    threshold: float = 0.3,
) -> DataFrame:
    """Return each row's ``keep`` columns, ``score``, ``worst_start``, ``worst_end``, ``n_windows`` and ``predicted``.

    Every sliding window is scored regardless of text length, using only the text as input. ``score`` is the
    probability of the most toxic window (the first on ties), whose span is given as code point offsets.
    ``predicted`` is 1 when ``score >= threshold``.

    Texts that are null, empty or contain no words have no windows and score 0. Duplicate rows get identical scores,
    and empty input produces empty output.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make_scorer() -> BatchFunction:
        local_model = ToxicityModel(**broadcast_params.value)
        tokenizer = WordTokenizer(with_digits=True)

        def score_batch(texts: pa.Array) -> list:
            scores, *window_details = find_most_toxic_windows(
                local_model, tokenizer.split(texts.to_pylist())
            )
            return [scores, *window_details, (scores >= threshold).astype("int32")]

        return score_batch

    return map_column_in_batches(
        docs, valid_utf8_text(), make_scorer, _OUTPUT_SCHEMA, keep
    )
