"""Clean and tokenize raw documents into a training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's full output, and the data directory. All but the last
return the documents schema. Every stage processes texts of any length without truncation, drops extra columns
regardless of their names, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from watchmill.llm.bpe import encode
from watchmill.llm.columns import text_or_empty
from watchmill.llm.decontamination import drop_contaminated
from watchmill.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from watchmill.llm.line_dedup import remove_boilerplate
from watchmill.llm.queries import default_vocabulary
from watchmill.llm.simhash import drop_near_duplicates
from watchmill.llm.tables import read_table
from watchmill.scaling.scratch import new_scratch_path
from watchmill.session import build_session
from watchmill.sources.snapshots import SnapshotTable

MIN_LANGUAGE_SCORE = 0.5

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit. Does not affect plans or results.

    Spark's default is 16 times larger, and each task holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without a clearly dominant known language, and fill a null ``lang`` with the prediction.

    The model is trained on the labeled documents, so all rows are dropped if none has a label. Texts that are null,
    empty or have no letters are also dropped. Ties resolve to the more frequent language, duplicate rows get the
    same result, and nulls in other columns are preserved.
    """
    _set_default_arrow_batch_size(spark)
    predictions = identify_languages(docs, fit_languages(docs), keep=_COLUMNS)
    accepted = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted.withColumn("lang", coalesce("lang", "lang_pred")).select(_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, and drop documents that contained only boilerplate.

    Duplicate texts count as one page, so a heavily duplicated document reaches the next stage, which keeps one copy.
    Duplicate rows get the same result, null sources form one site, and a line exactly at the ratio threshold is kept.
    Null and empty texts pass through unchanged. ``n_chars`` is recomputed only where lines were removed.
    """
    cleaned = remove_boilerplate(
        docs.select(_COLUMNS), site="source", count_copies_once=True
    )
    is_unchanged = col("n_lines_dropped") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4).

    Null and empty texts form one cluster. Null ids sort last, a hash of the text breaks ties between equal ids, and
    duplicate rows are reduced to one. Other columns do not affect deduplication and may be null.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a full item, or ten consecutive words of one, from the benchmark in ``sf_dir``.

    Each row is checked on its own text, regardless of nulls or duplicates elsewhere. Null and empty texts are kept.
    No rows are dropped if the benchmark is empty.
    """
    return drop_contaminated(
        docs.select(_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and whether they decode back to the original text (``lossless``).

    Null and empty texts have no ids and count as lossless. Duplicate rows and nulls in other columns are preserved.
    """
    _set_default_arrow_batch_size(spark)
    encoded = encode(
        docs,
        default_vocabulary(),
        keep=["doc_id", "text", "lang", "source"],
        round_trip=True,
    )
    lossless = (col("decoded") == text_or_empty()).alias("lossless")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", lossless)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written as Parquet under ``output_dir`` (default: a new shared scratch directory) and read back by
    the next stage. Stages already completed there are skipped, so an interrupted run can be resumed.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = SnapshotTable(spark, f"{output_dir}/{name}")
        docs = (
            stage_table.read()
            if stage_table.exists()
            else stage_table.publish(stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the results of the stages")
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
