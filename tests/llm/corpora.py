"""Small synthetic corpora and helpers for testing the corpus operators."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df


def random_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne tu ra si po de vu"
) -> str:
    """Generate ``n_words`` words of one to four random syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = random_text(0, 200_000)

# Covers null and empty texts, null and duplicate ids, a duplicate row, unusual characters and a text over 1 MB.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "A text without an id."),
    (None, None),
    (9004, "The same row twice."),
    (9004, "The same row twice."),
    (9005, "One id for this text"),
    (9005, "and for quite another"),
    (-9006, "İSTANBUL Straße ÉTÉ e\u0301 漢字かな 🙂\x00\u00a0\u2003end\n"),
    (2**63 - 1, LONG_TEXT),
]

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key page dropped lines site line content rank range run size shard position score spans ids term words "
    "doc_key fingerprint identity label secrets chat start end window tokens staying count a.b c`d"
).split()


def create_docs_df(spark, rows) -> DataFrame:
    return create_df(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        rows,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return pa.table(conn.sql(sql))
