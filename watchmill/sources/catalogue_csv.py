"""Parsing and validation of the catalogue CSV export.

``spark.read.csv`` with ``DROPMALFORMED`` validates only the columns a query uses, so counting and collecting
the same file can give inconsistent results. Parsing whole lines with ``from_csv`` makes validity independent
of the query and keeps malformed lines available for quarantine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    when,
)

from watchmill.functions.numbers import strict_long
from watchmill.scaling.columns import with_columns_once
from watchmill.schemas import MOVIE_SCHEMA
from watchmill.sources.files import read_lines

HEADER = ",".join(MOVIE_SCHEMA.names)

_RAW_SCHEMA_DDL = ", ".join(
    f"{name} string" for name in [*MOVIE_SCHEMA.names, "misfit"]
)
# Matches a quoted field. An unterminated quote extends to the end of the line.
_QUOTED_FIELD = r'(?<![^,])"(?:[^"\\]++|\\"?)*+"?'
# from_csv fails the job on a line with more fields than this, such as a whole export without line breaks.
_PARSER_FIELD_LIMIT = 20_480


def _count_fields(line: Column) -> Column:
    return regexp_count(regexp_replace(line, _QUOTED_FIELD, ""), lit(",")) + 1


def _with_parsed_record(lines_df: DataFrame) -> DataFrame:
    line, record = col("line"), col("record")
    is_parsable = (octet_length(line) < _PARSER_FIELD_LIMIT) | (
        _count_fields(line) == len(MOVIE_SCHEMA)
    )
    parsed_df = with_columns_once(
        lines_df.filter(~line.rlike(r"\A *\z") & (line != HEADER)),
        record=when(
            is_parsable,
            from_csv(line, _RAW_SCHEMA_DDL, {"columnNameOfCorruptRecord": "misfit"}),
        ),
    )
    has_valid_id = record["id"].isNull() | strict_long(record["id"]).isNotNull()
    matches_schema = record.isNotNull() & record["misfit"].isNull()
    return parsed_df.withColumns(
        {"fits": matches_schema, "is_record": matches_schema & has_valid_id}
    )


def parse_catalogue(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed records, keeping those with exactly six fields and an empty or integer id.

    Values are not trimmed and empty fields become null. Columns other than ``line`` are passed through.
    """
    fields = {name: col("record")[name] for name in MOVIE_SCHEMA.names}
    fields["id"] = strict_long(fields["id"])
    # A line truncated right after an opening quote has an empty last field, but from_csv keeps the quote.
    is_truncated = col("line").endswith(',"') & (fields["country"] == '"')
    fields["country"] = when(~is_truncated, fields["country"])
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    valid_df = _with_parsed_record(lines_df).filter("is_record")
    return valid_df.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in fields.items())
    )


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return malformed lines with a rejection ``reason``, ignoring headers and blank lines."""
    reason = (
        when(col("fits"), "bad_id")
        .when(_count_fields(col("line")) < len(MOVIE_SCHEMA), "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        _with_parsed_record(lines_df)
        .filter(~col("is_record"))
        .select(*lines_df.columns, reason.alias("reason"))
    )


def read_catalogue(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read CSV files with a header and the six catalogue fields, dropping malformed lines."""
    return parse_catalogue(read_lines(spark, path, line_sep))
