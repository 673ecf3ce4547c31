"""Helpers for quoting column names and evaluating expensive derived columns only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def named(name: str) -> Column:
    """Return a quoted reference to the column ``name``, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and lambdas reuse their values instead of recomputing them.

    After ``withColumn``, Spark may inline the column's expression into a filter, which then parses a line once
    per reference, or into a lambda, which then evaluates it once per array element. Spark cannot inline across a
    generator, and a single-row generator stays inside whole-stage code generation. Filters on the
    other columns are still pushed down to the scan.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(struct_col)))
