"""Ordered window functions that stay parallel under key skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and adaptive execution cannot split it. This
module samples *boundaries*: actual rows of the skewed keys, evenly spaced in sort order. The window runs on
each slice between two boundaries, and results that span slices are corrected exactly:

* the row preceding the first row of a slice is the boundary row itself;
* a running aggregate continues from the totals of the preceding slices, one small row per slice.

Without skewed keys there are no boundaries, and the plan matches that of a regular window.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    is_valid_utf8,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from watchmill.scaling.sampling import SAMPLES_PER_SLICE, collect_sample, sample_rows
from watchmill.scaling.scratch import checkpoint

_SLICE_COLUMN = "_slice"
_COPY_COLUMN = "_copy"
_POSITION_COLUMN = "_place"
_CARRY_COLUMN = "_carry"


def _choose_slice_boundaries(
    sample: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Row]:
    """Return every ``SAMPLES_PER_SLICE``-th sampled row per key, in sort order, avoiding a tiny last slice."""
    candidates_df = sample.select(*keys, *order_by)
    # A boundary must equal an actual row, and invalid UTF-8 would not survive the round trip through the driver.
    for name, dtype in candidates_df.dtypes:
        if dtype == "string":
            candidates_df = candidates_df.filter(is_valid_utf8(name))
    boundaries = []
    for _, key_rows in groupby(
        sorted(collect_sample(candidates_df)), key=lambda row: row[: len(keys)]
    ):
        boundaries += list(key_rows)[
            SAMPLES_PER_SLICE - 1 : -SAMPLES_PER_SLICE // 2 : SAMPLES_PER_SLICE
        ]
    return boundaries


def _to_array_literal(boundaries: Sequence[Row], schema: StructType) -> Column:
    """Convert boundaries to a literal array of structs. Using JSON takes one JVM call instead of one per value."""
    return from_json(
        lit(json.dumps([boundary.asDict() for boundary in boundaries])),
        ArrayType(schema),
    )


def _with_slice(
    df: DataFrame, boundaries: Sequence[Row], schema: StructType, is_sliced: Column
) -> DataFrame:
    """Add the slice number: the count of boundaries that sort before the row, or 0 if its key is not sliced.

    This is a binary search that resolves one bit of the number per step. Each step is a separate projection
    because projections support code generation, whereas higher-order array functions do not.
    """
    df = df.withColumns(
        {
            _POSITION_COLUMN: when(is_sliced, struct(*schema.names)),
            _SLICE_COLUMN: lit(0),
        }
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = _to_array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)], schema)
        is_after_midpoint = get(midpoints, col(_SLICE_COLUMN)) < col(_POSITION_COLUMN)
        df = df.withColumn(
            _SLICE_COLUMN,
            2 * col(_SLICE_COLUMN) + when(is_after_midpoint, 1).otherwise(0),
        )
    return df.drop(_POSITION_COLUMN)


class SlicedWindow:
    """A skew-tolerant window over ``df``, partitioned by ``key`` (global if None), ascending by ``order_by``.

    The key and sort columns must be non-null integers or strings, and ``df`` must be deterministic.
    Pass ``sample`` if there is a cheaper way to obtain the equivalent of ``sample_rows(df)``.
    Apply transformations to ``self.rows``, which includes helper columns, then drop those with ``finish``.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str | None,
        order_by: Sequence[str],
        sample: DataFrame | None = None,
    ):
        self._keys = [key] if key else []
        boundaries = _choose_slice_boundaries(
            sample_rows(df) if sample is None else sample, self._keys, order_by
        )
        if len(set(boundaries)) < len(boundaries):
            # Tied rows span more than one slice, so a checkpointed unique ID is needed as a tiebreaker.
            df = checkpoint(df.withColumn(_COPY_COLUMN, monotonically_increasing_id()))
            order_by = [*order_by, _COPY_COLUMN]
            boundaries = _choose_slice_boundaries(sample_rows(df), self._keys, order_by)

        schema = df.select(*self._keys, *order_by).schema
        self.cut_count = len(boundaries)
        self.partition_columns = (
            self._keys if key and not boundaries else [*self._keys, _SLICE_COLUMN]
        )
        self._cuts = _to_array_literal(boundaries, schema)
        self.is_cut_up = (
            col(key).isin(sorted({boundary[key] for boundary in boundaries}))
            if key
            else lit(True)
        )
        self._window = Window.partitionBy(*self.partition_columns).orderBy(*order_by)
        self.rows = _with_slice(df, boundaries, schema, self.is_cut_up)

    def previous(
        self, column_name: str, derive: Callable[[Column], Column] | None = None
    ) -> Column:
        """Return the value of ``column_name`` in the previous row (lag), or null for a key's first row.

        A boundary contains only the key and sort columns. For a column derived from them, ``derive``
        must compute its value from a struct of those columns.
        """
        lagged = lag(column_name).over(self._window)
        if not self.cut_count:
            return lagged
        boundary = get(self._cuts, col(_SLICE_COLUMN) - 1)
        at_boundary = lag(lit(False), default=True).over(self._window)
        for key in self._keys:
            at_boundary &= boundary[key] == col(key)
        return when(
            at_boundary, derive(boundary) if derive else boundary[column_name]
        ).otherwise(lagged)

    def within_slice(self, window_function: Column) -> Column:
        """Apply a window function within the current row's slice only."""
        return window_function.over(self._window)

    @property
    def slice_number(self) -> Column:
        """The row's slice number, which increases with the sort order within a key."""
        return col(_SLICE_COLUMN)

    def with_running(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        minima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums and minima from each key's first row through the current row.

        ``df`` must be ``self.rows``, optionally with extra columns. Summed values must not be null.
        """
        sums, minima = sums or {}, minima or {}
        agg_funcs = {name: F.sum for name in sums} | {name: F.min for name in minima}
        agg_exprs = {
            name: agg_funcs[name](expr) for name, expr in {**sums, **minima}.items()
        }
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_df = df.withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        if not self.cut_count:
            return running_df

        preceding = (
            Window.partitionBy(*self._keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_totals = struct(
            *(
                agg_func(name).over(preceding).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )
        # One row per slice of a skewed key, so at most 2 * MAX_SLICES rows are broadcast.
        prior_totals_df = (
            df.filter(self.is_cut_up)
            .groupBy(*self.partition_columns)
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .select(*self.partition_columns, prior_totals.alias(_CARRY_COLUMN))
        )
        return (
            running_df.join(broadcast(prior_totals_df), self.partition_columns, "left")
            .withColumns(
                {
                    name: col(name) + coalesce(col(_CARRY_COLUMN)[name], lit(0))
                    for name in sums
                }
            )
            .withColumns(
                {name: least(name, col(_CARRY_COLUMN)[name]) for name in minima}
            )
            .select(*running_df.columns)
        )

    @staticmethod
    def finish(df: DataFrame) -> DataFrame:
        """Drop the helper columns."""
        return df.drop(_SLICE_COLUMN, _COPY_COLUMN)


def with_running(
    df: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and minima per key. ``df`` is evaluated up to three times; checkpoint it if expensive."""
    window = SlicedWindow(df, key, order_by, sample)
    return window.finish(window.with_running(window.rows, sums, minima))


def with_position(
    df: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    return with_running(df, key, order_by, sums={output_col: lit(1)})


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``position``.

    Spark applies the limit before and after the shuffle, so a large group shuffles only ``n`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the global top ``n`` rows with a 1-based ``position``. Only these rows are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )
