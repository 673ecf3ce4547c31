"""Apply vectorised functions to a DataFrame's text in size-bounded Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from watchmill.llm.columns import text_or_empty
from watchmill.scaling.columns import named

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]

CHUNK_SIZE = 1 << 20


def valid_utf8_text() -> Column:
    """Return text that Python can decode, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty())


def chunk_bounds(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterable[tuple[int, int]]:
    """Return row ranges of about ``chunk_size`` bytes or list items.

    Rows are never split, so a large row produces an oversized chunk.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = np.cumsum(lengths.to_numpy() + 1) // chunk_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_column_in_batches(
    df: DataFrame,
    input_col: Column,
    batch_fn_factory: Callable[[], BatchFunction],
    output_ddl: str,
    passthrough_cols: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply a batch function to ``input_col``, returning ``passthrough_cols`` and the columns in ``output_ddl``.

    Each task creates one batch function and calls it on chunks of about ``chunk_size``, so memory use depends on
    the chunk size and the largest value rather than the partition size. No shuffle is required. ``input_col`` must
    not contain nulls.
    """
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_df = df.drop(
        *(name for name in df.columns if name not in passthrough_cols),
        *output_schema.names,
    )
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]
    column_names = [*passthrough_df.columns, *output_schema.names]

    def process_batches(
        batches: Iterator[pa.RecordBatch], batch_fn: BatchFunction
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch.columns[-1], chunk_size):
                *passthrough_arrays, values = batch.slice(start, end - start).columns
                results = [
                    pa.array(result, dtype)
                    for result, dtype in zip(batch_fn(values), arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *results], names=column_names
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from process_batches(batches, batch_fn_factory())
        # Return unused memory to the OS: the Python worker stays alive while later stages fill the JVM heap.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    input_df = df.select(*map(named, passthrough_df.columns), input_col)
    renamed_df = input_df.toDF(
        *(f"column_{index}" for index in range(len(input_df.columns)))
    )
    return renamed_df.mapInArrow(
        process_partition, StructType([*passthrough_df.schema, *output_schema])
    )
