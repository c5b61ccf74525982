"""Helpers for applying vectorized NumPy and Arrow functions to text columns in size-bounded chunks.

Variable-length sequences, such as the words of each text, are stored as a flat array plus ``offsets``: sequence
``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from slicewise.functions.columns import ColumnOrName, as_column

TARGET_CHUNK_SIZE = 1 << 20


def sanitize_text(column: ColumnOrName) -> Column:
    """Normalize operator input: null becomes an empty string and invalid UTF-8 becomes replacement characters."""
    return F.coalesce(F.make_valid_utf8(as_column(column).cast("string")), F.lit(""))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment to a single value with ``ufunc``; empty segments produce 0."""
    non_empty = np.diff(offsets) > 0
    reduced = np.zeros(len(non_empty), values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous chunks whose total size exceeds ``target_size`` by at most one item."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, along with the offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`text_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def code_points_between(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Count the code points in ranges of UTF-8 bytes."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return (
        stops
        - starts
        - (
            np.searchsorted(continuations, stops)
            - np.searchsorted(continuations, starts)
        )
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_values_by_row(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by row index."""
    return build_list_array(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))


def _value_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return _value_lengths(values.field(0))
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def batch_column(
    func: Callable[[pa.Array], pa.Array], column: Column, result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole values of about :data:`TARGET_CHUNK_SIZE` bytes or elements.

    ``column`` must be a string, an array, or a struct whose first field is one of these. The UDF is marked
    nondeterministic only to stop Spark from evaluating it again for a filter on its result.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_size(_value_lengths(batch), TARGET_CHUNK_SIZE):
                yield func(batch[chunk]).cast(arrow_type)

    return F.arrow_udf(apply_in_chunks, spark_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns, overwriting any with the same names."""
    names = df.select(struct_column).schema[0].dataType.names
    return df.withColumn(names[0], struct_column).withColumns(
        {name: F.col(names[0])[name] for name in names}
    )
