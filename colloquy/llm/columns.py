"""Whole Arrow columns of texts as one run of bytes, in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that a task works on at a time; a longer text is a portion of its own.
PORTION_BYTES = 4 << 20


def portions(batches: Iterable[pa.RecordBatch], column: str, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about `size` bytes in the column."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = text_offsets(batch[batch.schema.get_field_index(column)])[1:]
        first = 0
        while first < len(ends):
            begin = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, begin + size, side="right")))
            yield batch.slice(first, last - first)
            first = last


def _whole(column) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column


def text_offsets(column: pa.Array) -> np.ndarray:
    """Where each value of a string or binary column starts, and the end of the last."""
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    at = np.frombuffer(column.buffers()[1], np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1]
    return at.astype(np.int64) - int(at[0])


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column as one run, and the offsets of its texts (one more
    than there are rows).  A null text is empty."""
    column = _whole(column)
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets, data = text_offsets(column), column.buffers()[2]
    if data is None or offsets[-1] == 0:
        return np.zeros(0, np.uint8), offsets
    large = pa.types.is_large_string(column.type)
    first = int(np.frombuffer(column.buffers()[1], np.int64 if large else np.int32)[column.offset])
    return np.frombuffer(data, np.uint8)[first : first + offsets[-1]], offsets
