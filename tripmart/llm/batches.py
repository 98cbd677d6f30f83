"""Passing text columns between Spark's Arrow batches and Python bytes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows are handled in slices of at most this many rows and about this many bytes, so that
#: no step copies a whole batch.
SLICE_ROWS = 512
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, min(SLICE_ROWS, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column as UTF-8 bytes; NULL reads as the empty text."""
    column = batch.column(name)
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]
