"""Vector columns as whole numbers, and as matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows are handled in blocks of at most this many.
BLOCK_ROWS = 4096


def whole_numbers(table: DataFrame, vector: str, scale: int, offset: int = 0) -> DataFrame:
    """``table`` with each entry c of its vectors as the whole number floor(scale * c) + offset.

    Rows whose vector is NULL or empty, or holds a NULL or non-finite entry, are left out.
    """
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.abs(c) < float("inf"))
    return table.where(usable).withColumn(vector, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column, none of them NULL, as rows of doubles."""
    values = column.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    sizes = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(sizes) > 1:
        raise ValueError(f"vectors differ in length: {sizes.tolist()}")
    return values.reshape(len(column), -1)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(at, BLOCK_ROWS)
