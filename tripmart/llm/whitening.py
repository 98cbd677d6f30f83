"""Whitening of vectors by shifted Cholesky QR.

The covariance is never factored itself, which would square the condition of the data.
Instead the centred rows X are made orthonormal: a distributed pass adds up the Gram
matrix of X R^-1, its Cholesky factor is multiplied onto R, and the next pass solves with
that R.  The first Gram matrix is shifted by a little more than its rounding error, so that
its factor exists however ill-conditioned X is.  Once a Gram matrix is close to the
identity, R^T R equals X^T X to double precision, and the singular value decomposition of
the small R gives the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.vectors import blocks, matrix

MAX_PASSES = 12
#: Directions with less than this share of the largest deviation hold only rounding errors.
LEAST_SHARE = 1e-10


@dataclass(frozen=True)
class Whitening:
    """Components as rows, by falling variance, and what they were fitted to."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.rows) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _added_up(table: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of rows of a small matrix computed from each block.

    Every task sums its own blocks; the matrices' rows then meet by their number, so that no
    task and no message holds the matrices of all tasks.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in blocks(batches):
            found = part(matrix(block.column(0)))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["place", "line"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, line in zip(batch.column(0).to_pylist(), matrix(batch.column(1)), strict=True):
                lines[place] = lines[place] + line if place in lines else line
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int32()), pa.array([x.tolist() for x in lines.values()])], ["place", "line"])

    schema = "place int, line array<double>"
    found = table.select(vector).mapInArrow(summed, schema).repartition("place").mapInArrow(met, schema).collect()
    return np.array([r.line for r in sorted(found)])


def _solved(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, by forward substitution."""
    out = np.empty_like(rows, order="F")
    for i in range(rows.shape[1]):
        out[:, i] = (rows[:, i] - out[:, :i] @ upper[:i, i]) / upper[i, i]
    return out


def fit(table: DataFrame, most: int | None = None, vector: str = "embedding") -> Whitening | None:
    """The whitening of all vectors of a table, with at most ``most`` components.

    Vectors must be non-NULL, finite and of one length (see ``vectors.whole_numbers``); a
    table without any gives None.  Directions in which the vectors don't vary can't be whitened
    and have no component, so equal vectors give a whitening without components.
    Sums of whole numbers are exact up to 2**53.
    """
    found = _added_up(table, vector, lambda x: np.concatenate(([len(x)], x.sum(axis=0)))[None, :])
    if not len(found):
        return None
    rows, sums = int(found[0, 0]), found[0, 1:]
    mean, size = sums / rows, len(sums)
    upper, variance = np.eye(size), None
    for turn in range(MAX_PASSES):
        factor = upper

        def gram(x: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            solved = _solved(x - mean, factor)
            return solved.T @ solved

        found = _added_up(table, vector, gram)
        trace = float(np.trace(found))
        variance = trace / rows if variance is None else variance
        if not trace:
            return Whitening(rows, sums, np.empty((0, size)), np.empty(0), variance)
        values, axes = np.linalg.eigh(found)
        if turn and np.all((values > 0.25) | (values < 1e-8)):
            # The rows are orthonormal but for directions that they lack.
            upper = np.linalg.qr(np.sqrt(values.clip(0))[:, None] * axes.T, "r") @ upper
            break
        shift = 11 * (rows * size + size * (size + 1)) * np.finfo(float).eps * trace
        upper = np.linalg.cholesky(found + shift * np.eye(size)).T @ upper
    else:
        raise RuntimeError(f"the vectors did not become orthonormal within {MAX_PASSES} passes")
    spread, components = np.linalg.svd(upper)[1:]
    count = int((spread > LEAST_SHARE * spread[0]).sum())
    count = count if most is None else min(count, most)
    return Whitening(rows, sums, components[:count], spread[:count] ** 2 / rows, variance)


def identity_error(table: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""

    def moments(x: np.ndarray) -> np.ndarray:
        found = model.apply(x)
        return np.vstack((found.T @ found, found.sum(axis=0)))

    if not len(model.components):
        return 0.0
    found = _added_up(table, vector, moments) / model.rows
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(model.components))).max())


def with_whitened(table: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Every row with ``whitened`` for its vector: coordinates along the components, each of variance one.

    The other columns stay, except one named ``whitened``; repeated rows stay repeated.
    """
    others = [F.col(f"`{c}`") for c in table.columns if c not in (vector, "whitened")]
    rows = table.select(F.struct(*others).alias("row"), F.col(vector).alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = model.apply(matrix(block.column(1)))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([block.column(0), pa.ListArray.from_arrays(ends, found.ravel())], ["row", "whitened"])

    schema = rows.select("row", F.lit(None).cast("array<double>").alias("whitened")).schema
    return rows.mapInArrow(run, schema).select("row.*", "whitened")
