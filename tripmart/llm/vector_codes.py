"""Product codes of vectors: k-means codebooks per part, with bounds that skip most searches.

Vectors of whole numbers are cut into equal parts, and each part is coded by its nearest
entry in the codebook of its position.  A part keeps a lower bound of its distance to all
entries but its own, with the round in which a search found it.  In a later round, no entry
can have come nearer than that bound less the way it has gone since.  This way is measured
directly between the codebooks of both rounds (a norm of a sum), which is never longer than
the steps of the rounds between added up.  Only parts for which the bound does not rule out
all other entries are searched again, exactly.

Each round reads the rows with their bounds and writes them anew to the shared folder,
together with the sums that give the next codebooks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.vectors import blocks, matrix
from tripmart.session import new_workspace

#: Larger entries could make distances inexact in double precision.
MAX_ENTRY = 1 << 21

_STATE = {"codes": "array<int>", "reach": "array<double>", "since": "array<int>", "error": "bigint"}
_SUMS = {"part": "int", "entry": "int", "members": "bigint", "total": "array<bigint>"}


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), kind))


def _squares(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of every row to every entry, exact for whole numbers."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ book.T) + (book * book).sum(axis=1)


def farthest_moves(history: np.ndarray) -> np.ndarray:
    """For each earlier round and entry: the farthest that any other entry is from where it was."""
    moved = np.sqrt(((history[:-1] - history[-1]) ** 2).sum(axis=2))
    if moved.shape[1] < 2:
        return np.zeros_like(moved)
    order = np.argsort(moved, axis=1)
    first = np.take_along_axis(moved, order[:, -1:], 1)
    out = np.repeat(first, moved.shape[1], axis=1)
    np.put_along_axis(out, order[:, -1:], np.take_along_axis(moved, order[:, -2:-1], 1), 1)
    return out


def assign(x: np.ndarray, history: np.ndarray, codes: np.ndarray | None, reach: np.ndarray | None, since: np.ndarray | None) -> tuple:
    """The nearest entries of one part of many vectors in the newest codebook (ties: the lowest).

    ``history`` holds this part's codebooks of all rounds.  Returns the codes, the bounds,
    the rounds that these are from, and the squared distances.
    """
    book, now = history[-1], len(history) - 1
    if codes is None:
        codes, reach, since = np.zeros(len(x), np.int64), np.full(len(x), -np.inf), np.full(len(x), now)
        search = np.arange(len(x))
    else:
        own = np.sqrt(((x - book[codes]) ** 2).sum(axis=1))
        moves = farthest_moves(history)
        # A part in a million more than covers the rounding of roots and sums.
        search = np.flatnonzero(own * (1 + 1e-6) >= (reach - moves[since, codes]) * (1 - 1e-6))
        codes, reach, since = codes.copy(), reach.copy(), since.copy()
    if len(search):
        squares = _squares(x[search], book)
        best = squares.argmin(axis=1)
        squares[np.arange(len(search)), best] = np.inf
        codes[search], reach[search], since[search] = best, np.sqrt(squares.min(axis=1)), now
    return codes, reach, since, ((x - book[codes]) ** 2).sum(axis=1).astype(np.int64)


def _round(history: np.ndarray, sums: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One round over a task's rows: their new state, then (if asked) what each entry's parts add up to."""
    parts, entries, width = history.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = np.zeros((parts, entries), np.int64)
        totals = np.zeros((parts, entries, width), np.int64)
        shape: pa.Schema | None = None
        for block in blocks(batches):
            x = matrix(block.column(1))
            known = "codes" in block.schema.names
            old = [matrix(block.column(c)).astype(k) for c, k in (("codes", int), ("reach", float), ("since", int))] if known else None
            found = []
            for part in range(parts):
                piece = x[:, part * width : (part + 1) * width]
                found.append(assign(piece, history[:, part], *([y[:, part] for y in old] if old else [None] * 3)))
                if sums:
                    members[part] += np.bincount(found[-1][0], minlength=entries)
                    for i in range(width):
                        totals[part, :, i] += np.bincount(found[-1][0], piece[:, i], entries).astype(np.int64)
            codes, reach, since, error = (np.stack(y, axis=1) for y in zip(*found, strict=True))
            state = [_lists(codes, pa.int32()), _lists(reach, pa.float64()), _lists(since, pa.int32()), pa.array(error.sum(axis=1))]
            empty = [pa.nulls(len(x), k) for k in (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))]
            out = pa.RecordBatch.from_arrays([block.column(0), block.column(1), *state, *empty], ["row", "vector", *_STATE, *_SUMS])
            shape = out.schema
            yield out
        if sums and shape is not None:
            part, entry = np.nonzero(members)
            values = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(members[part, entry]), _lists(totals[part, entry], pa.int64())]
            yield pa.RecordBatch.from_arrays([*[pa.nulls(len(part), f.type) for f in list(shape)[:6]], *values], shape.names)

    return run


def _first_entries(rows: DataFrame, order: str, entries: int) -> np.ndarray:
    """The vectors of the smallest keys (``entries`` of them at most), equal keys by their vector."""
    first = rows.select(F.col(f"row.`{order}`").alias("key"), "vector").orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries)
    return np.array([r.vector for r in first.collect()], float)


def fit_codes(table: DataFrame, order: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Product codes of every row's vector, and the codebooks by part, entry and position.

    ``vector`` is a column of whole-number vectors of one length (see ``vectors.whole_numbers``).
    Codebooks start as the vectors with the smallest ``order``.  In each round every entry
    becomes the mean of its parts, rounded down; unused entries stay.  Adds ``codes`` and
    ``error`` (the squared distance to the coded vector) to the other columns, replacing
    any of those names.  Fewer rows than ``entries`` give fewer entries; no rows give none.
    """
    rows = table.select(
        F.struct(*[F.col(f"`{c}`") for c in table.columns if c not in (vector, "codes", "error")]).alias("row"), F.col(vector).cast("array<int>").alias("vector")
    )
    first = _first_entries(rows, order, entries)
    if not len(first):
        return rows.select("row.*", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("bigint").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} entries can't be cut into {parts} equal parts")
    largest = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if largest > MAX_ENTRY:
        raise ValueError(f"entries must be at most {MAX_ENTRY}, found {largest}")
    history = first.reshape(len(first), parts, -1).transpose(1, 0, 2)[None]
    folder = new_workspace(table.sparkSession, "codes")
    found = rows.select("row", "vector", *[F.lit(None).cast(k).alias(c) for c, k in (_STATE | _SUMS).items()]).schema
    # Lines with sums have no row.
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in found])
    for turn in range(rounds + 1):
        path = f"{folder}/round={turn}"
        rows.mapInArrow(_round(history, turn < rounds), schema).write.parquet(path)
        stored = table.sparkSession.read.schema(schema).parquet(path)
        rows = stored.where("part IS NULL").select("row", "vector", "codes", "reach", "since")
        if turn == rounds:
            break
        means = (
            stored.where("part IS NOT NULL")
            .select("part", "entry", "members", F.posexplode("total").alias("place", "total"))
            .groupBy("part", "entry", "place")
            .agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        )
        book = history[-1].copy()
        for r in means.collect():
            book[r.part, r.entry, r.place] = r.total // r.members
        history = np.concatenate((history, book[None]))
    return stored.select("row.*", "codes", "error"), history[-1].astype(np.int64)


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' numbers in order, joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
