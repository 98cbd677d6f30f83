"""Text quality as a logistic regression over hashed word n-grams.

A token is a run of letters and digits or a run of punctuation.  Features are hashed
1-grams and 2-grams of the tokens, and 1- to 3-grams of their shapes (case pattern,
kind, and whether a token repeats the one before), which also recognise unseen words.
Weights are trained with follow-the-regularised-leader updates; a score is the
sparse dot product of the weights and the n-grams' shares of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import slices, utf8
from tripmart.llm.words import BLOCK_BYTES, IS_SPACE, mix64, slabs, span_hashes

BUCKETS = 1 << 18
#: At most about this many labelled documents are used for training.
TRAINING_ROWS = 6000
#: Passes over the training sample.
EPOCHS = 3
#: Scale of the n-gram shares, so that one pass over the sample moves the weights enough.
SCALE = 12.0
THRESHOLD = 0.3

_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
_KIND = np.full(256, _MARK, np.uint8)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = _DIGIT, _UPPER, _LOWER, 16
_KIND[IS_SPACE] = 0


def features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token starts and, per token, the buckets of the five n-grams that end there."""
    kind = _KIND[data]
    word = np.where(kind == _MARK, 2, (kind > 0).astype(np.uint8))
    edge = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))) if len(word) else np.zeros(0, np.int64)
    ends = np.append(edge[1:], len(word))
    token = word[edge] > 0 if len(word) else np.zeros(0, bool)
    starts, ends = edge[token], ends[token]
    if not len(starts):
        return starts, np.zeros((5, 0), np.int64)
    one = span_hashes(data, starts, ends)
    upper = np.concatenate(([0], np.cumsum(kind == _UPPER)))
    lower = np.concatenate(([0], np.cumsum(kind == _LOWER)))
    shape = (
        (upper[ends] - upper[starts] > 1).astype(np.uint64)
        + 2 * (lower[ends] > lower[starts]).astype(np.uint64)
        + 4 * (kind[starts] == _UPPER).astype(np.uint64)
        + 8 * (kind[starts] == _DIGIT).astype(np.uint64)
        + 16 * np.concatenate(([False], one[1:] == one[:-1])).astype(np.uint64)
    )
    shape = np.where(word[starts] == 2, one, mix64(shape))

    def after(x: np.ndarray, by: int, salt: int) -> np.ndarray:
        out = np.full(len(x), salt, np.uint64)
        out[by:] = x[:-by] if by else x
        return out

    odd = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
    grams = np.stack(
        [
            one,
            one * odd[0] + after(one, 1, 1) + np.uint64(1),
            shape * odd[1] + np.uint64(2),
            shape * odd[1] + after(shape, 1, 1) * odd[2] + np.uint64(3),
            shape * odd[1] + after(shape, 1, 1) * odd[2] + after(shape, 2, 1) * odd[0] + np.uint64(4),
        ]
    )
    return starts, (mix64(grams) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _blocks(text: bytes) -> Iterator[np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data), BLOCK_BYTES):
        yield data[at : at + BLOCK_BYTES]


def mean_weights(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The mean weight of every text's n-grams (0 without tokens); texts of any length."""
    out = np.zeros(len(texts))
    for first, held in slabs(texts):
        if len(held) == 1 and len(held[0]) > BLOCK_BYTES:
            total = count = 0.0
            for block in _blocks(held[0]):
                grams = features(block)[1]
                total, count = total + weights[grams].sum(), count + grams.shape[1]
            out[first] = total / max(count, 1)
            continue
        begins = np.concatenate(([0], np.cumsum([len(x) + 1 for x in held])))
        starts, grams = features(np.frombuffer(b"\n".join(held) + b"\n", np.uint8))
        sums = np.concatenate(([0.0], np.cumsum(weights[grams].sum(axis=0))))
        cuts = np.searchsorted(starts, begins)
        out[first : first + len(held)] = np.diff(sums[cuts]) / np.maximum(np.diff(cuts), 1)
    return out


def train(texts: list[bytes], labels: np.ndarray, alpha: float = 0.15, beta: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and bias after ``EPOCHS`` passes of follow-the-regularised-leader updates."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def leader(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rows = []
    for text in texts:
        grams = np.concatenate([np.zeros((5, 0), np.int64), *(features(x)[1] for x in _blocks(text))], axis=1)
        at, count = np.unique(grams, return_counts=True)
        rows.append((np.append(at, BUCKETS), np.append(count * (SCALE / max(grams.shape[1], 1)), 1.0)))
    for _ in range(EPOCHS):
        for (at, x), label in zip(rows, labels.tolist(), strict=True):
            w = leader(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    weights = leader(np.arange(BUCKETS + 1))
    return weights[:-1] * SCALE, float(weights[-1])


def training_sample(examples: DataFrame, rows: int) -> DataFrame:
    """``text``, ``label`` and ``draw`` of all labelled rows, or of about ``rows`` if there are more.

    Rows are drawn by a hash of ``source``, or of the text without such a column, so that
    copies of a text from several sources are drawn one by one.  Among more than ``rows``
    rows, those with equal source, text and label count as one.
    """
    source = "source" if "source" in examples.columns else "text"
    drawn = examples.where("label is not null").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"), F.xxhash64(F.lit("draw"), source).alias("draw")
    )
    total, distinct = drawn.agg(F.count("*"), F.count_distinct("draw")).first()
    if total <= rows:
        return drawn
    return drawn.where(F.pmod("draw", F.lit(distinct)) < rows).distinct()


def fit(examples: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most about ``rows`` rows of ``text`` and ``label`` (0 or 1); see ``training_sample``.

    The same rows give the same weights, however they are partitioned.  Rows without
    a label are left out; without any labelled row, every weight is 0.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [*parts]
        if not held:
            return
        sample = pd.concat(held).sort_values(["draw", "text", "label"])
        weights, bias = train([x.encode() for x in sample["text"]], sample["label"].to_numpy())
        yield pd.DataFrame({"weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    found = training_sample(examples, rows).repartition(1).mapInPandas(run, "weights binary, bias double").first()
    return (np.frombuffer(found.weights, "<f4").astype(float), found.bias) if found else (np.zeros(BUCKETS), 0.0)


def with_scores(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``quality_ok`` (1 from ``THRESHOLD`` up).

    NULL and empty texts get the score of the bias alone.  Every row and other column
    stays; columns already so named are replaced.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model[0].astype(np.float32))
    bias = model[1]
    docs = docs.drop("quality_score", "quality_ok")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = 1 / (1 + np.exp(-np.clip(mean_weights(utf8(batch, "text"), weights.value) + bias, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                [*batch.schema.names, "quality_score", "quality_ok"],
            )

    return docs.mapInArrow(run, docs.selectExpr("*", "0D AS quality_score", "0 AS quality_ok").schema)
