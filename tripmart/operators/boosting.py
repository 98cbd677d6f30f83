"""Gradient-boosted regression trees over any number of rows.

Rows are kept as compact blocks: for each feature the bin of its value, and the gap between
the label and the prediction so far.  One pass over the blocks adds up gaps by node, feature
and bin, which settles every split of one level of a tree.  Only those sums, whose size does
not depend on the number of rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each tree after the first corrects this share of the gaps it finds.
STEP = 0.2

BLOCK_ROWS = 100_000
ROWS_PER_TASK = 4_000_000

#: The driver adds up the sums of so many partitions itself; those of more are first added by tasks.
ADDED_AT_ONCE = 64

Block = tuple[np.ndarray, np.ndarray]


class Tree(NamedTuple):
    """Per level, each node's feature and the last bin that goes left; then the value of each leaf."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray


class Model(NamedTuple):
    features: list[str]
    edges: list[np.ndarray]
    trees: list[Tree]

    def squared_error(self, rows: DataFrame, label: str) -> float:
        """The sum of squared prediction errors over ``rows``."""
        return float(_blocks(rows, self.features, label, self.edges).map(partial(_error, self.trees)).sum())


def fit(train: DataFrame, features: list[str], label: str, max_iter: int, max_depth: int, max_bins: int) -> Model:
    """Fit ``max_iter`` trees of ``max_depth`` levels to numeric ``features`` by least squares."""
    edges = bin_edges(train, features, max_bins)
    rest, before, trees = _blocks(train, features, label, edges).persist(StorageLevel.MEMORY_AND_DISK), None, []
    depth = 1 if rest.getNumPartitions() <= ADDED_AT_ONCE else 2
    while len(trees) < max_iter:
        levels = []
        for _ in range(max_depth):
            sums = rest.mapPartitions(partial(_sums, list(levels), len(features), max_bins)).treeReduce(np.add, depth)
            feature, last, means = best_splits(sums)
            levels.append((feature, last))
            if before is not None:  # the first pass has stored the new gaps
                before.unpersist()
                before = None
        trees.append(Tree(levels, means * (STEP if trees else 1.0)))
        before, rest = rest, rest.map(partial(_corrected, trees[-1])).persist(StorageLevel.MEMORY_AND_DISK)
    for blocks in (before, rest):
        blocks.unpersist()
    return Model(features, edges, trees)


def gathered(rows: DataFrame) -> DataFrame:
    """The rows in few partitions: training visits each some hundred times."""
    tasks = max(2 * rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK)
    return rows.coalesce(tasks)


def _numbers(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c).cast("double").alias(c) for c in columns])


def bin_edges(rows: DataFrame, features: list[str], max_bins: int) -> list[np.ndarray]:
    """Where each feature's bins end: between all its values if they are few, else at quantiles.

    Missing values have the last bin to themselves.
    """
    numbers = _numbers(rows, features)
    values = [[] for _ in features]
    for r in numbers.mapInArrow(partial(_few_values, max_bins), "feature int, value double").distinct().collect():
        values[r.feature].append(r.value)
    many = [i for i, v in enumerate(values) if None in v or len(v) > max_bins]
    shares = [i / (max_bins - 1) for i in range(1, max_bins)]
    quantiles = numbers.agg(*[F.percentile_approx(features[i], shares, 10_000) for i in many]).first() if many else []
    edges = [None if i in many else _between(np.sort(v)) for i, v in enumerate(values)]
    for i, q in zip(many, quantiles):
        edges[i] = np.unique(np.array(q, float))
    return edges


def _between(values: np.ndarray) -> np.ndarray:
    return np.nan_to_num((values[1:] + values[:-1]) / 2, nan=np.inf)


def _few_values(max_bins: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct values of each feature, or just a null if there are more than ``max_bins``."""
    found = {}
    for table in _joined(batches):
        for i, column in enumerate(table.columns):
            if len(found.setdefault(i, np.array([]))) <= max_bins:
                found[i] = np.union1d(found[i], column.to_numpy())
    for i, values in found.items():
        kept = values if len(values) <= max_bins else [None]
        yield pa.RecordBatch.from_arrays([pa.array([i] * len(kept), pa.int32()), pa.array(kept, pa.float64())], ["feature", "value"])


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's best feature and last bin to the left, and the mean gaps of all children in order.

    ``sums`` holds row counts and gaps by feature, node and bin.  A node that no split improves
    sends all its rows left.
    """
    _, _, nodes, bins = sums.shape
    left = sums.cumsum(axis=-1)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((left[0] > 0) & (right[0] > 0), left[1] ** 2 / left[0] + right[1] ** 2 / right[0], -np.inf)
        n, total = left[:, 0, :, -1]
        unsplit = np.where(n > 0, total**2 / n, 0.0)
        best = gain.transpose(1, 0, 2).reshape(nodes, -1).argmax(axis=1)
        feature, last = best // bins, best % bins
        node = np.arange(nodes)
        whole = gain[feature, node, last] <= unsplit
        feature, last = np.where(whole, 0, feature), np.where(whole, bins - 1, last)
        children = np.stack([left[:, feature, node, last], right[:, feature, node, last]], axis=-1)
        means = np.where(children[0] > 0, children[1] / children[0], 0.0)
    return feature, last, means.ravel()


def _blocks(rows: DataFrame, features: list[str], label: str, edges: list[np.ndarray]) -> RDD:
    """The rows as blocks of binned features and labels."""
    binned = _numbers(rows, [*features, label]).mapInArrow(partial(_binned, edges), "bins binary, labels binary")
    return binned.rdd.map(partial(_unpacked, len(features)))


def _binned(edges: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _joined(batches):
        *values, labels = [c.to_numpy() for c in table.columns]
        bins = np.stack([np.searchsorted(e, v).astype(np.uint16) for e, v in zip(edges, values)])
        yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join small batches until they hold ``BLOCK_ROWS`` rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _unpacked(n_features: int, row) -> Block:
    return np.frombuffer(row.bins, np.uint16).reshape(n_features, -1), np.frombuffer(row.labels)


def _nodes(levels: list[tuple[np.ndarray, np.ndarray]], bins: np.ndarray) -> np.ndarray:
    """The node that each row reaches below ``levels``."""
    rows = np.arange(bins.shape[1])
    node, flat = np.zeros(len(rows), np.int64), bins.ravel()
    for feature, last in levels:
        node = 2 * node + (flat[(feature * len(rows))[node] + rows] > last[node])
    return node


def _sums(levels: list, n_features: int, max_bins: int, blocks: Iterable[Block]) -> Iterator[np.ndarray]:
    """Row counts and gaps by feature, node and bin."""
    nodes = 2 ** len(levels)
    sums = np.zeros((2, n_features, nodes * max_bins))
    for bins, gaps in blocks:
        start = _nodes(levels, bins) * max_bins
        for f in range(n_features):
            place = start + bins[f]
            sums[0, f] += np.bincount(place, minlength=nodes * max_bins)
            sums[1, f] += np.bincount(place, gaps, minlength=nodes * max_bins)
    yield sums.reshape(2, n_features, nodes, max_bins)


def _corrected(tree: Tree, block: Block) -> Block:
    bins, gaps = block
    return bins, gaps - tree.values[_nodes(tree.levels, bins)]


def _error(trees: list[Tree], block: Block) -> float:
    for tree in trees:
        block = _corrected(tree, block)
    return float(np.square(block[1]).sum())
