"""Benchmark passages in documents, found by greedy string tiling.

Words are compared without case and ASCII punctuation.  A document is tiled
against a test item if they share ``SEED_WORDS`` consecutive words.  Tiling marks the
longest common run of unmarked words again and again, until none of at least
``SEED_WORDS`` is left; running Karp-Rabin hashes find the runs.  The share of the
item's words under tiles tells whether the document contains it, also when its
parts stand in another order or apart from each other.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import slices, utf8
from tripmart.llm.words import gram_hashes, hashed_words

SEED_WORDS = 5
#: A document contains an item if tiles cover at least this share of its words.
COVERAGE = 0.8
#: Benchmark texts are sent to the tasks in blocks of at most about this many bytes.
BLOCK_BYTES = 16 << 20

_PUNCTUATION = string.punctuation.encode()
_FILTER_BITS = 20


def plain_words(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, without case and ASCII punctuation."""
    return hashed_words(text.lower().translate(None, _PUNCTUATION))[2]


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(item place, text place, length)``: longest first, none overlapping.

    Of equally long runs the one that starts first in the text, then in the item, wins.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    found: list[tuple[int, int, int]] = []

    def common(length: int) -> list[tuple[int, int]]:
        """Unmarked runs of this length that both have, by equal running hashes."""
        whole = lambda free: np.flatnonzero(np.convolve(free, np.ones(length, int), "valid") == length)
        if length > min(len(item), len(text)):
            return []
        a, b = whole(free_item), whole(free_text)
        by_hash = defaultdict(list)
        for at, h in zip(a.tolist(), gram_hashes(item, length)[a].tolist(), strict=True):
            by_hash[h].append(at)
        hashes = gram_hashes(text, length)[b]
        near = np.isin(hashes, np.fromiter(by_hash, np.uint64, len(by_hash)))
        return [(x, at) for at, h in zip(b[near].tolist(), hashes[near].tolist(), strict=True) for x in by_hash[h]]

    high = min(len(item), len(text))
    while high >= least:
        low, best = least, common(least)
        if not best:
            break
        while low < high:  # the longest length that still has a common run
            middle = (low + high + 1) // 2
            if runs := common(middle):
                low, best = middle, runs
            else:
                high = middle - 1
        for a, b in sorted(best, key=lambda x: (x[1], x[0])):
            if free_item[a : a + low].all() and free_text[b : b + low].all():
                free_item[a : a + low] = free_text[b : b + low] = False
                found.append((a, b, low))
    return found


class Benchmark:
    """Test items by word hashes, with their seeds in one sorted table."""

    def __init__(self, rows: list[tuple[int, str]]) -> None:
        self.ids = [x for x, _ in rows]
        self.words = [plain_words(x.encode()) for _, x in rows]
        seeds = [gram_hashes(x, min(SEED_WORDS, max(1, len(x)))) for x in self.words]
        self.short = sorted({len(x) for x in self.words if 0 < len(x) < SEED_WORDS})
        owner = np.repeat(np.arange(len(rows)), [len(x) for x in seeds])
        seeds_all = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(seeds_all, kind="stable")
        self.seeds, self.owner = seeds_all[order], owner[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def _hits(self, words: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        """Places of the words where a run of ``length`` equals a seed, with the seed's item."""
        hashes = gram_hashes(words, length)
        likely = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.seeds, hashes[likely], "left")
        high = np.searchsorted(self.seeds, hashes[likely], "right")
        for at, a, b in zip(likely[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(), strict=True):
            for owner in self.owner[a:b].tolist():
                yield at, owner

    def leaks(self, words: np.ndarray) -> list[tuple[int, float]]:
        """Items that the words contain, with the covered share of each item."""
        places: dict[int, set[int]] = defaultdict(set)
        for length in (*self.short, SEED_WORDS):
            for at, owner in self._hits(words, length):
                if min(SEED_WORDS, len(self.words[owner])) == length:
                    places[owner].update(range(at, at + length))
        out = []
        for owner, at in places.items():
            item = self.words[owner]
            if len(at) < min(COVERAGE * len(item), SEED_WORDS):
                continue
            # Tiles lie within shared seeds; a gap in the places must stay a gap for them.
            kept = np.array(sorted(at))
            gaps = np.flatnonzero(np.diff(kept) > 1) + 1
            text = np.insert(words[kept], gaps, np.uint64(0))
            share = sum(x[2] for x in tiles(item, text, min(SEED_WORDS, len(item)))) / len(item)
            if share >= COVERAGE:
                out.append((self.ids[owner], share))
        return sorted(out, key=lambda x: (x[0] is None, x[0]))


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the ``item_id`` and ``coverage`` of every test item a text contains.

    ``benchmark`` has ``item_id`` and ``text``; items without words match nothing.  A
    NULL or empty text contains nothing.  Rows and other columns stay as they are; a
    column already named ``leaks`` is replaced.  The benchmark is sent to the tasks in
    blocks, so its size is bounded by nothing but time.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).where("text rlike '[^ \\t\\n\\r\\f]'").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    leak = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))
    docs = docs.drop("leaks").withColumn("leaks", F.expr("cast(array() as array<struct<item_id:bigint,coverage:double>>)"))
    schema = docs.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known = Benchmark(sent.value)
            for batch in slices(batches):
                found = []
                for before, text in zip(batch.column("leaks").to_pylist(), utf8(batch, "text"), strict=True):
                    found.append(before + [{"item_id": a, "coverage": b} for a, b in known.leaks(plain_words(text))])
                own = [i for i, x in enumerate(batch.schema.names) if x != "leaks"]
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in own), pa.array(found, leak)], [*(batch.schema.names[i] for i in own), "leaks"])

        docs = docs.mapInArrow(run, schema)
    return docs
