"""Removal of long word sequences that stand anywhere else in the corpus.

A window is ``WINDOW`` consecutive words of one document.  Words covered by a
window whose words also start at another place, in the same or another document,
are removed.

Windows can only be equal if their least word-gram hash (their anchor) is equal.
So anchors are counted first, only passages around repeated anchors travel, and
passages with equal anchors meet in one shard.  Each shard is indexed in slabs (a
compressed full-text index, see ``wordindex``) and its passages are streamed
backwards through that index, which yields how often every window occurs.

An anchor with more than ``MAX_ANCHOR`` occurrences would fill a shard alone.  Its
windows are counted as 128-bit digests instead, by an ordinary aggregate that
combines repeats before it shuffles.  What repeats around such anchors is mostly the same
few passages, so the anchors and then the repeated digests are sent to the texts; only if
they are too many do texts and windows travel to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import slices, utf8
from tripmart.llm.wordindex import WordIndex, window_counts
from tripmart.llm.words import HASH_BASE, gram_hashes, hashed_words, mix64, slabs, sliding_min, word_spans
from tripmart.session import materialize

WINDOW = 35
#: Words of the grams whose least hash anchors a window.
ANCHOR_WORDS = 8
MAX_ANCHOR = 20_000
#: Very common anchors, and digests of windows that repeat around them, are sent to every
#: task only up to this many.
MAX_BROADCAST = 2_000_000
#: An index holds about this many words, or one anchor's passages if they are more.
SLAB_WORDS = 400_000
#: Longer passages are cut (with the overlap that keeps every window whole).
PASSAGE_WINDOWS = 256

#: Texts are read in blocks of about this many bytes.
BLOCK_BYTES = 1 << 18

KEY = ["text_key", "text_check"]


def text_keys(text: Column) -> list[Column]:
    """96 bits that stand for a text in joins; equal texts are handled as one."""
    return [F.xxhash64(text).alias(KEY[0]), F.hash(text).alias(KEY[1])]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end places of the longest runs of equal values."""
    heads = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return heads, np.append(heads[1:], len(values))


class Texts:
    """The words of several texts in one row, since numpy is slow on many short ones."""

    def __init__(self, held: list[bytes], window: int) -> None:
        self.joined = b"\n".join(held)
        self.starts, self.ends, self.words = hashed_words(self.joined)
        begins = np.cumsum([0, *[len(x) + 1 for x in held[:-1]]])
        #: The text of each word, and each text's first word.
        self.owner = np.searchsorted(begins, self.starts, "right") - 1
        self.first = np.searchsorted(self.starts, begins)
        self.window, self.gram = window, min(ANCHOR_WORDS, window)
        self.grams = gram_hashes(self.words, self.gram)
        #: The least gram hash of every window, and whether the window lies in one text.
        self.least = sliding_min(self.grams, window - self.gram + 1)
        self.whole = self.owner[: len(self.least)] == self.owner[window - 1 :]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The text and the hash of every place that anchors some window."""
        if not self.whole.any():
            return self.owner[:0], self.grams[:0]
        span = self.window - self.gram + 1
        pad = np.full(span - 1, ~np.uint64(0))
        highest = ~sliding_min(np.concatenate((pad, np.where(self.whole, ~self.least, ~np.uint64(0)), pad)), span)
        at = np.flatnonzero(highest == self.grams)
        return self.owner[at], self.grams[at]

    def anchored(self, wanted: np.ndarray) -> np.ndarray:
        """Which windows have one of the anchors ``wanted``, which rise."""
        least = self.least.view(np.int64)
        return self.whole & (wanted[np.minimum(np.searchsorted(wanted, least), len(wanted) - 1)] == least)


def _anchor_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for first, held in slabs(utf8(batch, "text"), BLOCK_BYTES):
                rows, found = Texts(held, window).anchors()
                if len(rows):
                    keys = [batch.column(k).take(pa.array(rows + first)) for k in KEY]
                    yield pa.RecordBatch.from_arrays([*keys, pa.array(found.view(np.int64))], [*KEY, "anchor"])

    return run


def _near_rows(
    names: list[str], found_in: Callable[[Texts, np.ndarray], tuple], window: int, shared: Broadcast | None = None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows that ``found_in`` finds around wanted anchors, with the keys of their text.

    Anchors are wanted everywhere (``shared``), or those in the column ``anchors``; an anchor
    that one text lists is wanted in all that have it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for first, held in slabs(utf8(batch, "text"), BLOCK_BYTES):
                if shared is None:
                    wanted = np.unique(batch.column("anchors").slice(first, len(held)).flatten().to_numpy())
                else:
                    wanted = shared.value[0]
                rows, *found = found_in(Texts(held, window), wanted)
                if len(rows):
                    keys = [batch.column(k).take(pa.array(np.asarray(rows) + first)) for k in KEY]
                    yield pa.RecordBatch.from_arrays([*keys, *[x if isinstance(x, pa.Array) else pa.array(x) for x in found]], [*KEY, *names])

    return run


def _passages(texts: Texts, wanted: np.ndarray) -> tuple:
    """Passages around wanted anchors: text, anchor, first word and words."""
    hits = texts.anchored(wanted)
    least, owner = texts.least.view(np.int64), texts.owner[: len(hits)]
    new = np.ones(len(hits), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (hits[1:] != hits[:-1])
    heads = np.flatnonzero(new)
    stops = np.append(heads[1:], len(hits))
    places, words = [], []
    for head, stop in zip(heads[hits[heads]].tolist(), stops[hits[heads]].tolist(), strict=True):
        for at in range(head, stop, PASSAGE_WINDOWS):
            last = min(at + PASSAGE_WINDOWS, stop) + texts.window - 2
            places.append(at)
            words.append(texts.joined[texts.starts[at] : texts.ends[last]])
    at = np.array(places, np.int64)
    return owner[at], least[at], at - texts.first[owner[at]], pa.array(words, pa.binary()).cast(pa.string())


def _window_digests(texts: Texts, wanted: np.ndarray) -> tuple:
    """Windows with a wanted anchor: text, both halves of a digest, and first word."""
    at = np.flatnonzero(texts.anchored(wanted))
    one, two = np.zeros((2, len(at)), np.uint64)
    for i in range(texts.window if len(at) else 0):
        one = one * HASH_BASE + texts.words[at + i]
        two = two * HASH_BASE + mix64(texts.words[at + i] ^ np.uint64(WINDOW))
    owner = texts.owner[at]
    return owner, mix64(one).view(np.int64), mix64(two).view(np.int64), at - texts.first[owner]


def _digest_counts(texts: Texts, wanted: np.ndarray) -> tuple:
    """Distinct windows with a wanted anchor: a text that has one, both halves of its digest, and how often it occurs."""
    owner, one, two, _ = _window_digests(texts, wanted)
    order = np.lexsort((two, one))
    one, two = one[order], two[order]
    new = np.ones(len(order), bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    heads = np.flatnonzero(new)
    return owner[order[heads]], one[heads], two[heads], np.diff(np.append(heads, len(order)))


def _listed(one: np.ndarray, two: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which digests are among ``known``, two rising rows of halves."""
    low, high = np.searchsorted(known[0], one), np.searchsorted(known[0], one, "right")
    found = np.zeros(len(one), bool)
    for step in range(int((high - low).max(initial=0))):
        at = np.minimum(low + step, len(known[0]) - 1)
        found |= (low + step < high) & (known[1][at] == two)
    return found


def _repeated_spans(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges covered by windows that begin at the given rising places."""
    new = np.flatnonzero(np.concatenate(([True], np.diff(starts) > 1)))
    return starts[new], np.concatenate((starts[new[1:] - 1], starts[-1:])) + window


def _search(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Index the passages slab by slab and report the word ranges of repeated windows."""

    def spans(held: list[tuple]) -> pa.RecordBatch | None:
        # Equal passages are indexed once, with the number of their copies as weight.
        kinds: dict[bytes, int] = {}
        kind = np.array([kinds.setdefault(b" ".join(x[3].split()), len(kinds)) for x in held])
        joined = b" \x00 ".join(kinds) + b" \x00"
        words = hashed_words(joined)[2]
        lengths = np.array([x.count(b" ") + 1 for x in kinds])
        begins = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
        symbols = np.unique(words, return_inverse=True)[1] + 1
        symbols[begins + lengths] = 0
        copies = np.bincount(kind)
        index = WordIndex(symbols, window, np.repeat(copies, lengths + 1))
        counts = window_counts(index, symbols, begins, lengths)
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for i in np.unique(np.searchsorted(begins, np.flatnonzero(counts > 1), "right") - 1).tolist():
            found[i] = _repeated_spans(np.flatnonzero(counts[begins[i] : begins[i] + lengths[i]] > 1), window)
        rows = [(x[0], x[1], x[2] + a, x[2] + b) for x, k in zip(held, kind.tolist(), strict=True) if k in found for a, b in zip(*found[k], strict=True)]
        if rows:
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], [*KEY, "start", "stop"])
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in (*KEY, "start")]
            for *place, anchor, text in zip(*columns, batch.column("a").to_pylist(), utf8(batch, "passage"), strict=True):
                if size > SLAB_WORDS and anchor != last:
                    if (out := spans(held)) is not None:
                        yield out
                    held, size = [], 0
                held.append((*place, text))
                size += window + 16
                last = anchor
        if held and (out := spans(held)) is not None:
            yield out

    return run


def _sent(table: DataFrame) -> Broadcast | None:
    """The columns of a table of whole numbers, its rows in order, for use in all tasks; None if there are too many."""
    if table.limit(MAX_BROADCAST + 1).count() > MAX_BROADCAST:
        return None
    rows = table.toPandas().sort_values(table.columns).to_numpy(np.int64)
    return table.sparkSession.sparkContext.broadcast(np.ascontiguousarray(rows.T))


def repeated_ranges(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges ``[start, stop)`` covered by repeated windows, with the keys of their text.

    ``texts`` has the columns of ``text_keys`` and ``text``.
    """
    key_types = f"{KEY[0]} bigint, {KEY[1]} int"
    places = texts.mapInArrow(_anchor_rows(window), f"{key_types}, anchor bigint")
    repeated = materialize(places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    crowded = repeated.where(F.col("n") > MAX_ANCHOR)

    def near(wanted: DataFrame, found_in: Callable[[Texts, np.ndarray], tuple], schema: str, shared: Broadcast | None = None) -> DataFrame:
        run = _near_rows([x.split()[0] for x in schema.split(", ")], found_in, window, shared)
        if shared is not None:
            return texts.select(*KEY, "text").mapInArrow(run, f"{key_types}, {schema}")
        hits = places.select(*KEY, "anchor").join(wanted.select("anchor"), "anchor").groupBy(*KEY).agg(F.collect_set("anchor").alias("anchors"))
        return texts.join(hits, KEY).select(*KEY, "text", "anchors").mapInArrow(run, f"{key_types}, {schema}")

    found = (
        near(repeated.where(F.col("n") <= MAX_ANCHOR), _passages, "a bigint, start bigint, passage string")
        .repartition("a")
        .sortWithinPartitions("a")
        .mapInArrow(_search(window), f"{key_types}, start bigint, stop bigint")
    )
    if crowded.isEmpty():
        return found
    common = _sent(crowded.select("anchor"))
    # Repeats within a block of texts are added up before they leave it.
    counts = near(crowded, _digest_counts, "a bigint, b bigint, n bigint", common)
    again = materialize(counts.groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 1").select("a", "b"))
    known = _sent(again)
    if known is None:
        windows = near(crowded, _window_digests, "a bigint, b bigint, start bigint", common)
        return found.union(windows.join(again, ["a", "b"]).select(*KEY, "start", (F.col("start") + window).alias("stop")))

    def repeats(texts: Texts, wanted: np.ndarray) -> tuple:
        owner, one, two, start = _window_digests(texts, wanted)
        again = _listed(one, two, known.value)
        owner, start = owner[again], start[again]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
        last = np.append(np.flatnonzero(new)[1:], len(owner)) - 1
        return owner[new], start[new], start[last if len(owner) else []] + window

    return found.union(near(crowded, repeats, "start bigint, stop bigint", common))


def cut(text: bytes, ranges: list[dict] | None) -> tuple[int, int, bytes, str]:
    """Words in all and removed, the text without them, and the digest of the words left.

    What stays of a text keeps its white space; parts that come together get one space.
    """
    starts, ends = word_spans(np.frombuffer(text, np.uint8))
    gone = np.zeros(len(starts), bool)
    for x in ranges or ():
        gone[x["start"] : x["stop"]] = True
    removed = int(gone.sum())
    if removed:
        heads, stops = _runs(gone)
        kept = ~gone[heads]
        text = b" ".join(text[a:b] for a, b in zip(starts[heads[kept]].tolist(), ends[stops[kept] - 1].tolist(), strict=True))
    return len(starts), removed, text, sha256(b" ".join(text.split())).hexdigest()


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [cut(*x) for x in zip(utf8(batch, "text"), batch.column("ranges").to_pylist(), strict=True)]
        totals, removed, texts, digests = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts).cast(pa.string()), pa.array(digests)],
            ["row", *_FOUND],
        )


_FOUND = {"n_words": "bigint", "n_removed": "bigint", "kept_text": "string", "kept_sha256": "string"}


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document with ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256``.

    The digest is that of the kept words joined by one space.  A NULL text has no words.
    Repeated rows repeat each other's words, so their windows are removed from all of
    them.  The other columns of ``docs`` stay, except ``text`` and those named like a
    result; an empty table gives an empty result.
    """
    others = [F.col(f"`{x}`") for x in docs.columns if x != "text" and x not in _FOUND]
    texts = docs.select(F.struct(*others).alias("row"), F.col("text"), *text_keys(F.col("text")))
    ranges = repeated_ranges(texts.select(*KEY, "text"), window).groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    joined = texts.join(ranges, KEY, "left").select("row", "text", "ranges")
    schema = joined.select("row", *[F.lit(None).cast(kind).alias(name) for name, kind in _FOUND.items()]).schema
    return joined.mapInArrow(_cuts, schema).select("row.*", *_FOUND)
