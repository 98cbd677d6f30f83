"""Byte-level BPE: encoding by a segment tree over adjacent pair ranks, and decoding.

Every place of a word holds the merge rank of the pair that begins there.  A
segment tree keeps the least rank of each stretch, so its root names the leftmost
lowest-ranked pair.  A merge changes three places, each in logarithmic time, until no
pair can be merged.  The words of a batch are merged side by side in numpy, one
tree per row; very long words have a tree of their own.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import slices, utf8
from tripmart.llm.pieces import WordStore

#: How the vocabulary's texts are split before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words of more bytes than this are merged one at a time.
LONG_WORD = 128
_NONE = np.int64(1 << 62)
_CELLS = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes follow in
    order from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A byte-level BPE vocabulary, read from a tokenizers JSON file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters, vocab = byte_letters(), stored["model"]["vocab"]
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in stored["model"]["merges"]]
        self.special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.pairs = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in reversed([*enumerate(merges)])}
        self.base = max(self.tokens) + 1
        keys = np.array([a * self.base + b for a, b in self.pairs], np.int64)
        values = np.array([*self.pairs.values()], np.int64).reshape(-1, 2)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks, self.merged = np.append(values[order, 0], _NONE), np.append(values[order, 1], 0)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.store = WordStore(self._encode_texts, lambda words: self._encode_texts([" " + x for x in words]), tuple(self.special))

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; no rank where either is missing (-1)."""
        key = left * self.base + right
        at = np.searchsorted(self.keys, key)
        known = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], _NONE), self.merged[at]

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of symbol ids; rows are filled up with -1, also in the result.

        The width must be a power of two.
        """
        rows, width = ids.shape
        ids = ids.copy()
        place = np.arange(width)
        following = np.tile(place + 1, (rows, 1))
        before = np.tile(place - 1, (rows, 1))

        def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
            rank = self._look_up(left, right)[0]
            return np.where(rank < _NONE, rank * width + at, _NONE)

        ahead = np.concatenate((ids[:, 1:], np.full((rows, 1), -1)), axis=1)
        levels = [leaf(ids, ahead, place)]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))

        def update(row: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
            levels[0][row, at] = value
            for below, level in zip(levels, levels[1:], strict=False):
                at = at >> 1
                level[row, at] = np.minimum(below[row, 2 * at], below[row, 2 * at + 1])

        row = np.arange(rows)
        while len(row := row[levels[-1][row, 0] < _NONE]):
            at = levels[-1][row, 0] % width
            gone = following[row, at]
            ids[row, at] = self._look_up(ids[row, at], ids[row, gone])[1]
            ids[row, gone] = -1
            after = following[row, gone]
            following[row, at] = after
            inner = after < width
            before[row[inner], after[inner]] = at[inner]
            update(row, gone, _NONE)
            right = np.where(inner, ids[row, np.minimum(after, width - 1)], -1)
            update(row, at, leaf(ids[row, at], right, at))
            prior = before[row, at]
            some = prior >= 0
            update(row[some], prior[some], leaf(ids[row[some], prior[some]], ids[row[some], at[some]], prior[some]))
        return ids

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one word of any length, with a tree in one list."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n = len(ids)
        size = 1 << (n - 1).bit_length()
        none = (1 << 62, 0)
        following, before = [*range(1, n + 1)], [*range(-1, n - 1)]

        def leaf(at: int) -> tuple[int, int]:
            after = following[at]
            found = self.pairs.get((ids[at], ids[after])) if after < n else None
            return (found[0], at) if found else none

        tree = [none] * size + [leaf(i) for i in range(n)] + [none] * (size - n)
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])

        def update(at: int, value: tuple[int, int]) -> None:
            at += size
            tree[at] = value
            while at > 1:
                at >>= 1
                least = min(tree[2 * at], tree[2 * at + 1])
                if tree[at] == least:
                    break
                tree[at] = least

        while tree[1] != none:
            at = tree[1][1]
            gone = following[at]
            ids[at], ids[gone] = self.pairs[ids[at], ids[gone]][1], -1
            following[at] = following[gone]
            if following[at] < n:
                before[following[at]] = at
            update(gone, none)
            update(at, leaf(at))
            if before[at] >= 0:
                update(before[at], leaf(before[at]))
        return [x for x in ids if x >= 0]

    def _merge_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encoded ids (unsigned 32-bit, little endian) of distinct words."""
        out, by_width = {}, defaultdict(list)
        for word in words:
            if len(word) > LONG_WORD:
                out[word] = np.array(self.merge_long(word), "<u4").tobytes()
            else:
                by_width[1 << max(0, len(word) - 1).bit_length()].append(word)
        for width, same in by_width.items():
            step = _CELLS // width
            for at in range(0, len(same), step):
                part = same[at : at + step]
                raw = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in part), np.uint8).reshape(-1, width)
                lengths = np.fromiter(map(len, part), np.int64, len(part))
                ids = self.merge_rows(np.where(np.arange(width) < lengths[:, None], self.byte_ids[raw], -1))
                kept = ids >= 0
                flat = ids[kept].astype("<u4").tobytes()
                ends = np.cumsum(kept.sum(axis=1)) * 4
                for word, a, b in zip(part, [0, *ends.tolist()], ends.tolist(), strict=False):
                    out[word] = flat[a:b]
        return out

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        cut = []
        for text in texts:
            parts: list[bytes | int] = []
            if any(x in text for x in self.special):
                for part in self._cut.split(text):
                    parts += [self.special[part]] if part in self.special else [x.encode() for x in SPLIT.findall(part)]
            else:
                parts = [x.encode() for x in SPLIT.findall(text)]
            cut.append(parts)
        known = self._merge_words(list({x for parts in cut for x in parts if isinstance(x, bytes)}))
        return [b"".join(known[x] if isinstance(x, bytes) else x.to_bytes(4, "little") for x in parts) for parts in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as unsigned 32-bit little-endian integers."""
        return self.store(texts)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> BytePairs:
    return BytePairs(path)


def with_token_ids(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, the ``token_ids`` of every text, their digest, and that of the decoded text.

    A NULL text is encoded as the empty one, which has no tokens.  Rows stay as they are,
    repeated ones and ones without a ``doc_id`` included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary(vocabulary_path)
        for batch in slices(batches):
            ids = model.encode([x.decode("utf-8", "replace") for x in utf8(batch, "text")])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *[len(x) // 4 for x in ids]]), pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))
                    ),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([sha256(x).hexdigest() for x in ids]),
                    pa.array([sha256(model.decode(x).encode()).hexdigest() for x in ids]),
                ],
                ["doc_id", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text")).mapInArrow(
        run, f"doc_id {kind}, token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
