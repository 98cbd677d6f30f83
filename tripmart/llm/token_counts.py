"""Token counts of texts of any length, exactly as one encoding of the whole text gives.

Huge texts are encoded in chunks that overlap.  Two neighbouring chunks are spliced at
a place inside the overlap that no token of either spans, where a single space stands
between two other characters (tokenizers split there whatever surrounds it), and
after which both give the same tokens.  If an overlap has no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import slices, utf8
from tripmart.llm.tokenizer import load_json, load_pieces

#: Characters in a chunk; texts of up to twice as many are encoded at once.
CHUNK = 1 << 16
OVERLAP = 256
#: Tokens after a splice that both chunks must agree on.
AGREE = 4

#: Token id, first and end character of every token.
Tokens = list[tuple[int, int, int]]


def _spans(text: str, at: int, encode: Callable[[str], Tokens], size: int) -> Tokens:
    return [(i, at + a, at + b) for i, a, b in encode(text[at : at + size])]


def _splice(text: str, left: Tokens, right: Tokens, low: int, high: int) -> tuple[int, int] | None:
    """Tokens of ``left`` to count and of ``right`` to skip, at a common stable boundary."""
    a, b = len(left), 0
    while a and left[a - 1][2] > low:
        a -= 1
    for i in range(a, len(left)):
        place = left[i][1] if text[left[i][1]] == " " else left[i][1] - 1
        if not low < place < high - 1 or text[place] != " " or text[place - 1].isspace() or text[place + 1].isspace():
            continue
        if i and left[i - 1][2] > place:
            continue
        while b < len(right) and right[b][1] < left[i][1]:
            b += 1
        if (not b or right[b - 1][2] <= place) and len(same := left[i : i + AGREE]) == AGREE and same == right[b : b + AGREE]:
            return i, b
    return None


def count_long(text: str, encode: Callable[[str], Tokens], chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of a text, encoding about ``chunk`` characters at a time."""
    total, at, size = 0, 0, chunk
    left, skipped = _spans(text, 0, encode, size), 0
    while at + size < len(text):
        width = overlap
        while True:
            start = max(at + 1, at + size - width)
            right = _spans(text, start, encode, chunk + width)
            if found := _splice(text, left, right, start, at + size):
                break
            if start == at + 1:  # no boundary in the whole chunk: make it longer
                size *= 2
                left = _spans(text, at, encode, size)
                if at + size >= len(text):
                    return total + len(left) - skipped
                width = overlap
            else:
                width *= 4
        total += found[0] - skipped
        left, skipped, at, size = right, found[1], start, chunk + width
    return total + len(left) - skipped


def counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts for lists of texts by a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    No begin, end or other special tokens are added.
    """
    if path.endswith(".model"):
        model = load_pieces(path)

        def many(texts: list[str]) -> list[int]:
            return [len(x) for x in model.encode(texts, num_threads=1)]

        def spans(text: str) -> Tokens:
            found = model.encode(text, return_type="offset_mapping")
            return [(i, a, b) for i, (a, b) in zip(found["ids"], found["offsets"], strict=True)]

    else:
        tokenizer = load_json(path)

        def many(texts: list[str]) -> list[int]:
            return [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        def spans(text: str) -> Tokens:
            found = tokenizer.encode(text, add_special_tokens=False)
            return [(i, a, b) for i, (a, b) in zip(found.ids, found.offsets, strict=True)]

    def count(texts: list[str]) -> list[int]:
        short = iter(many([x for x in texts if len(x) <= 2 * CHUNK]))
        return [next(short) if len(x) <= 2 * CHUNK else count_long(x, spans) for x in texts]

    return count


def with_token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every text.

    A NULL text counts as the empty one.  Rows stay as they are, repeated ones and ones
    without a ``doc_id`` included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_path)
        for batch in slices(batches):
            texts = utf8(batch, "text")
            counts = count([x.decode("utf-8", "replace") for x in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in texts], pa.int64()), pa.array(counts, pa.int64()), pa.array([x > limit for x in counts])],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text")).mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
