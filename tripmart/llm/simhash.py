"""Near-duplicate groups by SimHash fingerprints, linked through deletion variants.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
text's shingle hashes.  Two fingerprints link if at most ``max_bits`` bits differ.
Fingerprints are cut into ``max_bits // 2 + 1`` segments, so that one segment of any
linked pair differs in at most one bit.  Each segment is indexed once for each
of its bits with that bit cleared; linked pairs then agree in such a variant, and
an equality join finds them and counts the differing bits.

Texts with equal fingerprints are one node throughout.  A variant that more than
``MAX_BUCKET`` fingerprints share is not joined with itself: its fingerprints are
filed under every value within one bit of them.  Two of them differ in at most
two bits exactly if they meet under such a value, and no value can hold more than 65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmart.llm.batches import slices, utf8
from tripmart.operators.graph import component_labels
from tripmart.session import materialize

SEED = 42
#: Variants shared by more fingerprints than this are resolved without pairing them.
MAX_BUCKET = 64
#: Shingle hashes are counted in blocks of this many.
_BLOCK = 1 << 17
#: Variants shared by more than two fingerprints are sent to every task only up to this many.
MAX_BROADCAST_VARIANTS = 1_000_000

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text (0 if it has no words)."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - span], ends[span:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        cuts = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], "<u8")
        lanes = hashes.view(np.uint8).reshape(-1, 8) + _LANES
        counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256)
        ones += (counts @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``doc_id`` and the signed 64-bit ``simhash`` of every row (a NULL text is empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(x, shingle_words) for x in utf8(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "simhash"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(run, "doc_id bigint, simhash bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _variant_masks(max_bits: int) -> list[int]:
    """For each bit, the mask that keeps the rest of that bit's segment."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    masks = []
    for low, high in zip(edges, edges[1:], strict=False):
        segment = (1 << high) - (1 << low)
        masks += [_signed(segment ^ (1 << bit)) for bit in range(low, high)]
    return masks


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that join all those within ``max_bits``.

    ``prints`` has one column ``simhash`` without repeats.  Ordinary variants give
    every linked pair; crowded ones give a tree over the fingerprints that meet, which
    leaves the groups the same.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).limit(0)
    masks = F.array(*[F.lit(m) for m in _variant_masks(max_bits)])
    variants = prints.select("simhash", F.posexplode(masks).alias("slot", "mask")).select(
        "slot", F.col("simhash").bitwiseAND(F.col("mask")).alias("kept"), "simhash"
    )
    shared = materialize(
        variants.groupBy("slot", "kept")
        .agg(F.count(F.lit(1)).alias("n"), F.min("simhash").alias("a"), F.max("simhash").alias("b"))
        .where("n > 1")
    )
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    twos = shared.where("n = 2").where(close).select("a", "b")
    more = shared.where("n > 2").select("slot", "kept", "n")
    if more.limit(MAX_BROADCAST_VARIANTS + 1).count() <= MAX_BROADCAST_VARIANTS:
        more = F.broadcast(more)  # spares the variants a second shuffle
    held = materialize(variants.join(more, ["slot", "kept"]))
    few = held.where(F.col("n") <= MAX_BUCKET)
    some = (
        few.select("slot", "kept", F.col("simhash").alias("a"))
        .join(few.select("slot", "kept", F.col("simhash").alias("b")), ["slot", "kept"])
        .where(F.col("a") < F.col("b"))
        .where(close)
        .select("a", "b")
    )
    near = F.array(F.lit(0), *[F.lit(_signed(1 << bit)) for bit in range(64)])
    crowded = (
        held.where(F.col("n") > MAX_BUCKET)
        .select("simhash")
        .distinct()
        .select("simhash", F.explode(near).alias("flip"))
        .groupBy(F.col("simhash").bitwiseXOR(F.col("flip")).alias("meeting"))
        .agg(F.collect_set("simhash").alias("met"))
        .where(F.size("met") > 1)
        .select(F.array_min("met").alias("a"), F.explode("met").alias("b"))
        .where(F.col("a") != F.col("b"))
    )
    return twos.union(some).union(crowded).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` and the smallest ``doc_id`` of its group.

    ``component_id`` is that of the documents reachable over links, the document itself
    included.  NULL and blank texts have fingerprint 0 and link like any other.
    A NULL ``doc_id`` keeps its row and never names a group that has another id.
    Repeated rows stay repeated; an empty table gives an empty result.
    """
    found = materialize(with_fingerprints(docs, shingle_words, text))
    classes = materialize(found.groupBy("simhash").agg(F.min("doc_id").alias("least")))
    labels = component_labels(links(classes.select("simhash"), max_bits))
    named = (
        classes.join(labels.select(F.col("id").alias("simhash"), "label"), "simhash", "left")
        .select("simhash", F.coalesce("label", "simhash").alias("label"), "least")
    )
    least = named.groupBy("label").agg(F.min("least").alias("component_id"))
    return found.join(named.join(least, "label").select("simhash", "component_id"), "simhash", "left").select(
        "doc_id", "simhash", "component_id"
    )


def keep_first_of_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Only the document with the smallest ``doc_id`` of each near-duplicate group.

    Rows without a ``doc_id`` can't be told apart by it and all stay.  Of several
    rows with the same kept ``doc_id``, all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
