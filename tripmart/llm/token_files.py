"""Token ids in Arrow files of fixed-size lists, in document order.

The ids of all documents, each closed by an end id, follow each other and are cut into
sequences of ``SEQUENCE`` ids.  A file holds record batches of two fixed-size-list
columns, ``ids`` and ``mask``; since all sequences have one length, any of them can be
read at a known place without copying.  The last sequence of a file is filled up,
with the mask off.  A second file beside it lists the documents and their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm import shared_files
from tripmart.llm.batches import slices, utf8
from tripmart.llm.ordering import slice_edges, slice_number
from tripmart.llm.tokenizer import load_json, word_store
from tripmart.session import materialize

SEQUENCE = 2048
#: Sequences in a record batch.
BATCH = 128
#: Documents in a file, about, and the most ids after which a new file begins.
FILE_ROWS = 4000
FILE_IDS = 1 << 24


class SequenceWriter:
    """Packs ids into the sequences of one Arrow file."""

    def __init__(self, folder: str, label: str, width: np.dtype, end_id: int) -> None:
        self.width, self.end_id = width, end_id
        self.path, self.stream = shared_files.create(folder, label, "arrow")
        kinds = [pa.list_(pa.from_numpy_dtype(width), SEQUENCE), pa.list_(pa.bool_(), SEQUENCE)]
        self.schema = pa.schema(zip(("ids", "mask"), kinds, strict=True))
        self.file = pa.ipc.new_file(self.stream, self.schema)
        self.held: list[np.ndarray] = []
        self.size = self.total = 0
        self.docs: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids) + 1))
        self.held += [ids, np.array([self.end_id], self.width)]
        self.size += len(ids) + 1
        self.total += len(ids) + 1
        if self.size >= SEQUENCE * BATCH:
            self._write(self.size - self.size % (SEQUENCE * BATCH))

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.held)
        rest, ids = ids[count:], ids[:count]
        used = len(ids)
        ids = np.concatenate((ids, np.full(-used % SEQUENCE, self.end_id, self.width)))
        mask = np.arange(len(ids)) < used
        for at in range(0, len(ids), SEQUENCE * BATCH):
            part = slice(at, at + SEQUENCE * BATCH)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[part]), SEQUENCE) for x in (ids, mask)]
            self.file.write_batch(pa.record_batch([c.cast(f.type) for c, f in zip(columns, self.schema, strict=True)], schema=self.schema))
        self.held, self.size = [rest], len(rest)

    def close(self, folder: str, label: str) -> tuple[str, str, int]:
        """Finish both files; their paths and the number of ids."""
        if self.size:
            self._write(self.size)
        self.file.close()
        self.stream.close()
        docs_path, stream = shared_files.create(folder, f"{label}-docs", "arrow")
        docs = pa.table({"doc_id": pa.array([x for x, _ in self.docs], pa.int64()), "n_tokens": pa.array([x for _, x in self.docs], pa.int64())})
        with stream, pa.ipc.new_file(stream, docs.schema) as file:
            file.write_table(docs)
        return self.path, docs_path, self.total


class SequenceFile:
    """Random access to the sequences and to runs of ids of one written file."""

    def __init__(self, source: pa.NativeFile | pa.Buffer) -> None:
        self.file = pa.ipc.open_file(source)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file's buffer."""
        batch = self.file.get_batch(number // BATCH)
        # Only the last batch written at once can be short, so batches before it are full.
        at = slice(number % BATCH * SEQUENCE, (number % BATCH + 1) * SEQUENCE)
        return batch.column(0).values.to_numpy()[at], batch.column(1).values[at].to_numpy(zero_copy_only=False)

    def documents(self, lengths: list[int]) -> Iterator[np.ndarray]:
        """The ids of documents of these lengths, in file order."""
        held, number = np.zeros(0, np.uint32), 0
        for length in lengths:
            parts = [held]
            have = len(held)
            while have < length:
                parts.append(self.file.get_batch(number).column(0).values.to_numpy())
                have += len(parts[-1])
                number += 1
            ids = np.concatenate(parts) if len(parts) > 1 else held
            yield ids[:length]
            held = ids[length:]


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Encode every text and write the files to ``folder``, in ascending ``doc_id`` order.

    Returns a row per file: its place in the order, ``ids_path``, ``docs_path``, ``n_tokens``.
    A NULL text has only the end id.  Rows without a ``doc_id`` come first, repeated ones
    follow each other.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    number = slice_number(F.col("doc_id"), slice_edges(docs, "doc_id", FILE_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_json(tokenizer_path)
        width = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        store = word_store(tokenizer, width)
        writer, at = None, (-1, 0)

        def closed() -> pa.RecordBatch:
            found = [at, *writer.close(folder, f"{at[0]:06d}-{at[1]:04d}")]
            return pa.RecordBatch.from_pydict({"file": [found[0][0]], "part": [found[0][1]], "ids_path": [found[1]], "docs_path": [found[2]], "n_tokens": [found[3]]}, _FILES)

        for batch in slices(batches):
            texts = store([x.decode("utf-8", "replace") for x in utf8(batch, "text")])
            for file, doc_id, ids in zip(batch.column("slice").to_pylist(), batch.column("doc_id").to_pylist(), texts, strict=True):
                if writer and (file != at[0] or writer.total > FILE_IDS):
                    yield closed()
                    writer = None
                if not writer:
                    at = (file, at[1] + 1 if file == at[0] else 0)
                    writer = SequenceWriter(folder, f"{at[0]:06d}-{at[1]:04d}", width, end_id)
                writer.add(doc_id, np.frombuffer(ids, width))
        if writer:
            yield closed()

    return materialize(
        docs.withColumn("slice", number)
        .repartition("slice")
        .sortWithinPartitions("slice", F.asc_nulls_first("doc_id"), F.xxhash64("text"))
        .mapInArrow(run, "file int, part int, ids_path string, docs_path string, n_tokens bigint")
    )


_FILES = pa.schema([("file", pa.int32()), ("part", pa.int32()), ("ids_path", pa.string()), ("docs_path", pa.string()), ("n_tokens", pa.int64())])


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the written files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it.  The checksum is over the ids as
    unsigned 32-bit little-endian integers.
    """
    before = F.sum("n_tokens").over(Window.orderBy("file", "part")) - F.col("n_tokens")  # one row per file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with shared_files.open_file(row["docs_path"]) as source:
                    docs = pa.ipc.open_file(source).read_all()
                lengths = docs.column("n_tokens").to_pylist()
                with shared_files.open_file(row["ids_path"]) as source:
                    sums = [crc32(x.astype("<u4").tobytes()) for x in SequenceFile(source).documents(lengths)]
                starts = row["start"] + np.cumsum([0, *lengths[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [docs.column("doc_id").combine_chunks(), pa.array(starts), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.withColumn("start", before).repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "ids_path")
    return spread.select("ids_path", "docs_path", "start").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
