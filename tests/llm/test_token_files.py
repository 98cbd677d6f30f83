import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripmart.llm import shared_files, token_files
from tripmart.session import new_workspace


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_files_hold_every_document_in_order(spark, path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_ROWS", 40)
    texts = {i * 7 - 100: f"Text number {i}, " * (i % 9 * 60) for i in range(150)} | {-7: None, -6: "", 5000: "long " * 400_000}
    rows = [*texts.items(), (-7, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, slice int").repartition(5)
    files = token_files.write_tokens(docs, path, 2, new_workspace(spark, "tokens"))
    got = token_files.read_documents(files).collect()
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in got) == sorted(expected)

    first = files.orderBy("file", "part").first()
    with shared_files.open_file(first.ids_path) as source:
        held = token_files.SequenceFile(source)
        ids, mask = held.sequence(0)
        assert len(ids) == len(mask) == token_files.SEQUENCE and mask.any()


def test_sequences_are_read_by_number(tmp_path):
    writer = token_files.SequenceWriter(str(tmp_path), "x", np.dtype("<u2"), 2)
    ids = np.arange(700_001) % 50_000
    for part in np.array_split(ids, 9):
        writer.add(1, part.astype("<u2"))
    path = writer.close(str(tmp_path), "x")[0]
    stream = np.concatenate([np.append(part, 2) for part in np.array_split(ids, 9)])
    with shared_files.open_file(path) as source:
        held = token_files.SequenceFile(source)
        for number in (0, 127, 128, 200, len(stream) // 2048):
            found, mask = held.sequence(number)
            assert found[mask].tolist() == stream[number * 2048 : (number + 1) * 2048].tolist()


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_files.read_documents(token_files.write_tokens(docs, path, 2, new_workspace(spark, "tokens"))).count() == 0
