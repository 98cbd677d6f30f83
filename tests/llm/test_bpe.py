import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripmart.llm import bpe, pieces, tokenizer


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def odd_texts() -> list[str]:
    """Made-up texts of mixed scripts, white space and special strings."""
    rng = random.Random(7)
    parts = ["the", "Word", "élan", "ß", "漢字", "🙂", "12", "٣", "'s", "'ll", "...", "\n", "\t", "  ", "   ", " ", " ", " ", "\r\n", "_", "<|endoftext|>", "\x00", "a" * 300, "é"]
    return ["", " ", "\n\n ", "a" * 5000, "x\u0085 y", *["".join(rng.choice(parts + [" "] * 12) for _ in range(rng.randrange(1, 60))) for _ in range(1500)]]


def test_matches_the_library(path, library):
    texts = odd_texts()
    expected = library.encode_batch(texts, add_special_tokens=False)
    model = bpe.BytePairs(path)
    for text, ids, known in zip(texts, model.encode(texts), expected, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == known.ids, repr(text)
        assert model.decode(ids) == library.decode(known.ids, skip_special_tokens=False)


def test_word_store_matches_the_library(library):
    store = tokenizer.word_store(library, np.dtype("<u2"))
    texts = odd_texts()
    for at in range(0, len(texts), 100):
        part = texts[at : at + 100]
        expected = [x.ids for x in library.encode_batch(part, add_special_tokens=False)]
        assert [np.frombuffer(x, "<u2").tolist() for x in store(part)] == expected


def test_store_starts_anew_when_full(path, library, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_WORDS", 3)
    model = bpe.BytePairs(path)
    for text in odd_texts()[:50]:
        assert np.frombuffer(model.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_odd_rows(spark, path):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (None, ""), (3, None)], "doc_id bigint, text string")
    got = bpe.with_token_ids(docs, path).collect()
    assert [(r.doc_id, r.n_tokens) for r in got] == [(1, 2), (1, 2), (None, 0), (3, 0)]
    assert got[0].decoded_sha256 == hashlib.sha256(b"some text").hexdigest()
    assert bpe.with_token_ids(docs.limit(0), path).count() == 0
