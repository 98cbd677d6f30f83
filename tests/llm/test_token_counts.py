import os
import random

import pytest

from tripmart.llm import token_counts


def long_texts() -> list[str]:
    """Made-up texts with runs of spaces, long words and special strings."""
    rng = random.Random(3)
    parts = ["the", "wordy", "élan", "漢字漢字", "🙂", "12345", "...", "\n", "  ", "    ", "<|endoftext|>", "a" * 40, "don't"]
    mixed = ["".join(rng.choice([" ", " ", " ", ""]) + rng.choice(parts) for _ in range(900)) for _ in range(25)]
    return [*mixed, "x" * 3000, " " * 3000, "ab " * 1000, "x" * 2000 + " word here and there" * 50, "a  b  " * 400]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"])
def test_spliced_counts_equal_whole_encodings(tokenizer_dir, name, monkeypatch):
    texts = long_texts()
    path = os.path.join(tokenizer_dir, name)
    whole = token_counts.counter(path)(texts)
    monkeypatch.setattr(token_counts, "CHUNK", 100)
    monkeypatch.setattr(token_counts.count_long, "__defaults__", (100, 12))
    assert token_counts.counter(path)(texts) == whole


def test_odd_rows(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, "é b"), (1, "é b"), (None, ""), (3, None), (4, "a b " * 200_000)], "doc_id bigint, text string")
    got = token_counts.with_token_counts(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), 300).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in got] == [
        (1, 4, 2, False), (1, 4, 2, False), (None, 0, 0, False), (3, 0, 0, False), (4, 800_000, 400_001, True),
    ]
    assert token_counts.with_token_counts(docs.limit(0), os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0
