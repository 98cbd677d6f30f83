import collections
import hashlib
import random

import numpy as np
import pytest

from tripmart.llm import substrings


def brute(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [(t or "").encode().split() for t in texts]
    seen = collections.Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def corpus() -> list[str | None]:
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghij") + rng.choice(["", "é", "x", "yz"])
    shared = [[word() for _ in range(rng.randrange(20, 160))] for _ in range(6)]
    texts: list[str | None] = [None, "", " ", "a " * 34, "b " * 35, "c " * 36, "d " * 900, "one two three"]
    for i in range(60):
        parts = [[word() for _ in range(rng.randrange(60))]]
        for _ in range(i % 3):
            parts += [shared[rng.randrange(6)][rng.randrange(9) :], [word() for _ in range(rng.randrange(50))]]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    return [*texts, texts[-1], texts[-4], "z y " * 40]


@pytest.mark.parametrize(("window", "most", "sent"), [(35, 20_000, 0), (35, 3, 9_999), (35, 3, 0), (12, 20_000, 0), (5, 4, 9_999)])
def test_matches_brute_force(spark, monkeypatch, window, most, sent):
    monkeypatch.setattr(substrings, "MAX_ANCHOR", most)
    monkeypatch.setattr(substrings, "MAX_BROADCAST", sent)
    monkeypatch.setattr(substrings, "SLAB_WORDS", 900)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, ranges int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.without_repeats(docs, window).collect()}
    assert got == dict(enumerate(brute(texts, window)))


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " end")], "doc_id bigint, text string")
    assert sorted((r.n_words, r.n_removed) for r in substrings.without_repeats(docs).collect()) == [(40, 40), (40, 40), (41, 40)]
    assert substrings.without_repeats(docs.limit(0)).count() == 0


def test_white_space_around_a_cut_stays():
    ranges = [{"start": 1, "stop": 3}, {"start": 2, "stop": 4}]
    assert substrings.cut(b" a\tb c d\n e  f ", ranges)[:3] == (6, 3, b"a e  f")
    assert substrings.cut(b" a  b ", None)[:3] == (2, 0, b" a  b ")


def test_digests_are_listed_by_both_halves():
    known = np.array([[1, 1, 1, 5], [2, 4, 9, 0]])
    one, two = np.array([1, 1, 1, 5, 5, 6, 0]), np.array([9, 2, 3, 0, 1, 0, 2])
    assert substrings._listed(one, two, known).tolist() == [True, True, False, True, False, False, False]


def test_common_windows_are_added_up_within_a_block():
    texts = substrings.Texts([b"a b c d e"] * 50 + [b"x"], 4)
    wanted = np.unique(texts.least[texts.whole].view(np.int64))
    rows, one, two, n = substrings._digest_counts(texts, wanted)
    assert len(rows) == len(set(zip(one.tolist(), two.tolist(), strict=True))) == 2
    assert n.tolist() == [50, 50]
