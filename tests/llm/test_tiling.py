import random

import numpy as np

from tripmart.llm import tiling


def plain_tiles(item: str, text: str, least: int) -> int:
    """Words under tiles, by trying every pair of places (characters stand for words)."""
    a, b, covered = list(item), list(text), 0
    while True:
        best = (0, 0, 0)
        for j in range(len(b)):
            for i in range(len(a)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] is not None:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return covered
        a[i : i + n] = [None] * n
        b[j : j + n] = [0] * n
        covered += n


def test_tiles_match_exhaustive_search():
    rng = random.Random(1)
    for _ in range(150):
        item = "".join(rng.choice("abcd") for _ in range(rng.randrange(1, 25)))
        text = "".join(rng.choice("abcd") for _ in range(rng.randrange(1, 25))) + item[rng.randrange(len(item)) :] + item[:9]
        code = lambda s: np.array([ord(c) for c in s], np.uint64)
        assert sum(t[2] for t in tiling.tiles(code(item), code(text), 3)) == plain_tiles(item, text, 3)


def test_leaks(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [" ".join(word() for _ in range(n)) for n in (30, 40, 20, 3)]
    part = items[1].split()
    filler = lambda: " ".join(word() for _ in range(60))
    texts = {
        1: f"{filler()} {items[0]} {filler()}",
        2: f"{filler()} {' '.join(part[20:])}. {filler()} {' '.join(part[:20]).upper()}!",
        3: f"{filler()} {' '.join(part[:20])} {filler()}",
        4: None,
        5: "",
        6: items[3] + " " + items[2],
        7: filler(),
    }
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id bigint, text string, leaks string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, " "), (0, items[0])], "item_id bigint, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in tiling.with_leaks(docs, benchmark).collect()}
    assert got == {1: [0], 2: [1], 3: [], 4: [], 5: [], 6: [2, 3], 7: []}
    assert tiling.with_leaks(docs.limit(0), benchmark).count() == 0
    assert {len(r.leaks) for r in tiling.with_leaks(docs, benchmark.limit(0)).collect()} == {0}


def test_benchmark_in_blocks(spark, monkeypatch):
    items = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(12)]
    docs = spark.createDataFrame([(i, "start " + t) for i, t in enumerate(items)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    monkeypatch.setattr(tiling, "BLOCK_BYTES", 500)
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in tiling.with_leaks(docs, benchmark).collect()}
    assert got == {i: [i] for i in range(12)}
