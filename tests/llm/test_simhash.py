import random

import xxhash
from pyspark.sql import functions as F

from tripmart.llm import simhash


def plain_fingerprint(text: str, n: int = 3) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words, word = [], ""
    for c in lowered + " ":
        if c in " \t\n\r\x0b\x0c":
            words, word = words + [word] * bool(word), ""
        else:
            word += c
    if not words:
        return 0
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_matches_plain_counting():
    for text in ("", " \n", "One", "one TWO", "a b c", "É a b c\x0bd e f é", "x y z " * 50, "Ab cd EF gh ij kl mn"):
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_groups_match_brute_force(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(300)]
    base = [[random.choice(words) for _ in range(200)] for _ in range(8)]
    texts = [None, "", "  ", "one", "one"]
    for i in range(70):
        text = list(base[i % 8])
        for _ in range(i % 4):
            text[random.randrange(200)] = random.choice(words)
        texts.append(" ".join(text))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7], (None, "one", "y")], "doc_id bigint, text string, simhash string")
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows) + 2
    expected = brute_groups({d: plain_fingerprint(t or "") for d, t, _ in rows}, 2)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected
    assert [r.component_id for r in got if r.doc_id is None] == [9]


def test_crowded_variants_lose_no_group(spark):
    """Fingerprints that share a whole half: more than one bucket may hold."""
    random.seed(5)
    lows = {0}
    while len(lows) < 400:
        lows.add(random.choice(sorted(lows)[:50]) ^ (1 << random.randrange(32)) ^ (random.random() < 0.4) * (1 << random.randrange(32)) ^ (random.random() < 0.3) * random.getrandbits(32))
    prints = {i: (7 << 40) | low for i, low in enumerate(sorted(lows))}
    frame = spark.createDataFrame([(p,) for p in prints.values()], "simhash bigint")
    labels = {r.id: r.label for r in simhash.component_labels(simhash.links(frame, 2)).collect()}
    least = brute_groups(prints, 2)
    assert {p: labels.get(p, p) for p in prints.values()} == {prints[i]: prints[least[i]] for i in prints}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0


def test_first_of_group_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d", 1), (2, "a b c d", 2), (3, "x y z", 3), (None, "x y z", 4)], "doc_id bigint, text string, component_id int")
    assert {r.component_id for r in simhash.keep_first_of_group(docs).collect()} == {1, 3, 4}
