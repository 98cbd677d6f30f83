"""License mentions against a plain search (texts made up for the tests)."""

import random
import re

from tripmart.llm import jobs, licenses


def plain_mentions(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def _row(r):
    return r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels


def test_places_match_a_plain_search(spark):
    random.seed(9)
    parts = ["under", "the", "MIT", "License", "apache", "license", "version", "2", "CC", "BY-NC", "cc by nc", "Under the\nMIT license!", "Ärger", "İ", "x_y", "Apache License, Version 2.0", "中文"]
    texts = [" ".join(random.choice(parts) for _ in range(random.randrange(60))) for _ in range(150)]
    texts += [None, "", " ..", "cc by", "cc by nc" * 3, "cc by nc " * 40_000, "w " * 200_000 + "under the mit license", *texts[:9]]
    rows = [(i if i % 11 else None, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label string, score int").repartition(6)
    got = licenses.license_mentions(docs).collect()
    assert sorted(map(str, map(_row, got))) == sorted(str(plain_mentions(t)) for t in texts)
    assert {r.doc_id: _row(r) for r in got if r.doc_id is not None} == {i: plain_mentions(t) for i, t, *_ in rows if i is not None}
    assert all(0 <= r.score <= 1 and (r.n_base == 0 or r.score == 1) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in got)


def test_changed_notices_are_found_by_neighbouring_diagonals(spark):
    words = dict(licenses.NOTICES)["bsd"].split()
    changed = " ".join([*words[:7], "object", *words[7:]])  # one word more
    shorter = " ".join([*words[:9], *words[10:]])  # one word less
    pieces = " ".join([*words[:4], *["filler"] * 30, *words[12:17]])
    docs = spark.createDataFrame(enumerate([f"a {changed} b", shorter, pieces, "GNU General Public License, version 3"]), "doc_id bigint, text string")
    got = {r.doc_id: (r.base_labels, r.labels) for r in licenses.license_mentions(docs).collect()}
    assert got == {0: ("", "bsd"), 1: ("", "bsd"), 2: ("", ""), 3: ("", "gpl")}


def test_shared_documents_and_an_empty_table(spark, sf001):
    docs = jobs.read(spark, sf001, "documents")
    expected = {r.doc_id: plain_mentions(r.text) for r in docs.collect()}
    assert {r.doc_id: _row(r) for r in jobs.license_scan(spark, sf001).collect()} == expected
    assert licenses.license_mentions(docs.limit(0)).count() == 0


def test_no_python_runs_in_the_scan(spark, sf001):
    plan = jobs.license_scan(spark, sf001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "MapInArrow" not in plan and "ExistingRDD" not in plan
