import hashlib
import random

from pyspark.sql import functions as F

from tripmart.llm import merkle


def test_edit_report_against_plain_python(spark, monkeypatch):
    monkeypatch.setattr(merkle, "SLICE_ROWS", 7)
    rng = random.Random(1)
    sentence = lambda: " ".join("".join(rng.choice("abcdeé🙂") for _ in range(5)) for _ in range(9)) + "."
    texts = {i * i * 3 - 50: "\n".join(sentence() for _ in range(rng.randrange(1, 40))) for i in range(60)}
    texts |= {5: None, 6: "", 7: "x", 8: "xy", 9: texts[-50], 10_000_000: "one line", -(2**62): texts[-47]}
    docs = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id bigint, text string, slice int")
    got = {r.doc_id: r for r in merkle.edit_report(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    for doc, following in zip(order, order[1:] + order[:1]):
        text, after = texts[doc] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = got[doc]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        changed = [i for i, (a, b) in enumerate(zip(text.split("\n") + [None] * 99, edited.split("\n") + [None] * 99)) if a != b]
        assert row.first_edited_paragraph == (changed[0] if changed else None)
        if text.count("\n") > 8 and text != after:
            assert row.near_next < 0.1 < 0.25 < row.near_edited < 0.75
    assert got[9].fingerprint == got[-50].fingerprint
    assert len({r.fingerprint for r in got.values()}) == len({t or "" for t in texts.values()})


def test_edits_are_located(spark):
    lines = [f"line {i}" for i in range(40)]
    other = [*lines[:17], "changed", *lines[18:], "added"]
    row = spark.createDataFrame([("\n".join(lines), "\n".join(other))], "a string, b string")
    found = row.select(merkle.edited_paragraphs(merkle.paragraphs(F.col("a")), merkle.paragraphs(F.col("b")))).first()[0]
    assert found == [17, 40]


def test_likeness_counts_equal_leaves(spark):
    pairs = [("A.\nA.", "A."), ("A. B. A.", "B. A. A."), ("A. A. A. B.", "A. A. C."), ("", ""), ("A.", "")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    found = rows.select(merkle.likeness(merkle.counted_leaves(F.col("a")), merkle.counted_leaves(F.col("b")))).collect()
    assert [round(r[0], 6) for r in found] == [round(x, 6) for x in (2 / 3, 1, 4 / 7, 1, 0)]


def test_texts_without_spaces_have_many_leaves(spark):
    rng = random.Random(5)
    for letters in ([chr(0x4E00 + i) for i in range(400)] + list("的是了。，") * 9, list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/")):
        kept, new, old = ("".join(rng.choice(letters) for _ in range(250_000)) for _ in range(3))
        rows = spark.createDataFrame([(kept + old, kept + new), (kept + old, "xyz" + kept), (old, new)], "a string, b string")
        found = [r[0] for r in rows.select(merkle.likeness(merkle.counted_leaves(F.col("a")), merkle.counted_leaves(F.col("b")))).collect()]
        assert 0.4 < found[0] < 0.6 and 0.6 < found[1] < 0.7 and found[2] < 0.2


def test_hashes_have_128_bits(spark):
    row = spark.createDataFrame([("a b. c\n" * 20,)], "text string").select(merkle.paragraphs(F.col("text")).alias("p")).select("p", merkle.sections(F.col("p")).alias("s")).first()
    assert {len(x) for x in [*row.p, *row.s]} == {32} and len(row.s) == 3


def test_white_space_changes_the_fingerprint(spark):
    texts = ["a. b", "a.  b", "a.\tb", " a. b", "a. b ", "a.\nb", "a.\n\nb", "a. b\n", "a.b", "", " ", "  ", "\n", "\t", "a. b\r"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert rows.select(merkle.root(merkle.paragraphs(F.col("text")))).distinct().count() == len(texts)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id bigint, text string")
    assert merkle.edit_report(docs).count() == 4
    assert merkle.edit_report(docs.limit(0)).count() == 0
    assert merkle.edit_report(docs.where("doc_id is null")).count() == 2
    assert merkle.edit_report(docs.limit(1)).first().near_next == 1.0
