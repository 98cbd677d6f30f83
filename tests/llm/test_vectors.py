"""Whitening and product codes against plain computations (vectors made up for the tests)."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import jobs, vector_codes, vectors, whitening

NOTHING = [None, [], [1.0, None, 2.0, 3.0], [float("nan")] * 4, [1.0, float("-inf"), 0.0, 0.0]]


def _table(spark, rows, kind="float"):
    return spark.createDataFrame(rows, f"vec_id bigint, embedding array<{kind}>, label int")


def test_rows_without_a_usable_vector_are_left_out(spark):
    table = _table(spark, [*[(i, v, 1) for i, v in enumerate(NOTHING)], (9, [0.5, -0.5004883, 0.0, 1.0], 2), (9, [0.5, -0.5004883, 0.0, 1.0], 2)])
    assert [r.embedding for r in vectors.whole_numbers(table, "embedding", 1024, 7).collect()] == [[519, -506, 7, 1031]] * 2


def _plain_whitening(x):
    values, axes = np.linalg.eigh(np.cov(np.asarray(x, np.longdouble).T.astype(float), bias=True))
    return values[::-1], axes.T[::-1]


def test_whitening_matches_the_covariance(spark):
    random.seed(2)
    mixed = np.random.default_rng(2).normal(size=(6, 6)) * [300, 100, 40, 9, 3, 1]
    x = np.floor(np.random.default_rng(3).normal(size=(900, 6)) @ mixed.T) + 100_000
    table = spark.createDataFrame([(i, v.tolist(), "old") for i, v in enumerate(x)], "vec_id int, embedding array<double>, whitened string").repartition(7)
    model = whitening.fit(table)
    values, axes = _plain_whitening(x)
    assert model.rows == 900 and np.array_equal(model.sums, x.sum(axis=0))
    np.testing.assert_allclose(model.variances, values, rtol=1e-10)
    np.testing.assert_allclose(np.abs((model.components * axes).sum(axis=1)), 1, rtol=1e-10)
    assert model.total_variance == pytest.approx(values.sum())
    got = whitening.with_whitened(table, model)
    assert got.columns == ["vec_id", "whitened"]
    found = np.array([r.whitened for r in got.orderBy("vec_id").collect()])
    np.testing.assert_allclose(np.cov(found.T, bias=True), np.eye(6), atol=1e-9)
    assert whitening.identity_error(table, model) < 1e-9


def test_flat_directions_and_equal_vectors_have_no_component(spark):
    rows = [(i, [float(i % 7), 5.0, 2.0 * (i % 7), float(i % 3)], 0) for i in range(50)]
    model = whitening.fit(_table(spark, rows, "double"))
    values, _ = _plain_whitening([r[1] for r in rows])
    np.testing.assert_allclose(model.variances, values[:2], rtol=1e-9)
    same = _table(spark, [(i, [1.0, 2.0], 0) for i in range(3)], "double")
    model = whitening.fit(same)
    assert not len(model.components) and whitening.identity_error(same, model) == 0
    assert [r.whitened for r in whitening.with_whitened(same, model).collect()] == [[]] * 3
    assert whitening.fit(same.limit(0)) is None


def _plain_codes(x, parts, entries, rounds):
    """K-means by comparing every part with every entry in whole numbers."""
    width = len(x[0]) // parts
    books = [[v[p * width : (p + 1) * width] for v in x[:entries]] for p in range(parts)]

    def nearest(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(v[p * width : (p + 1) * width], e, strict=True)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in x:
                members.setdefault(nearest(v, p)[1], []).append(v[p * width : (p + 1) * width])
            for i, vs in members.items():
                books[p][i] = [sum(c) // len(vs) for c in zip(*vs, strict=True)]
    found = [[nearest(v, p) for p in range(parts)] for v in x]
    return [([i for _, i in f], sum(d for d, _ in f)) for f in found], books


def test_codes_match_plain_search(spark):
    random.seed(6)
    # Few values, so that ties and equal vectors are common.
    x = [[random.randrange(-9, 9) for _ in range(8)] for _ in range(600)] + [[0] * 8] * 5
    rows = [(i, v, i % 3 or None) for i, v in enumerate(x)]
    random.shuffle(rows)
    table = _table(spark, rows, "bigint").repartition(5)
    for entries in (1, 16, 40):
        got, books = vector_codes.fit_codes(table, "vec_id", "embedding", 4, entries, 4)
        expected, plain = _plain_codes(x, 4, entries, 4)
        assert books.tolist() == plain
        assert [(r.codes, r.error) for r in got.orderBy("vec_id").collect()] == expected


def test_bounds_skip_searches_and_change_no_code():
    rng = np.random.default_rng(1)
    x = rng.integers(-200, 200, (500, 3)).astype(float)
    history = [x[:20]]
    state = None, None, None
    searched = []
    for _ in range(12):
        *state, error = vector_codes.assign(x, np.array(history), *state)
        squares = ((x[:, None] - history[-1]) ** 2).sum(axis=2)
        assert np.array_equal(state[0], squares.argmin(axis=1)) and np.array_equal(error, squares.min(axis=1))
        searched.append(int((state[2] == len(history) - 1).sum()))
        history.append(np.array([x[state[0] == i].mean(axis=0) // 1 if (state[0] == i).any() else history[-1][i] for i in range(20)]))
    assert searched[0] == 500 and min(searched) < 100


def test_queries_over_odd_and_empty_tables(spark, scratch):
    rows = [(i, v, None) for i, v in enumerate(NOTHING)] + [(10 + i, [i / 7, 0.1, -i / 3, 1.0], i % 2 or None) for i in range(9)]
    for name, table in (("some", _table(spark, rows)), ("none", _table(spark, rows[:5]))):
        table.write.parquet(f"{scratch}/vectors-{name}/embeddings.parquet")
    coded = {r.vec_id: r for r in jobs.coded_embeddings(spark, f"{scratch}/vectors-some").collect()}
    assert {k: (r.code, r.error, r.label_error) for k, r in coded.items()} == {10 + i: (f"{i:02x}00{i:02x}00", 0, 0) for i in range(9)}
    x = [[i * 1024 // 7, 102, -i * 1024 // 3, 1024] for i in range(9)]
    digest = sha256(",".join(str(v[p]) for p in range(4) for v in x).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in coded.values()} == {digest}
    white = jobs.whitened_embeddings(spark, f"{scratch}/vectors-some").collect()
    assert {(r.vec_id, r.component) for r in white} == {(10 + i, c) for i in range(9) for c in (1, 2)}
    sums = [sum(v[p] for v in x) for p in range(4)]
    assert {r.vec_id: r.deviation for r in white} == {10 + i: sum((9 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}
    for query in (jobs.coded_embeddings, jobs.whitened_embeddings):
        assert query(spark, f"{scratch}/vectors-none").count() == 0


def test_shared_tables(spark, sf001):
    white = jobs.whitened_embeddings(spark, sf001)
    x = np.array([r.embedding for r in vectors.whole_numbers(jobs.read(spark, sf001, "embeddings"), "embedding", 1024, 100_000).orderBy("vec_id").collect()], float)
    values, axes = _plain_whitening(x)
    found = np.array([r.all for r in white.groupBy("vec_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("component", "whitened"))), lambda s: s.whitened).alias("all")).orderBy("vec_id").collect()])
    expected = (x - x.mean(axis=0)) @ (axes[:8] / np.sqrt(values[:8])[:, None]).T
    np.testing.assert_allclose(found * np.sign(found[0] * expected[0]), expected, atol=1e-7)
    assert {r.identity_error < 1e-9 for r in white.collect()} == {True}
