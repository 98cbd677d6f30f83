import random

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm import quality


def texts(n: int, seed: int) -> tuple[list[str], list[int]]:
    """Made-up prose, and made-up junk: words with symbols, shouting, or one word repeated."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9)))
    out, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(5, 120))]
        if i % 3 == 0:
            words = [[w + "###" for w in words], [w.upper() + "!!" for w in words], words[:1] * len(words)][i % 9 // 3]
        out.append(" ".join(words).capitalize() if i % 3 else " ".join(words))
        labels.append(int(i % 3 > 0))
    return out, labels


def test_held_out_accuracy(spark):
    known, labels = texts(900, 1)
    examples = spark.createDataFrame([*zip(known, labels), (None, None), ("x", None)], "text string, label int")
    model = quality.fit(examples)
    again = quality.fit(examples.repartition(7))
    assert np.array_equal(model[0], again[0])
    fresh, truth = texts(300, 2)
    docs = spark.createDataFrame([(i, t, 5.0) for i, t in enumerate(fresh)], "doc_id bigint, text string, quality_score double")
    found = {r.doc_id: r for r in quality.with_scores(docs, model).collect()}
    assert np.mean([found[i].quality_ok == t for i, t in enumerate(truth)]) > 0.97
    assert all(0 <= r.quality_score <= 1 for r in found.values())


def test_copies_do_not_fill_the_training_sample(spark):
    rows = [(i, "same" if i % 3 == 0 else f"text {i}", 1) for i in range(6000)]
    examples = spark.createDataFrame(rows, "source bigint, text string, label int")
    sample = [r.text for r in quality.training_sample(examples, 600).collect()]
    assert 500 < len(sample) < 700
    assert 0.25 < sample.count("same") / len(sample) < 0.42
    repeated = examples.withColumn("source", F.when(F.col("text") == "same", 0).otherwise(F.col("source")))
    assert 500 < quality.training_sample(repeated, 600).count() < 700
    few = examples.select(F.concat(F.lit("text "), F.col("source") % 3).alias("text"), "label")
    assert quality.training_sample(few, 600).count() == 3
    assert quality.training_sample(examples, 6000).count() == 6000


def test_empty_cases(spark):
    model = quality.fit(spark.createDataFrame([], "text string, label int"))
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "!")], "doc_id bigint, text string")
    assert [r.quality_score for r in quality.with_scores(docs, model).collect()] == [0.5] * 3
    assert quality.with_scores(docs.limit(0), model).count() == 0


def test_long_text_scores_like_its_parts():
    weights = np.random.default_rng(1).normal(size=quality.BUCKETS)
    part = b"some words, with marks! " * 50_000
    assert abs(quality.mean_weights([part], weights)[0] - quality.mean_weights([part[: 24 * 1000]], weights)[0]) < 1e-3
