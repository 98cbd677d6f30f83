import os

import numpy as np

import corpus_pipeline
from tripmart.llm import bpe, jobs


def test_stages_act_on_what_is_left(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    docs = jobs.read(spark, tables_dir, "documents")
    labels = {r.doc_id: r.quality for r in jobs.read(spark, tables_dir, "labels").collect()}
    columns, left = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir).cache()
        assert docs.columns == columns
        now = [r.doc_id for r in docs.collect()]
        assert len(now) == len(set(now)) and set(now) <= left
        if name == "quality":
            wrong = [d for d, q in labels.items() if (d in now) != (q == 1)]
            assert len(wrong) <= 0.03 * len(labels)
        if name == "repeated_passages":
            assert all(r.n_chars == len(r.text) for r in docs.collect())
        left = set(now)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir).collect()
    model, texts = bpe.vocabulary(jobs.tokenizer_path()), {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: model.decode(np.array(r.token_ids, "<u4").tobytes()) for r in encoded} == texts


def test_stages_take_odd_and_empty_tables(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    prose = jobs.read(spark, tables_dir, "documents").where("length(text) > 400").orderBy("doc_id").first().text
    rows = [(1, prose, "a", 1), (1, prose, "a", 1), (2, None, None, None), (None, prose + " More words.", "b", 2), (3, "", "c", 3)]
    odd = spark.createDataFrame(rows, "doc_id bigint, text string, leaks string, simhash int")
    for docs in (odd, odd.limit(0)):
        known = {str(r.doc_id) for r in docs.collect()}
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, tables_dir)
            assert {str(r.doc_id) for r in found.collect()} <= known, name
            assert name == "encoding" or found.columns == docs.columns, name
