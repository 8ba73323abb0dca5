"""The factorization machine learns pairs of terms, scores whole tables and finds toxic texts it has not seen."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixlens.llm import toxicity
from mixlens.sources.crm import read_table


def _made_up_texts(count, seed):
    # Made-up texts and words: only blim with vors, and dask with quill, are toxic; each word alone is not.
    rnd = random.Random(seed)
    common = [f"word{i}" for i in range(60)]
    kinds = [("blim", "vors", 1), ("dask", "quill", 1), ("blim", "quill", 0), ("dask", "vors", 0)]
    for i in range(count):
        words = rnd.choices(common, k=12)
        label = 0
        if i % 3 == 0:
            a, b, label = rnd.choice(kinds)
            words += [a, b]
        rnd.shuffle(words)
        yield i, " ".join(words), label


def test_learns_pairs_that_weights_alone_cannot(spark):
    train = spark.createDataFrame(list(_made_up_texts(3000, 1)), "doc_id long, text string, label int")
    test = list(_made_up_texts(500, 2))
    model = toxicity.learn_toxicity(train, train)
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(test, train.schema), model).collect()}
    assert np.mean([(scored[i] >= 0.5) == bool(label) for i, _, label in test]) > 0.98


def test_score_equals_the_sum_over_all_pairs(spark):
    rnd = np.random.default_rng(3)
    texts = ["Alpha beta gammaray", "beta beta", "unknown", "", None]
    slots, _ = toxicity.distinct_terms(np.frombuffer(b"alpha beta gammaray", np.uint8), np.array([0, 19]))
    model = toxicity.Model(np.sort(slots), rnd.normal(size=len(slots)), rnd.normal(size=(len(slots), 8)), -0.3)
    got = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    for row in got:
        data = (texts[row.doc_id] or "").encode()
        own = [int(np.searchsorted(model.slots, s)) for s in toxicity.distinct_terms(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0] if s in slots]
        raw = model.constant + sum(model.weights[a] + sum(model.factors[a] @ model.factors[b] for b in own if b > a) for a in own)
        assert row.score == pytest.approx(1 / (1 + np.exp(-raw)))


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity.document_toxicity(spark, folder)
    assert scored.count() == read_table(spark, folder, "documents").count()
    held = scored.filter("held_out").join(read_table(spark, folder, "labels"), "doc_id").filter("toxic is not null")
    toxic, clean = held.filter("toxic = 1"), held.filter("toxic = 0")
    assert toxic.agg(F.avg("predicted")).first()[0] > 0.8
    assert clean.agg(F.avg("predicted")).first()[0] < 0.01


def test_tables_without_labels_or_rows(spark):
    schema = "doc_id long, text string, label int, score string"
    odd = spark.createDataFrame([(None, None, None, "x"), (1, "", None, None), (1, "", None, None)], schema)
    model = toxicity.learn_toxicity(odd, odd)
    assert [r.score for r in toxicity.score_toxicity(odd, model).collect()] == [0.0] * 3
    assert toxicity.score_toxicity(odd.limit(0), toxicity.learn_toxicity(odd.limit(0), odd.limit(0))).collect() == []
