"""The classifier on made-up texts: held-out accuracy, flat trees and odd rows."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tessitura.llm import quality_model


def made_up(count, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        text = [rng.choice(["reading", "the", "river", "of", "stones", "gently"]) + rng.choice(["", "", ",", "."])
                for _ in range(rng.randrange(20, 200))]
        good = rng.random() < 0.7
        rows.append((i, " ".join(text if good else [w.upper() + "$$$" for w in text]), "en", "web", int(good)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark, documents):
    rows = made_up(400)
    docs = documents([r[:4] for r in rows] + [(None, None, None, None), (900, "", None, None), (901, "  \n", None, None)])
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows[:300]] + [(None, 1), (5, None), (7, 9), (77777, 1)],
                                   "doc_id long, quality int")
    nodes = quality_model.fit(docs.withColumn("label", F.lit("x")), labels)
    scored = docs.select("doc_id", quality_model.quality_scores(nodes, "text").alias("score")).collect()
    assert len(scored) == 403 and all(0 <= r.score <= 1 for r in scored)
    truth = {r[0]: r[4] for r in rows[300:]}
    assert all((r.score >= 0.7) == bool(truth[r.doc_id]) for r in scored if r.doc_id in truth)


@pytest.mark.parametrize("quality", [None, 0, 1])
def test_labels_of_one_kind_give_a_constant(spark, documents, quality):
    labels = spark.createDataFrame([(0, quality)], "doc_id long, quality int")
    docs = documents(["some text"])
    nodes = quality_model.fit(docs, labels)
    score = docs.select(quality_model.quality_scores(nodes, "text")).first()[0]
    assert {None: score == 0.5, 0: score < 0.1, 1: score > 0.9}[quality]


def test_flat_trees_agree_with_the_fitted_model(spark, documents, monkeypatch):
    models = []
    fit = GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, data: models.append((fit(self, data), data)) or models[0][0])
    rows = made_up(200, seed=4)
    labels = spark.createDataFrame([(r[0], int(r[0] % 3 > 0)) for r in rows], "doc_id long, quality int")
    nodes = quality_model.fit(documents([r[:4] for r in rows]), labels)
    model, data = models[0]
    want = [(r.features.toArray(), r.probability[1]) for r in model.transform(data).collect()]
    np.testing.assert_allclose(quality_model.scorer(nodes)(np.array([f for f, _ in want])), [p for _, p in want], atol=1e-9)
