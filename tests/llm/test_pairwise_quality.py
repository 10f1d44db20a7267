"""Held-out accuracy of the preference model, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starmart.llm.pairwise_quality import fit_preferences, score_quality, text_features, train_quality_model
from starmart.llm.queries import document_quality
from tests.llm.cases import documents, odd_texts


def test_held_out_documents_are_ranked_right(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = document_quality(spark, medium_dir).filter("held_out").join(labels, "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert len(good) > 30 and len(bad) > 3
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_rows_are_scored(spark):
    docs = documents(spark, list(enumerate(odd_texts())))
    labels = spark.createDataFrame([(6, 1), (8, 1), (3, 0), (9, None)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    found = score_quality(docs, model).collect()
    assert len(found) == len(odd_texts()) and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    assert scores[0] == scores[1]
    assert score_quality(documents(spark, []), model).count() == 0


def test_without_both_labels_every_document_passes(spark):
    docs = documents(spark, [(1, "a b"), (2, "c")])
    model = train_quality_model(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert [r.predicted for r in score_quality(docs, model).collect()] == [1, 1]
    assert len(model.weights) == len(text_features(None))


def test_every_labelled_document_counts(spark):
    ids = spark.range(20_500).withColumnRenamed("id", "doc_id")
    odd = ids.orderBy(F.desc(F.xxhash64("doc_id"))).first().doc_id  # the only one that is labelled 0
    is_odd = F.col("doc_id") == odd
    docs = ids.select("doc_id", F.when(is_odd, "!!! 1 !!! 1 !!!").otherwise("A plain text.").alias("text"))
    labels = ids.select("doc_id", F.when(is_odd, 0).otherwise(1).alias("quality"))
    rejected = score_quality(docs, train_quality_model(docs, labels)).filter("predicted = 0").collect()
    assert [row.doc_id for row in rejected] == [odd]


def test_all_pairs_decide_the_weights(spark):
    draw = np.random.default_rng(1)
    width = len(text_features(None))
    labels = (draw.random(300) < 0.6).astype(int)
    features = draw.random((300, width)) + 0.2 * labels[:, None] * draw.random(width)
    rows = [(int(label), [float(x) for x in measured]) for label, measured in zip(labels, features)]
    model = fit_preferences(spark.createDataFrame(rows, "label int, features array<double>"), penalty=1e-3)
    standard = (features - features.mean(axis=0)) / (features.std(axis=0) + 1e-3)
    gaps = (standard[labels == 1][:, None] - standard[labels == 0]).reshape(-1, width)
    slope = -(gaps / (1 + np.exp(gaps @ model.weights))[:, None]).mean(axis=0) + 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-3  # no change of the weights lowers the loss over all pairs
    raw = np.sort(standard @ model.weights)
    worse = int((labels == 0).sum())
    assert abs(model.cut - raw[worse - 1 : worse + 1].mean()) < 1e-3
