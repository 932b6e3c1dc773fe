"""Held-out accuracy, and tables without labels or documents."""

from __future__ import annotations

import os

from inboxlens.llm import quality_model


def test_held_out_labels_are_predicted(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    scores = quality_model.quality_scores(docs, labels)
    assert scores.count() == docs.count()
    rows = scores.join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.93 * len(rows)
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "a b", "y"), (None, "a b", "y")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert [r.score for r in quality_model.quality_scores(docs, labels).collect()] == [0.5] * 3
    assert quality_model.quality_scores(docs.limit(0), labels).count() == 0
