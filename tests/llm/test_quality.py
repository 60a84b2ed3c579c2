"""Vote statistics on known accuracies, and agreement with labels that the classifier never saw."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tenderlens.llm.quality import chances, document_quality, judge_quality, shape


def test_accurate_rules_outweigh_weak_ones():
    rng = np.random.default_rng(4)
    truth = rng.random(20_000) < 0.7
    right = rng.random((20_000, 5)) < [0.95, 0.95, 0.9, 0.6, 0.55]
    votes = np.where(right, truth[:, None], ~truth[:, None]).astype(int)
    patterns = Counter("".join(map(str, v)) for v in votes)
    found = chances(dict(patterns))
    judged = np.array([found["".join(map(str, v))] > 0.5 for v in votes])
    assert np.mean(judged == truth) > 0.96
    assert found["11000"] > 0.5 > found["00111"]


def test_shapes():
    assert shape("Hello,") == "Aa," and shape("&&&12") == "&0" and shape("") == ""


def test_odd_texts(frame):
    good = " ".join(f"word{i} goes on. " if i % 9 == 0 else f"word{i}" for i in range(300))
    docs = frame((1, None), (2, ""), (3, good), (3, good), (4, "### " * 20_000), (None, good))
    rows = judge_quality(docs).collect()
    assert len(rows) == 6 and all(0 <= r["score"] <= 1 for r in rows)
    assert judge_quality(frame()).count() == 0


def test_agreement_with_unseen_labels(spark, tables_dir_large):
    labels = spark.read.parquet(f"{tables_dir_large}/labels.parquet")
    shares = document_quality(spark, tables_dir_large).join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")
    )
    kept = {r["quality"]: r["kept"] for r in shares.collect()}
    assert kept[1] > 0.97 and kept[0] < 0.2
