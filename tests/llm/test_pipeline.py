"""The corpus pipeline keeps clean documents and hands on the columns of its input."""

from __future__ import annotations

import corpus_pipeline as P


def test_stages(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for _, stage in P.STAGES[:-1]:
        docs = P.stored(stage(spark, docs, tables_dir), "test-stage")
        assert docs.columns == columns and 0.85 * n < docs.count() <= n
    assert docs.where("n_chars != char_length(text)").count() == 0
    packed = P.STAGES[-1][1](spark, docs, tables_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_on_an_empty_table(spark, frame, tables_dir):
    docs = frame()
    for _, stage in P.STAGES:
        docs = P.stored(stage(spark, docs, tables_dir), "test-empty")
        assert docs.count() == 0
