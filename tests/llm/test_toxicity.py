"""The clause grammar, and held-out accuracy on labelled documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tenderlens.llm import toxicity as T
from tenderlens.llm.toxicity import SEEDS, clause_scores, document_toxicity, learn_toxicity, score_toxicity


def clause(text: str) -> float:
    return clause_scores([text], SEEDS)[0, 1]


def test_clauses_weigh_more_than_words():
    # Made-up sentences for the test.
    plain = clause("what an idiot")
    assert clause("you are an idiot") > plain > clause("he wrote idiot") > clause("that is not an idiot") > 0
    assert clause("that was not it. what an idiot") == plain
    assert clause("a fine day") == clause("") == 0


def test_threats_and_what_comes_after_them():
    # Made-up sentences for the test.
    assert clause("i will kill you") > clause("i will kill") > clause("kill")
    assert clause("kill them") > clause("kill") > clause("kill, he wrote")
    assert clause("i will never kill you") < clause("kill")
    assert clause("an idiot, she said") < clause("an idiot") < clause("an idiot, you")
    assert clause("an idiot. she said") == clause("an idiot")
    assert clause("stupid worthless fool") > clause("stupid") + clause("worthless") + clause("fool")


def test_the_composed_table_equals_one_transducer_after_another():
    rng = random.Random(3)
    parts = [
        T.rewriting(T.INTENT, {T.VIOLENCE: T.THREAT}, 2),
        T.rewriting(T.NEGATION, T.marking(T.MILD), 3),
        T.rewriting(T.TARGET, T.marking(T.AIMED)),
    ]
    for _ in range(200):
        read = rng.choices(range(10), k=12)
        stepwise = read
        for part in parts:
            stepwise = T.rewritten(stepwise, part)
        assert T.rewritten(read, T.composed(T.composed(*parts[:2]), parts[2])) == stepwise


def test_odd_texts_and_no_labels(spark, frame):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = frame((1, None), (2, ""), (3, "idiot! " * 9000), (3, "idiot! " * 9000), (None, "fine"))
    rows = score_toxicity(docs, learn_toxicity(docs, labels)).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == 5 and score[1] == score[2] == score[None] < 0.3 < score[3] <= 1
    assert score_toxicity(frame(), learn_toxicity(docs, labels)).count() == 0


def test_held_out_documents(spark, tables_dir_large):
    labels = spark.read.parquet(f"{tables_dir_large}/labels.parquet")
    judged = document_toxicity(spark, tables_dir_large).where("held_out").join(labels, "doc_id")
    counts = judged.agg(
        F.sum("predicted").alias("found"), F.sum("toxic").alias("toxic"), F.sum(F.col("predicted") * F.col("toxic")).alias("right")
    ).first()
    assert counts["right"] / counts["found"] > 0.85 and counts["right"] / counts["toxic"] > 0.85
