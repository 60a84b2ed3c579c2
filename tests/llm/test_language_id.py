"""Language identification on held-out documents and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tenderlens.llm.language_id import document_languages, fit_tagger, identify_languages, label_shares, learn_languages

# Made-up lines of common words in two languages.
ENGLISH = "the cat and the dog went with this man to that house for the night"
GERMAN = "der hund und die katze gehen nicht mit dem mann in das haus für eine nacht"


def tagger():
    return fit_tagger([ENGLISH] * 30 + [GERMAN] * 30, ["en"] * 30 + ["de"] * 30)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    want, total = np.zeros((4, 3)), 0.0
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        total += weight
        want[np.arange(4), list(path)] += weight
    shares, pairs = label_shares(scores, transitions, np.ones((1, 4), bool))
    assert np.allclose(shares[0], want / total) and np.isclose(pairs.sum(), 3)


def test_odd_texts(frame):
    docs = frame((1, None), (2, ""), (3, "12 … !"), (4, ENGLISH), (4, ENGLISH), (5, f"{ENGLISH} {GERMAN}"), (None, GERMAN * 2000), (6, "½ ² Ⅷ ٣"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, tagger()).collect()}
    assert found[1] == found[2] == found[3] == found[6] == ("und", 0.0)
    assert found[4][0] == "en" and found[None][0] == "de" and found[4][1] > 0.9
    assert 0.4 < found[5][1] < 0.7
    assert identify_languages(frame(), tagger()).count() == 0


def test_nothing_to_learn_from(frame):
    field = learn_languages(frame((1, "words")))
    assert identify_languages(frame((1, "words")), field).first()["lang_pred"] == "und"


def test_held_out_accuracy(spark, tables_dir_small):
    truth = spark.read.parquet(f"{tables_dir_small}/documents.parquet").select("doc_id", "lang")
    judged = document_languages(spark, tables_dir_small).where("held_out").join(truth, "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
