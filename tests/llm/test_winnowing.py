"""Fingerprints against plain winnowing, their match guarantee, and the edited texts."""

from __future__ import annotations

import hashlib
import random

import xxhash
from pyspark.sql import functions as F

from tenderlens.llm import winnowing as W


def test_edited_texts_and_likeness(spark, monkeypatch):
    monkeypatch.setattr(W, "PART_BYTES", 300)
    texts = {i * 7: f"document {i} " + f"says thing{i} and more{i * i} " * (i % 5) for i in range(40)}
    texts |= {300: None, 301: "", 302: "é" * 9}
    rows = {r["doc_id"]: r for r in W.edit_resistance(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts, reverse=True)
    assert len(rows) == len(texts)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        text, other = texts[i] or "", texts[following] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert rows[i]["n_chars"] == len(text) and rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1 and 0 <= rows[i]["near_edited"] <= 1


def plainly_winnowed(text: str) -> list[tuple[int, int]]:
    """Hash and position of the runs that winnowing selects, window by window."""
    runs = [text[i : i + W.GRAM] for i in range(max(len(text) - W.GRAM + 1, min(len(text), 1)))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    hashes = [h - (1 << 64) if h >> 63 else h for h in hashes]
    chosen = set()
    for start in range(max(len(runs) - W.WINDOW + 1, min(len(runs), 1))):
        window = range(start, min(start + W.WINDOW, len(runs)))
        chosen.add(min(window, key=lambda i: (hashes[i] >> 31, -i)))
    return [(hashes[i], i) for i in sorted(chosen)]


def test_equals_plain_winnowing(frame):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é\n語😀", k=n)) for n in (*range(1, 40), 200, 3000)]
    texts += ["", "a" * 100, "abc" * 50, "x y " * 40]
    rows = {r["doc_id"]: r for r in W.fingerprints(frame(*enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        assert list(zip(rows[i]["hashes"], rows[i]["positions"], strict=True)) == plainly_winnowed(text)


def test_a_shared_passage_always_shares_a_hash(frame):
    rng = random.Random(6)
    passage = "".join(rng.choices("的一是不了人我在有他这中大来上", k=W.GRAM + W.WINDOW - 1))
    # Without spaces, and moved by one character from text to text.
    docs = frame(*((i, "天" * i + passage + "地" * (20 - i)) for i in range(20)))
    inside = {xxhash.xxh64_intdigest(passage[i : i + W.GRAM].encode(), seed=42) for i in range(W.WINDOW)}
    hashes = [{h % (1 << 64) for h in r["hashes"]} for r in W.fingerprints(docs).collect()]
    assert set.intersection(*hashes) & inside


def test_odd_texts(frame):
    docs = frame((1, "a" * 90), (2, None), (3, ""), (4, "x" * 200_000), (None, "a"), (None, "a"))
    rows = {r["doc_id"]: r for r in W.fingerprints(docs).collect()}
    assert rows[1]["positions"][0] == W.WINDOW - 1 and len(set(rows[4]["hashes"])) == 1
    assert rows[2]["hashes"] == rows[3]["hashes"] == [] and len(rows[None]["hashes"]) == 1
    assert W.fingerprints(frame()).count() == 0
    assert W.edit_resistance(frame().select("doc_id", "text")).count() == 0


def test_no_python_in_the_plan(frame):
    plan = W.edit_resistance(frame((1, "a")).select("doc_id", "text")).select(F.count("*"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
