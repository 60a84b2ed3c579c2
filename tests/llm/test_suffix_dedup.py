"""Suffix arrays, common prefixes and removal of repeats against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tenderlens.llm import suffix_dedup as S


def remaining(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    seen: set[bytes] = set()
    out = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - size + 1):
            part = data[at : at + size]
            gone[at : at + size] |= part in seen
            seen.add(part)
        spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        out[i] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def test_suffix_order_and_common_prefixes():
    rnd = random.Random(3)
    for _ in range(150):
        text = bytes(rnd.choice(rnd.choice([b"ab", b"\x00\x01\xff"])) for _ in range(rnd.randint(1, 200)))
        text += text[: rnd.randint(0, len(text))]
        data = np.frombuffer(text, np.uint8)
        order = S.suffix_array(data, 10**6)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = S.common_prefixes(data, order)
        for a, b, n in zip(order, order[1:], shared[1:]):
            assert text[a : a + n] == text[b : b + n] and text[a + n : a + n + 1] != text[b + n : b + n + 1]


@pytest.mark.parametrize("shard_bytes", [200, 3000, 10**6])
def test_removal_equals_brute_force(frame, shard_bytes):
    rnd = random.Random(shard_bytes)
    passage = "".join(rnd.choice("abcdé ") for _ in range(150))
    texts: dict[int, str | None] = {0: None, 1: "", 2: "short", 3: "a" * 700, 4: passage, 5: passage}
    for i in range(6, 40):
        own = ["".join(rnd.choice("abcdé ") for _ in range(rnd.randint(0, 120))) for _ in range(3)]
        cut = rnd.randint(0, 60)
        texts[i] = own[0] + passage[cut : cut + rnd.choice([40, 99, 100, 120])] + own[1] + own[0] * rnd.randint(0, 1) + own[2]
    found = S.remove_repeats(frame(*texts.items()), min_bytes=60, shard_bytes=shard_bytes).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == remaining(texts, 60)


def test_stored_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = S.remove_repeats(docs, shard_bytes=60_000).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == remaining(texts, 100)


def test_whole_rows_null_ids_and_empty_table(frame):
    long = "é" * 30 + "".join(map(chr, range(200, 330)))
    docs = frame((1, long), (2, "x" + long), (3, long), (None, None), (None, "y"))
    kept = {str(r["doc_id"]) + (r["text"] or "") for r in S.cut_repeats(docs).collect()}
    assert kept == {"1" + long, "2x", "None", "Noney"}
    assert S.remove_repeats(frame()).count() == 0


@pytest.mark.parametrize("shard_bytes", [200, 10**6])
def test_rows_with_repeated_and_null_ids_are_cut_one_by_one(frame, shard_bytes):
    rnd = random.Random(8)
    a, b, c = ("".join(rnd.choice("abcdefgh ") for _ in range(150)) for _ in range(3))
    docs = frame((1, a), (1, a), (2, b + "<"), (2, b + ">"), (None, "x" + c), (None, "y" + c), (None, a + "z"))
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in S.cut_repeats(docs, shard_bytes=shard_bytes).collect())
    assert kept == [(0, "x" + c), (0, "y"), (0, "z"), (1, a), (2, ">"), (2, b + "<")]


def test_passages_of_a_common_anchor_are_spread(frame, monkeypatch):
    monkeypatch.setattr(S, "ANCHOR_PASSAGES", 100)
    rnd = random.Random(5)
    common = "".join(rnd.choice("abcdefgh ") for _ in range(70))
    texts = {i: "".join(rnd.choice("ijklmn ") for _ in range(80)) + common + f"{i % 7}" * 70 for i in range(200)}
    docs = frame(*texts.items())
    found = S.remove_repeats(docs, min_bytes=60, shard_bytes=2000).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == remaining(texts, 60)
    rows = docs.selectExpr("doc_id % 20 shard", "doc_id id", "text")
    sizes: dict[int, int] = {}
    for r in S.passages_to_compare(rows, 60, 1000).where("passages is not null").collect():
        sizes[r["bucket"]] = sizes.get(r["bucket"], 0) + int(np.frombuffer(r["count_"], np.int64).sum())
    assert sum(sizes.values()) > 3000 and max(sizes.values()) < 400
