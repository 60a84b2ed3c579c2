"""Vector codes against coding one vector after another in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np

from tenderlens.llm.vector_codes import compress_vectors, nearest_entries

COLUMNS = "vec_id long, embedding array<float>, label int, id string, code string, error string, vector int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", None, "y", 1) for i, v, label in rows], COLUMNS)


def plain_codes(rows):
    """Ids with codes and errors, and the codebooks, by the definition."""
    kept = [(i, v) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 4
    cut = {i: [[math.floor(1024 * x) for x in v[p * width : (p + 1) * width]] for p in range(4)] for i, v in kept}
    books = [[cut[i][p] for i in sorted(cut)[:256]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            members = {}
            for parts in cut.values():
                members.setdefault(nearest(parts[p], book)[1], []).append(parts[p])
            for k, own in members.items():
                book[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    codes = {}
    for i, parts in cut.items():
        found = [nearest(part, book) for part, book in zip(parts, books, strict=True)]
        codes[i] = (bytes(k for _, k in found), sum(d for d, _ in found))
    return codes, books


def test_codes_equal_plain_coding(spark):
    rng = random.Random(3)
    vectors = [[np.float32(rng.gauss(0, 0.3)).item() for _ in range(12)] for _ in range(400)]
    rows = [(i * 7 % 401, v, i % 3 or None) for i, v in enumerate(vectors)]
    rows += [(900, vectors[0], 1), (901, vectors[0], 1), (902, [0.0] * 12, 2)]
    odd = [(-3, None, 1), (-2, [None] * 12, 1), (-1, [math.nan] * 12, None), (-4, [math.inf] + [0.0] * 11, 2)]
    want, books = plain_codes(rows)
    found, found_books = compress_vectors(frame(spark, rows + odd).repartition(5))
    found = found.collect()
    assert found_books.tolist() == books
    assert {r["id"]: (bytes(r["code"]), r["error"]) for r in found} == want and len(found) == len(rows)
    label = {i: x for i, _, x in rows}
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in want.items() if label[i] == label[r["id"]])


def test_nearest_entries_are_exact_at_every_size():
    rng = np.random.default_rng(0)
    for width, spread in [(1, 3), (5, 900), (16, 1 << 20), (33, 50)]:
        parts, entries = (rng.integers(-spread, spread + 1, (n, width)) for n in (700, 90))
        apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        found, distance = nearest_entries(parts, entries)
        assert (found == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_odd_tables(spark):
    assert compress_vectors(frame(spark, []))[0].count() == 0
    assert compress_vectors(frame(spark, [(1, None, 1)]))[0].count() == 0
    rows = [(1, [1.0] * 8, None), (1, [1.0] * 8, None), (None, [1.0, 2.0], 4), (2, [], 4), (3, [1e30] * 8, 4)]
    found = compress_vectors(frame(spark, rows))[0].collect()
    assert len(found) == 5 and all(r["error"] == 0 for r in found)
