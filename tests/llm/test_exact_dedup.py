"""Exact deduplication against counting texts in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tenderlens.llm.exact_dedup import EXACT_DUPLICATES_SQL, drop_exact_copies, exact_copies, exact_duplicates

ROWS = [(3, "a"), (1, "a"), (2, "A"), (5, None), (4, ""), (6, "a "), (7, "x" * 300_000), (8, "x" * 300_000), (9, "é")]


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_of_equal_texts(frame, keep, pick):
    groups: dict[str, list[int]] = {}
    for i, t in ROWS:
        groups.setdefault(t or "", []).append(i)
    want = {
        i: (pick(ids), len(ids), i == pick(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items()
        for i in ids
    }
    found = exact_copies(frame(*ROWS), keep=keep).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want and len(found) == len(ROWS)


def test_texts_that_share_a_hash_stay_apart(frame):
    docs = frame((1, "ab"), (2, "cd"), (3, "ab"), (4, "efg"))
    found = exact_copies(docs, hash_of=lambda text: F.length(text).cast("string"))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found.collect()} == {
        1: (1, 2), 2: (2, 1), 3: (1, 2), 4: (4, 1),
    }


def test_whole_rows_are_kept_once(frame):
    docs = frame((2, "a"), (2, "a"), (None, "a"), (7, None), (3, ""), (None, "b"))
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"], r["kept"]) for r in kept.collect()) == [
        ("2", "a", "x"), ("3", "", "x"), ("None", "b", "x"),
    ]


def test_empty_table(frame):
    assert exact_copies(frame()).count() == 0
    assert drop_exact_copies(frame()).count() == 0


def test_stored_documents_match_reference_sql(spark, tables_dir):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables_dir}/documents.parquet')")
    want = con.execute(EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, exact_duplicates(spark, tables_dir).collect())) == sorted(want)
