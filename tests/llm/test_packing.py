"""Packing: every id lies in one piece, sequences are full and without gaps."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tenderlens.llm.bpe import read_tokenizer
from tenderlens.llm.packing import STEP_TOKENS, pack_documents


def check(docs, texts: dict, tokenizer_dir) -> list:
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    rows = pack_documents(docs, read_tokenizer("word_bpe_49k.json", tokenizer_dir)).collect()
    ids, places = defaultdict(dict), defaultdict(dict)
    for r in rows:
        part = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert len(part) == r["length"] > 0 and r["doc_tokens"] == len(want[r["doc_id"]])
        for k, token in enumerate(part):
            assert r["start"] + k not in ids[r["doc_id"]] and r["offset"] + k not in places[r["sequence_id"]]
            ids[r["doc_id"]][r["start"] + k] = token
            places[r["sequence_id"]][r["offset"] + k] = token
        assert r["context_size"] <= 2048 and r["context_size"].bit_count() == 1
    assert {i: [x[k] for k in sorted(x)] for i, x in ids.items()} == want
    size = {r["sequence_id"]: r["context_size"] for r in rows}
    assert all(sorted(x) == list(range(size[s])) for s, x in places.items())
    return rows


def test_odd_documents(frame, tokenizer_dir):
    texts = {1: None, 2: "", 3: "one", 4: "long words " * 9000, 5: "x " * 2047, 6: "x " * 2048, 7: "tie", 8: "tie"}
    check(frame(*texts.items()), texts, tokenizer_dir)


def test_stored_documents_and_step_groups(spark, tables_dir, tokenizer_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = check(docs, {r["doc_id"]: r["text"] for r in docs.collect()}, tokenizer_dir)
    groups = defaultdict(int)
    for r in rows:
        groups[r["step_group"]] += r["length"]
    assert max(groups.values()) <= STEP_TOKENS + 2048


def test_repeated_rows_and_empty_table(frame, tokenizer_dir):
    tokenizer = read_tokenizer("word_bpe_49k.json", tokenizer_dir)
    assert sum(r["length"] for r in pack_documents(frame((1, "a b"), (1, "a b")), tokenizer).collect()) == 6
    assert pack_documents(frame(), tokenizer).count() == 0
