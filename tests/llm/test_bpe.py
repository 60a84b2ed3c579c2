"""BPE ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tenderlens.llm.bpe import Encoder, Vocabulary, WordEncoder, decode_ids, encode_texts, read_tokenizer

ODD = [
    "", " ", "  a  b ", "a\n\n b", "aaaaaaa bbbb aaaaaaaa", "don't we'll I'D 's", "x<|endoftext|> y  <|endoftext|>",
    "\x1c a\x1fb \x85c d　e", "½ ² 12３ ", "日本語 テスト", "é a_b __ é", "ΑΣ ΣΑΣ İ", "👩‍👩‍👧 \U0010ffff", "word " * 5000,
]


def random_texts(n: int) -> list[str]:
    rnd = random.Random(5)
    return ["".join(rnd.choice(" \n\taab's,.1é-") for _ in range(rnd.randint(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", Encoder), ("word_bpe_49k.json", WordEncoder)])
def test_ids_equal_the_library(tokenizer_dir, name, encoder):
    texts = ODD + random_texts(1500)
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    own = encoder(Vocabulary(read_tokenizer(name, tokenizer_dir))).encode(texts)
    for text, ids, want in zip(texts, own, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert ids.tolist() == want.ids, text


def test_merges_never_activate_a_smaller_rank(tokenizer_dir):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        v = Vocabulary(read_tokenizer(name, tokenizer_dir))
        made = {int(m): rank for rank, m in enumerate(v.merged)}
        parts = zip(v.left.tolist(), v.right.tolist(), strict=True)
        assert all(made.get(a, -1) < rank and made.get(b, -1) < rank for rank, (a, b) in enumerate(parts))


def test_round_trip_of_a_table(frame, tokenizer_dir):
    tokenizer = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    docs = frame((1, None), (1, None), (None, "null id"), *enumerate(ODD, start=2))
    encoded = encode_texts(docs, tokenizer, round_trip=True)
    rows = encoded.withColumnRenamed("decoded_text", "first").transform(lambda d: decode_ids(d, tokenizer)).collect()
    assert len(rows) == len(ODD) + 3
    by_id = {r["doc_id"]: r for r in rows}
    for i, text in [(1, ""), (None, "null id"), *enumerate(ODD, start=2)]:
        assert by_id[i]["first"] == by_id[i]["decoded_text"] == text
        assert len(np.frombuffer(by_id[i]["token_ids"], "<u4")) == by_id[i]["n_tokens"]
    assert encode_texts(frame(), tokenizer).count() == 0
