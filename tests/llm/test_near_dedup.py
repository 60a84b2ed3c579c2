"""Near-duplicate components against comparing every pair of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tenderlens.llm import near_dedup
from tenderlens.llm.near_dedup import COORDINATES, drop_near_duplicates, near_duplicates, sketch

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text: str | None, n: int) -> set:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(texts: dict, n: int, percent: int) -> dict:
    sets = {i: shingles(t, n) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in texts}


def edited_texts() -> dict[int, str | None]:
    """Made-up texts: chains of edits around the threshold, copies, short and blank ones."""
    rnd = random.Random(2)
    texts: dict[int, str | None] = {1000: None, 1001: "", 1002: " \n ", 1003: "One", 1004: "oNE", 1005: "one two", 1006: "É é", 1007: "é é"}
    for group in range(12):
        words = [f"w{rnd.randint(0, 500)}" for _ in range(80)]
        for copy in range(12):
            texts[group * 20 + copy] = " ".join(words)
            for _ in range(rnd.choice([0, 1, 2, 3])):
                words[rnd.randrange(80)] = f"e{rnd.randint(0, 10**6)}"
    return texts


@pytest.mark.parametrize("n_words, percent", [(3, 85), (5, 80)])
def test_components_equal_all_pairs(frame, n_words, percent):
    texts = edited_texts()
    found = near_duplicates(frame(*texts.items()), n_words=n_words, percent=percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components(texts, n_words, percent)
    assert all(r["n_shingles"] == len(shingles(texts[r["doc_id"]], n_words)) for r in found)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_groups_larger_than_a_block(frame):
    texts = edited_texts()
    found = near_duplicates(frame(*texts.items()), n_words=3, percent=85, block_bytes=1500).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components(texts, 3, 85)


def test_no_task_grows_with_its_group(frame, monkeypatch):
    rnd = random.Random(4)
    words = [f"w{rnd.randint(0, 500)}" for _ in range(80)]
    docs = frame(*((i, " ".join([*words, f"own{i}"])) for i in range(150)))
    largest, compare = [], near_dedup.confirmed_links

    def measured(placed, *options):
        sizes = placed.groupBy("task").agg({"text": "count"}).toDF("task", "n")
        largest.append(sizes.agg({"n": "max"}).first()[0] or 0)
        return compare(placed, *options)

    monkeypatch.setattr(near_dedup, "confirmed_links", measured)
    found = near_duplicates(docs, block_bytes=3000).collect()
    assert {r["component_id"] for r in found} == {0}
    assert len(largest) > 2 and max(largest) < 25


def test_every_coordinate_is_filled_and_agrees_as_often_as_sets_do():
    rng = np.random.default_rng(3)
    for n in (1, 2, 10, 1000):
        assert sketch(rng.integers(0, 2**63, n).astype(np.uint64)).max() < np.iinfo(np.uint64).max
    agree = []
    for _ in range(40):
        x = rng.integers(0, 2**63, 1200).astype(np.uint64)
        agree.append(np.mean(sketch(x[:1000]) == sketch(x[200:])))
    assert abs(np.mean(agree) - 800 / 1200) < 3 / np.sqrt(40 * COORDINATES) / 2


def test_whole_rows_repeated_rows_and_empty_table(frame):
    docs = frame((2, "a b c d e f"), (2, "a b c d e f"), (1, "A b c d e f"), (None, "other"), (5, None))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "5", "None"]
    assert near_duplicates(frame()).count() == 0
