"""A quality classifier from weak labels.

Simple rules vote on every text: good, bad, or no opinion. Nobody says how often
each rule is right; expectation-maximisation estimates it from how the rules
agree over the whole corpus, and gives every pattern of votes a probability.
These probabilities are the labels from which a linear scorer over hashed words
and word shapes is trained, which then judges every text, also where rules abstain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.llm.bpe import PieceCodes, slices
from tenderlens.llm.common import read_table

BAD, GOOD, NO_OPINION = range(3)
# What a rule measures, at least from which value it votes bad, and up to which good.
RULES = {
    "symbols": (0.20, 0.02),
    "sign_runs": (0.10, 0.01),
    "capitals": (0.30, 0.10),
    "repeats": (0.10, 0.03),
    "sameness": (0.80, 0.55),
    "no_words": (0.20, 0.05),
    "sentence_ends": (0.45, 0.30),
    "shortness": (0.25, 0.05),
}
SYMBOL = re.compile(r"""[^\w\s.,;:!?'"()\-–—…“”‘’«»¿¡]""")
RUNS = re.compile(r"(.)\1+")
SIGN_RUN = re.compile(r"([^\w\s.])\1")
LETTERS = re.compile(r"[^\W\d_]")

BUCKETS = 1 << 16
# Whole texts to train the scorer on, about.
TRAIN_DOCS = 4000
STEPS = 150


class Scorer(NamedTuple):
    weights: np.ndarray
    bias: float


def shape(piece: str) -> str:
    """Letters as a or A, digits as 0, other signs as they are; runs of one sign count once."""
    signs = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in piece)
    return RUNS.sub(r"\1", signs)


class Pieces:
    """The words of some texts as numbers, with what the rules and the scorer see in each distinct word."""

    def __init__(self, texts: list[str]):
        names: list[str] = []
        code = PieceCodes(names)
        self.names = names
        self.coded = [np.array([code[p] for p in t.split()], np.int64) for t in texts]
        letters = [LETTERS.search(p) is not None for p in names]
        marks = [
            (SYMBOL.search(p) is not None, SIGN_RUN.search(p) is not None, p.isupper() and len(p) > 2, not a, p[-1] in ".!?")
            for p, a in zip(names, letters, strict=True)
        ]
        self.marks = np.array(marks, float).reshape(-1, 5)

    @cached_property
    def features(self) -> np.ndarray:
        """What only the scorer sees in a word."""
        hashed = [(zlib.crc32(p.lower().encode()), zlib.crc32(b"shape " + shape(p).encode())) for p in self.names]
        return np.array(hashed, np.int64).reshape(-1, 2) % BUCKETS

    def measures(self) -> np.ndarray:
        """Per text the measures of RULES, all between 0 and 1."""
        out = np.zeros((len(self.coded), len(RULES)))
        for row, codes in zip(out, self.coded, strict=True):
            n = len(codes)
            if n:
                symbols, runs, capitals, no_words, ends = self.marks[codes].mean(axis=0)
                repeats = np.count_nonzero(codes[1:] == codes[:-1]) / n
                # Distinct words grow about as the root of the length.
                sameness = 1 - min(1.0, len(np.unique(codes)) / (4 * np.sqrt(n)))
                row[:] = symbols, runs, capitals, repeats, sameness * (n >= 20), no_words, ends * (n >= 10), 1 / n
            else:
                row[-1] = 1.0
        return out

    def scores(self, scorer: Scorer) -> np.ndarray:
        worth = scorer.weights[self.features].sum(axis=1)
        again = scorer.weights[REPEATED]
        sums = [worth[c].mean() + again * np.count_nonzero(c[1:] == c[:-1]) / len(c) if len(c) else 0.0 for c in self.coded]
        return 1 / (1 + np.exp(-np.clip(np.array(sums) + scorer.bias, -30, 30)))


REPEATED = zlib.crc32(b"shape repeated word") % BUCKETS


def votes(measures: np.ndarray) -> np.ndarray:
    """The rules' votes on each text."""
    bad, good = np.array(list(RULES.values())).T
    return np.where(measures >= bad, BAD, np.where(measures <= good, GOOD, NO_OPINION))


def vote_patterns(docs: DataFrame) -> dict[str, int]:
    """How many of the texts (column ``_text``) have each pattern of votes; there are at most 3 ** rules."""

    def patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["_text"]):
                found = votes(Pieces(batch["_text"].iloc[part].tolist()).measures())
                yield pd.DataFrame({"votes": ["".join(map(str, v)) for v in found]})

    counted = docs.select("_text").mapInPandas(patterns, "votes string").groupBy("votes").count()
    return {r["votes"]: r["count"] for r in counted.collect()}


def chances(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability of good quality for each pattern of votes, by expectation-maximisation.

    The estimate starts from the majority of votes. A rule's accuracy is how
    often it votes good, bad or not at all on good and on bad texts.
    """
    if not patterns:
        return {}
    table = np.array([[int(v) for v in p] for p in patterns])
    count = np.array(list(patterns.values()), float)
    good_votes, bad_votes = (table == GOOD).sum(axis=1), (table == BAD).sum(axis=1)
    chance = (good_votes + 1) / (good_votes + 4 * bad_votes + 2)
    cast = np.eye(3)[table]
    for _ in range(rounds):
        share = (count @ chance + 1) / (count.sum() + 2)
        log_odds = np.log(share / (1 - share))
        given = []
        for weight in (count * chance, count * (1 - chance)):
            rule = np.einsum("p,prv->rv", weight, cast) + 0.5
            given.append(np.log(rule / rule.sum(axis=1, keepdims=True)))
        log_odds = log_odds + np.einsum("prv,rv->p", cast, given[0] - given[1])
        chance = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return dict(zip(patterns, chance.tolist(), strict=True))


def fit_scorer(texts: list[str], chance: dict[str, float]) -> Scorer:
    """Fit the linear scorer to the probabilities that the rules' votes give the texts."""
    pieces = Pieces(texts)
    target = np.array([chance.get("".join(map(str, v)), 0.5) for v in votes(pieces.measures())])
    rows, features, values = [], [], []
    for i, codes in enumerate(pieces.coded):
        if len(codes):
            own = np.append(pieces.features[codes].ravel(), np.full(np.count_nonzero(codes[1:] == codes[:-1]), REPEATED))
            found, n = np.unique(own, return_counts=True)
            rows.append(np.full(len(found), i))
            features.append(found)
            values.append(n / len(codes))
    weights, squares, bias, bias_squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), 0.0, 1e-8
    if not rows:
        return Scorer(weights, bias)
    row, feature, value = (np.concatenate(x) for x in (rows, features, values))
    for _ in range(STEPS):
        margin = np.bincount(row, weights[feature] * value, len(texts)) + bias
        wrong = target - 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        gradient = np.bincount(feature, wrong[row] * value, BUCKETS) / len(texts) - 1e-5 * weights
        squares += gradient**2
        weights += 0.5 * gradient / np.sqrt(squares)
        bias_squares += wrong.mean() ** 2
        bias += 0.5 * wrong.mean() / np.sqrt(bias_squares)
    return Scorer(weights, bias)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``score`` (0 to 1, higher is better), ``label_chance`` and ``kept``.

    ``label_chance`` is what the rules' votes alone say; ``kept`` is a score of
    at least one half. Votes are counted over all texts; the scorer is trained on
    about ``TRAIN_DOCS`` of them, chosen by a hash of their text. Null and empty
    texts count as one word that says nothing. Repeated rows are judged alike;
    other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    patterns = vote_patterns(rows)
    chance = chances(patterns)
    part = min(1.0, TRAIN_DOCS / max(1, sum(patterns.values())))
    place = F.pmod(F.xxhash64("_text"), F.lit(1 << 30)) / (1 << 30)
    sample = sorted(r["_text"] for r in rows.where(place < part).select("_text").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast((fit_scorer(sample, chance), chance))

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer, known = shared.value
        for batch in batches:
            for rows in slices(batch["_text"]):
                pieces = Pieces(batch["_text"].iloc[rows].tolist())
                found = ["".join(map(str, v)) for v in votes(pieces.measures())]
                yield pd.DataFrame(
                    {
                        "_id": batch["_id"].iloc[rows].to_numpy(),
                        "score": pieces.scores(scorer),
                        "label_chance": [known.get(v, 0.5) for v in found],
                    }
                )

    schema = T.StructType([rows.schema["_id"]]).add("score", "double").add("label_chance", "double")
    judged = rows.mapInPandas(work, schema)
    return judged.select(F.col("_id").alias(id_col), "score", "label_chance", (F.col("score") >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
