"""Toxicity scores from a weighted finite-state grammar over the clauses of a text.

A lexicon turns words into symbols: abuse, violence, intent, target, negation,
reported speech, clause end. Five small transducers rewrite them. Abuse close
behind other abuse becomes an insult, violence that somebody means to do becomes
a threat, a negation softens what closely follows it, reported speech marks its
clause as quoted, and a target makes it aimed. Composed into one table they are
run over every clause that holds abuse or violence. Targets and reported speech
may also come last ("I will kill you", "an idiot, he said"), so a second table of
those two reads the result from its end. The weights of what comes out add up to
the clause's score.

The lexicon starts from a few known words and learns others, with their weights,
from labelled texts: words and beginnings of words that toxic texts have much
more often. How clause scores make a probability is learned from the same labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.llm.bpe import PieceCodes, slices
from tenderlens.llm.common import read_table

OTHER, INTENT, TARGET, NEGATION, REPORT, END = range(6)
# What scores, first plain, then with each mark.
STRENGTHS = ABUSE, INSULT, VIOLENCE, THREAT = range(6, 10)
AIMED, QUOTED, MILD = 4, 8, 12
SYMBOLS = 22
KNOWN_WORDS = {
    ABUSE: "idiot moron stupid dumb worthless pathetic loser scum trash disgusting clown fool filthy",
    VIOLENCE: "kill hurt destroy burn beat shoot strangle crush töten umbringen tuer matar",
    INTENT: "will i'll we'll gonna going werde werden vais allons voy vamos",
    TARGET: "you your yourself he she they them du dich dir ihr euch tu toi vous usted vosotros ellos",
    NEGATION: "not never no don't isn't aren't nicht kein keine nie pas jamais nunca ni",
    REPORT: "said says wrote told claims quoted sagte schrieb dit écrit dijo escribió",
}
STRENGTH_WEIGHT = {ABUSE: 1.0, INSULT: 1.25, VIOLENCE: 1.0, THREAT: 2.0}
MARK_WEIGHT = {0: 1.0, AIMED: 1.5, QUOTED: 0.5, MILD: 0.3}
OUTPUT_WEIGHT = {s + m: w * v for s, w in STRENGTH_WEIGHT.items() for m, v in MARK_WEIGHT.items()}
CLAUSE_ENDS = ".!?;:"
NEGATION_REACH = 3
INTENT_REACH = 4
ABUSE_REACH = 2

# Labelled documents of each class to learn from, about.
TRAIN_DOCS = 2500
STEMS = range(4, 9)
SEED_WEIGHT = 2.0
MIN_WEIGHT = 2.0
MIN_TEXTS = 4
# A beginning of words is learned only from as many different words.
MIN_FORMS = 4


class Transducer(NamedTuple):
    """Tables by state and symbol: the next state, and the symbol written."""

    following: np.ndarray
    written: np.ndarray


def transducer(n_states: int) -> Transducer:
    """One that stays in its state and writes what it reads."""
    states = np.repeat(np.arange(n_states)[:, None], SYMBOLS, axis=1)
    return Transducer(states, np.tile(np.arange(SYMBOLS), (n_states, 1)))


def rewriting(trigger: int, changes: dict[int, int], reach: int | None = None) -> Transducer:
    """Writes symbols as ``changes`` says after ``trigger``, for ``reach`` symbols or else to the clause's end."""
    t = transducer((reach or 1) + 1)
    for state in range(1, len(t.following)):
        for read, written in changes.items():
            t.written[state, read] = written
        if reach:
            t.following[state] = state - 1
    t.following[:, trigger] = len(t.following) - 1
    t.following[:, END] = 0
    return t


def marking(mark: int, *over: int) -> dict[int, int]:
    """Changes that put ``mark`` on everything plain that scores, and in place of the marks ``over``."""
    return {s + old: s + mark for s in STRENGTHS for old in (0, *over)}


def composed(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with the output of ``first``."""
    n = len(second.following)
    state = np.arange(len(first.following) * n)
    a, b = state // n, state % n
    middle = first.written[a]
    return Transducer(first.following[a] * n + second.following[b[:, None], middle], second.written[b[:, None], middle])


GRAMMAR = reduce(
    composed,
    [
        rewriting(ABUSE, {ABUSE: INSULT}, ABUSE_REACH),
        rewriting(INTENT, {VIOLENCE: THREAT}, INTENT_REACH),
        rewriting(NEGATION, marking(MILD), NEGATION_REACH),
        rewriting(REPORT, marking(QUOTED)),
        rewriting(TARGET, marking(AIMED)),
    ],
)
FROM_THE_END = composed(rewriting(REPORT, marking(QUOTED, AIMED)), rewriting(TARGET, marking(AIMED)))


def rewritten(symbols: list[int], t: Transducer) -> list[int]:
    state, out = 0, []
    for symbol in symbols:
        out.append(int(t.written[state, symbol]))
        state = t.following[state, symbol]
    return out


class Model(NamedTuple):
    weights: dict[str, float]  # of abuse and violence, and of beginnings of such words; a whole word ends with a space
    slope: np.ndarray


def symbol_of(word: str, weights: dict[str, float]) -> tuple[int, float]:
    """A word's symbol, and its weight if it is abuse or violence."""
    weight = max((weights.get(key, 0.0) for key in keys_of(word)), default=0.0)
    if weight > 0:
        return (VIOLENCE if WORD_SYMBOLS.get(word) == VIOLENCE else ABUSE), weight
    return WORD_SYMBOLS.get(word, OTHER), 0.0


WORD_SYMBOLS = {w: symbol for symbol, words in KNOWN_WORDS.items() for w in words.split()}
SEEDS = {f"{w} ": SEED_WEIGHT for w, s in WORD_SYMBOLS.items() if s in (ABUSE, VIOLENCE)}


def keys_of(word: str) -> list[str]:
    return [f"{word} ", *(word[:n] for n in STEMS if len(word) > n)]


def bare(piece: str) -> str:
    return piece.lower().strip(".,;:!?\"'()[]{}*#$%&|-_")


def clause_scores(texts: list[str], weights: dict[str, float]) -> np.ndarray:
    """Per text: the sum and the maximum of its clause scores, and the scoring clauses for each hundred words."""
    pieces: list[str] = []
    code = PieceCodes(pieces)
    coded = [np.array([code[p] for p in t.split()], np.int64) for t in texts]
    read = [symbol_of(bare(p), weights) for p in pieces]
    symbols = np.array([s for s, _ in read], np.int64)
    heavy = np.array([w for _, w in read], float)
    ends = np.array([p[-1:] in CLAUSE_ENDS for p in pieces], bool)
    out = np.zeros((len(texts), 3))
    for i, codes in enumerate(coded):
        hits = np.flatnonzero(heavy[codes] > 0) if len(codes) else []
        if not len(hits):
            continue
        bounds = np.append(np.flatnonzero(ends[codes]) + 1, len(codes))
        scores = []
        for clause in np.unique(np.searchsorted(bounds, hits, side="right")):
            part = codes[bounds[clause - 1] if clause else 0 : bounds[clause]]
            judged = rewritten(rewritten(symbols[part].tolist(), GRAMMAR)[::-1], FROM_THE_END)[::-1]
            weights_read = zip(judged, heavy[part].tolist(), strict=True)
            scores.append(sum(OUTPUT_WEIGHT.get(symbol, 0.0) * weight for symbol, weight in weights_read))
        out[i] = sum(scores), max(scores), 100 * len(scores) / len(codes)
    return out


def learned_weights(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Log odds of the words and beginnings of words that mark toxic texts, and the known words."""
    seen, vocabulary = [Counter(), Counter()], set()
    for text, label in zip(texts, toxic, strict=True):
        words = {bare(p) for p in text.split()} - {""}
        seen[int(label)].update({key for w in words for key in keys_of(w)})
        if label:
            vocabulary |= words
    forms = Counter(key for w in vocabulary for key in keys_of(w))
    n_clean, n_toxic = max(1, int((1 - toxic).sum())), max(1, int(toxic.sum()))
    weights = dict(SEEDS)
    for key, n in seen[1].items():
        weight = math.log((n + 0.5) / (n_toxic + 1)) - math.log((seen[0][key] + 0.5) / (n_clean + 1))
        if n >= MIN_TEXTS and weight >= MIN_WEIGHT and (key[-1] == " " or forms[key] >= MIN_FORMS):
            weights[key] = weight
    return weights


def inputs(scores: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(scores)), np.log1p(scores)])


def fit(texts: list[str], toxic: np.ndarray, share: float) -> Model:
    """Learn from texts and their labels; ``share`` is the part of toxic texts where the model will be used."""
    half = np.arange(len(texts)) % 2 == 0
    scores = np.zeros((len(texts), 3))
    # Words found in one half score the other, so that chance finds do not look like evidence.
    for learn in (half, ~half):
        weights = learned_weights([t for t, use in zip(texts, learn, strict=True) if use], toxic[learn])
        scores[~learn] = clause_scores([t for t, use in zip(texts, ~learn, strict=True) if use], weights)
    x, found = inputs(scores), max(toxic.mean(), 1e-6)
    importance = np.where(toxic == 1, share / found, (1 - share) / max(1 - found, 1e-6))
    slope = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ slope, -30, 30)))
        gradient = x.T @ (importance * (toxic - p)) - 0.01 * slope
        curvature = (x * (importance * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(slope))
        slope += np.linalg.solve(curvature, gradient)
    return Model(learned_weights(texts, toxic), slope)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    train_docs: int = TRAIN_DOCS,
) -> Model:
    """Learn from about ``train_docs`` labelled whole texts of each class, chosen by a hash of their id.

    Without labels of both classes only the known words count.
    """
    labels = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    counts = {int(r[0]): r[1] for r in labels.groupBy("_label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return Model(dict(SEEDS), np.array([-4.0, 2.0, 2.0, 0.0]))
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = labels.where(place < F.when(F.col("_label") == 1, train_docs / counts[1]).otherwise(train_docs / counts[0]))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = texts.join(F.broadcast(chosen), "_id").select("_id", "_label", "_text").collect()
    rows.sort(key=lambda r: r[0])
    share = counts[1] / (counts[0] + counts[1])
    return fit([r[2] or "" for r in rows], np.array([int(r[1]) for r in rows]), share)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``score`` (probability that the text is toxic) and ``worst_clause`` of every row.

    A null text counts as empty and scores as a text without insults or
    threats. Repeated rows score alike. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            for part in slices(batch["_text"]):
                scores = clause_scores(batch["_text"].iloc[part].tolist(), known.weights)
                chance = 1 / (1 + np.exp(-np.clip(inputs(scores) @ known.slope, -30, 30)))
                yield pd.DataFrame(
                    {"_id": batch["_id"].iloc[part].to_numpy(), "score": chance, "worst_clause": scores[:, 1]}
                )

    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([rows.schema["_id"]]).add("score", "double").add("worst_clause", "double")
    return rows.mapInPandas(work, schema).withColumnRenamed("_id", id_col)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "worst_clause"
    )
