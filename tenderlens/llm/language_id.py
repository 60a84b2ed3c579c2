"""Language identification by a linear-chain conditional random field over words.

The field labels every word of a text with a language, so that code-switched
text is read as runs of languages. A word's evidence comes from its affixes and
other letter n-grams and from the learned lexicon (the word itself);
transitions between neighbouring labels are learned too. The share of words
that forward-backward expects to be in a language decides for the text.

Training joins short runs of words from documents of different languages into
sequences, which shows the field what switches look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.bpe import PieceCodes, slices, take_runs
from tenderlens.llm.common import read_table

UNKNOWN = "und"
NOT_LETTERS = regex.compile(r"\P{L}+")
FEATURES = 1 << 18
# Expected number of labelled documents of each language to learn from.
TRAIN_DOCS = 200
RUN_WORDS = (4, 40)
TRAIN_LENGTH = 64
EPOCHS = 4
RATE = 0.3
# Texts are labelled in windows; the words around a window settle its first and last labels.
WINDOW = 256
MARGIN = 32


class Tagger(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # by feature and language
    transitions: np.ndarray  # logarithmic, from row to column


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words laid end to end, and where each word's begin.

    Features are hashed runs of two to four letters, with marks at both ends of
    the word (so runs at the ends are affixes), and the whole word.
    """
    marked = "".join(f"\x02{w}\x03" for w in words)
    letters = np.frombuffer(marked.encode("utf-32-le"), "<u4").astype(np.uint64)
    starts = np.flatnonzero(letters == 2)
    word = np.cumsum(letters == 2) - 1
    found, owner = [], []
    code = letters
    for n in (2, 3, 4):
        code = code[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1 :]
        inside = word[: len(code)] == word[n - 1 :]
        found.append(code[inside] ^ np.uint64(n))
        owner.append(word[: len(code)][inside])
    place = np.arange(len(letters)) - starts[word]
    powers = np.cumprod(np.full(int(place.max(initial=0)) + 1, 0xC2B2AE3D27D4EB4F, np.uint64))
    found.append(np.add.reduceat(letters * powers[place], starts) if len(starts) else letters)
    owner.append(np.arange(len(starts)))
    mixed = np.concatenate(found) * np.uint64(0xFF51AFD7ED558CCD)
    order = np.argsort(np.concatenate(owner), kind="stable")
    features = (mixed >> np.uint64(64 - 18)).astype(np.int64)[order]
    return features, np.searchsorted(np.concatenate(owner)[order], np.arange(len(starts)))


def evidence(weights: np.ndarray, features: np.ndarray, begin: np.ndarray) -> np.ndarray:
    if not len(begin):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[features], begin, axis=0)


def label_shares(scores: np.ndarray, transitions: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences of one length.

    ``scores`` has sequence, place and language; ``present`` is false where a
    sequence has ended. Gives each place's label probabilities, and the
    expected transitions summed over all places.
    """
    n, length, k = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (forward[:, t - 1] @ step) * emit[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (backward[:, t + 1] * emit[:, t + 1]) @ step.T
        backward[:, t] = np.where(present[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    shares = forward * backward
    shares /= shares.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * step * (emit * backward)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return shares, (pairs * present[:, 1:, None, None]).sum(axis=(0, 1))


def words_of(pieces: list[str]) -> list[str]:
    """Each piece's letters in lower case; empty where it has none."""
    return [(p if p.isalpha() else NOT_LETTERS.sub("", p)).lower() for p in pieces]


def fit_tagger(texts: list[str], languages: list[str], seed: int = 7) -> Tagger:
    """Learn a field from whole texts and their languages."""
    names = sorted(set(languages))
    pieces: list[str] = []
    code = PieceCodes(pieces)
    coded = [np.array([code[p] for p in t.split()], np.int64) for t in texts]
    words = words_of(pieces)
    worded = np.array([bool(w) for w in words], bool)
    features, begin = word_features([w or "\x00" for w in words])
    rng = np.random.default_rng(seed)
    runs = []
    for codes, language in zip(coded, languages, strict=True):
        codes, at = codes[worded[codes]], 0
        while at < len(codes):
            n = int(rng.integers(*RUN_WORDS))
            runs.append((codes[at : at + n], names.index(language)))
            at += n
    if not runs:
        return Tagger(names, np.zeros((FEATURES, len(names)), np.float32), np.zeros((len(names),) * 2))
    # As many runs of each language, so that none is favoured for its size.
    labels = np.array([label for _, label in runs])
    most = np.bincount(labels, minlength=len(names)).max()
    chosen = np.concatenate([rng.choice(np.flatnonzero(labels == k), most) for k in np.unique(labels)])
    rng.shuffle(chosen)
    # Runs of one language often follow each other, as in a text with few switches.
    chosen = chosen[np.argsort(np.arange(len(chosen)) // 64 * len(names) + labels[chosen], kind="stable")]
    stream = np.concatenate([runs[i][0] for i in chosen])
    gold = np.concatenate([np.full(len(runs[i][0]), runs[i][1]) for i in chosen])
    n = max(1, len(stream) // TRAIN_LENGTH)
    stream, gold = (np.resize(x, (n, TRAIN_LENGTH)) for x in (stream, gold))

    k = len(names)
    weights, transitions = np.zeros((FEATURES, k), np.float32), np.zeros((k, k))
    squares, transition_squares = np.full((FEATURES, k), 1e-6, np.float32), np.full((k, k), 1e-6)
    begin = np.append(begin, len(features))
    counts = np.diff(begin)
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(n), max(1, n // 256)):
            seen, place = np.unique(stream[batch], return_inverse=True)
            own = take_runs(features, begin, seen)
            own_begin = np.cumsum(counts[seen]) - counts[seen]
            scores = evidence(weights, own, own_begin)[place.reshape(len(batch), -1)]
            shares, pairs = label_shares(scores, transitions, np.ones(stream[batch].shape, bool))
            truth = np.eye(k)[gold[batch]]
            wrong = (truth - shares).reshape(-1, k)
            by_word = np.stack([np.bincount(place.ravel(), wrong[:, j], len(seen)) for j in range(k)], axis=1)
            touched, slot = np.unique(own, return_inverse=True)
            spread = np.repeat(by_word, counts[seen], axis=0)
            gradient = np.stack([np.bincount(slot, spread[:, j], len(touched)) for j in range(k)], axis=1)
            gradient = gradient / len(batch) - 1e-4 * weights[touched]
            squares[touched] += gradient**2
            weights[touched] += RATE * gradient / np.sqrt(squares[touched])
            true_pairs = np.einsum("btj,btk->jk", truth[:, :-1], truth[:, 1:])
            gradient = (true_pairs - pairs) / len(batch)
            transition_squares += gradient**2
            transitions += RATE * gradient / np.sqrt(transition_squares)
    return Tagger(names, weights, transitions)


def text_shares(tagger: Tagger, texts: list[str]) -> np.ndarray:
    """The expected share of each text's words in each language; zeros for a text without letters."""
    pieces: list[str] = []
    code = PieceCodes(pieces)
    coded = [np.array([code[p] for p in t.split()], np.int64) for t in texts]
    words = words_of(pieces)
    worded = np.array([bool(w) for w in words], bool)
    scores = evidence(tagger.weights, *word_features([w or "\x00" for w in words]))
    k = len(tagger.languages)
    total = np.zeros((len(texts), k))
    coded = [codes[worded[codes]] for codes in coded]
    sizes = np.array([len(c) for c in coded])
    windows = [(i, at) for i, size in enumerate(sizes) for at in range(0, size, WINDOW)]
    # Windows of like length together, so that short texts do not wait for long ones.
    windows.sort(key=lambda w: min(sizes[w[0]] - w[1], WINDOW + MARGIN))
    for group in (windows[i : i + 512] for i in range(0, len(windows), 512)):
        first = [max(0, at - MARGIN) for _, at in group]
        parts = [coded[i][lo : at + WINDOW + MARGIN] for (i, at), lo in zip(group, first, strict=True)]
        length = max(map(len, parts))
        padded = np.zeros((len(parts), length), np.int64)
        for row, part in zip(padded, parts, strict=True):
            row[: len(part)] = part
        place = np.arange(length)
        present = place < np.array([len(p) for p in parts])[:, None]
        shares, _ = label_shares(scores[padded], tagger.transitions, present)
        before = np.array([at - lo for (_, at), lo in zip(group, first, strict=True)])[:, None]
        counted = present & (place >= before) & (place < before + WINDOW)
        np.add.at(total, [i for i, _ in group], (shares * counted[:, :, None]).sum(axis=1))
    return total / np.maximum(sizes, 1)[:, None]


def learn_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", n_docs: int = TRAIN_DOCS
) -> Tagger:
    """Fit a field on about ``n_docs`` whole documents of each language.

    The documents are chosen by a hash of their id. Rows without text or
    language are passed over; without labelled rows the field knows no language.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return Tagger([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / (1 << 30)
    chosen = [(F.col(lang_col) == lang) & (place < n_docs / n) for lang, n in counts.items()]
    any_chosen = chosen[0]
    for one in chosen[1:]:
        any_chosen = any_chosen | one
    rows = labelled.where(any_chosen).select(F.col(text_col), F.col(lang_col), F.col(id_col)).collect()
    rows.sort(key=lambda r: (r[1], r[2]))
    return fit_tagger([r[0] for r in rows], [r[1] for r in rows])


def language_of(text: Column, tagger: Tagger, spark: SparkSession) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column; see ``identify_languages``."""
    shared = spark.sparkContext.broadcast(tagger)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = shared.value
        names = np.array([*field.languages, UNKNOWN], object)
        for batch in batches:
            found = [np.zeros((0, max(1, len(field.languages))))]
            for part in slices(batch):
                n = part.stop - part.start
                found.append(text_shares(field, batch.iloc[part].tolist()) if field.languages else np.zeros((n, 1)))
            shares = np.concatenate(found)
            score = shares.max(axis=1)
            best = np.where(score > 0, shares.argmax(axis=1), len(names) - 1)
            yield pd.DataFrame({"lang_pred": names[best], "score": np.minimum(score, 1.0)})

    return F.pandas_udf(identify, "lang_pred string, score double")(F.coalesce(text, F.lit("")))


def identify_languages(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``lang_pred`` and ``score``.

    ``score`` is the expected share of words in the predicted language. A null
    text or one without a letter is ``und`` with score 0. Repeated rows are
    labelled alike. Other columns are not read.
    """
    found = language_of(F.col(text_col), tagger, docs.sparkSession)
    return docs.select(F.col(id_col), found.alias("_found")).select(id_col, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    tagger = learn_languages(docs.where(~held_out))
    return identify_languages(docs, tagger).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
