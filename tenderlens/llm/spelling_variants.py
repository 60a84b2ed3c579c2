"""Grouping of spelling variants: words one letter apart, found by walking a trie.

The trie is a table of edges. A node stands for the start of a word, and only
nodes where words part have edges, each labelled with the letters up to the
next such node. A state (word, position, node, edits) is one word's place in the
trie. Joining states with edges moves all of them one edge further; where words
part, a state may also replace or drop a letter, once. States that end at
another word's leaf after one edit are its neighbours.

An edit lies in a word's first or second half. Words are therefore walked from
both ends, and each walk edits only the second half of its path, where the trie
has few edges at a node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.bpe import slices
from tenderlens.llm.common import stored

LETTERS = r"A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Closes every word, so that no word is the start of another.
END = "\n"
# Factors of the numbers that stand for nodes; any odd 64-bit numbers do.
LETTER_FACTOR, PLACE_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def count_words(docs: DataFrame, text_col: str, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters, only A-Z lower-cased."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(F.translate("run", UPPER, UPPER.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def nodes(ids: np.ndarray, words: list[str], backward: bool) -> pd.DataFrame:
    """The nodes in the second half of each word's path, with the letter that follows there."""
    sizes = np.array([len(w) + 1 for w in words])
    text = "".join((w[::-1] if backward else w) + END for w in words)
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    start = np.cumsum(sizes) - sizes
    position = np.arange(len(letters)) - np.repeat(start, sizes)
    factor = np.cumprod(np.full(sizes.max(), PLACE_FACTOR))
    term = letters * LETTER_FACTOR * factor[position]
    before = np.cumsum(term) - term
    node = before - np.repeat(before[start], sizes) + np.uint64(backward)
    half = (sizes - 1) // 2
    kept = position >= np.repeat(sizes - 1 - half if backward else half, sizes)
    return pd.DataFrame(
        {
            "id": np.repeat(ids, sizes)[kept],
            "backward": backward,
            "position": position[kept],
            "node": node[kept].view(np.int64),
            "letter": letters[kept].astype(np.int32),
        }
    )


def walks(words: DataFrame) -> DataFrame:
    """The nodes on each word's path, in each direction, where words part.

    Columns: the word as read on that path (``text``), ``backward``,
    ``position``, ``node``, and the next such node as ``next_position`` and ``child``.
    """

    def path(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["word"], 100_000):
                ids, own = batch["id"].to_numpy()[part], batch["word"].iloc[part].tolist()
                yield nodes(ids, own, backward=False)
                yield nodes(ids, own, backward=True)

    paths = words.select("id", "word").mapInPandas(path, "id long, backward boolean, position int, node long, letter int")
    forks = paths.groupBy("node").agg(F.min("letter").alias("a"), F.max("letter").alias("b")).where("a != b").select("node")
    onward = Window.partitionBy("id", "backward").orderBy("position")
    text = F.concat(F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")), F.lit(END))
    return (
        paths.drop("letter")
        .join(forks, "node")
        .repartition("id")
        .withColumns({"next_position": F.lead("position").over(onward), "child": F.lead("node").over(onward)})
        .join(words, "id")
        .select(text.alias("text"), "backward", "position", "node", "next_position", "child")
    )


def edges(walked: DataFrame) -> DataFrame:
    """The trie: ``node``, the ``letter`` and whole ``label`` of an edge, and where it leads.

    That is the node ``child``, where words go on with one of ``onward``, or, at
    the end of a word, that word as ``leaf``.
    """
    end = F.coalesce("next_position", F.length("text"))
    label = F.substring("text", F.col("position") + 1, end - F.col("position"))
    found = walked.select("node", label.alias("label"), "child", F.when(F.col("child").isNull(), F.col("text")).alias("leaf"))
    trie = found.distinct().withColumn("letter", F.substring("label", 1, 1))
    onward = trie.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_set("letter"), "").alias("onward"))
    # Leaves have no child: joined with the others, they would all meet in one task.
    leaves = trie.where("leaf IS NOT NULL").withColumn("onward", F.lit(None).cast("string"))
    return trie.where("leaf IS NULL").join(onward, "child").unionByName(leaves)


def moved(joined: DataFrame, position: Column) -> DataFrame:
    """States at the end of the edge they are joined with, if they can go on from there or have used up their word."""
    states = joined.withColumn("position", position)
    letter = F.substring("text", F.col("position") + 1, F.lit(1))
    goes_on = (letter != "") & F.contains("onward", letter)
    states = states.where(F.when(F.col("leaf").isNull(), goes_on).otherwise(F.col("position") == F.length("text")))
    return states.select("text", "backward", "position", F.col("child").alias("node"), "leaf")


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``other``) that are one inserted, dropped or replaced letter apart, in both orders.

    ``words`` has distinct words as ``word`` and a number for each as ``id``.
    """
    walked = stored(walks(words), "word-paths")
    trie = stored(edges(walked), "trie")
    # The first edge after the edit: it starts with another letter than the word goes on with.
    here, label = F.col("position"), F.col("label")
    states = walked.select("text", "backward", "position", "node").where(here < F.length("text") - 1)
    parted = states.join(trie, "node").where(F.substring("text", here + 1, F.lit(1)) != F.col("letter"))
    rest = F.substring("text", here + 2, F.length("text"))
    replaced = rest.startswith(F.substring(label, F.lit(2), F.length(label)))
    ends = F.array(F.when(replaced, here + F.length(label)), F.when(rest.startswith(label), here + 1 + F.length(label)))
    parted = parted.withColumn("end", F.explode(ends)).where("end IS NOT NULL")
    states = stored(moved(parted, F.col("end")), "trie-states")
    ended = []
    while True:
        ended.append(states.where("leaf IS NOT NULL").select("text", "leaf", "backward"))
        states = states.where("leaf IS NULL").drop("leaf").withColumn("letter", F.substring("text", here + 1, F.lit(1)))
        if states.isEmpty():
            break
        onward = states.join(trie, ["node", "letter"]).where(F.substring("text", here + 1, F.length(label)) == label)
        states = stored(moved(onward, here + F.length(label)), "trie-states")

    def word(text: str) -> Column:
        own = F.substring(text, F.lit(1), F.length(text) - 1)
        return F.when(F.col("backward"), F.reverse(own)).otherwise(own)

    # Nodes are hashes: make sure of every pair. Dropping is found from the longer word alone.
    pairs = reduce(DataFrame.unionByName, ended).where(F.levenshtein("text", "leaf", 1) == 1)
    pair = F.struct(word("text").alias("word"), word("leaf").alias("other"))
    turned = F.struct(word("leaf").alias("word"), word("text").alias("other"))
    orders = F.when(F.length("text") > F.length("leaf"), F.array(pair, turned)).otherwise(F.array(pair))
    return pairs.select(F.inline(orders)).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Each round doubles the steps taken; counts grow along the way, so it ends.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots"
        )
        if roots.where("next IS NOT NULL").isEmpty():
            return roots.drop("next")
        roots = roots.drop("next")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2, min_ratio: int = 10
) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of Latin letters of at least ``min_length`` letters that
    occur at least ``min_count`` times in all texts; only A-Z are lower-cased.
    ``n_near`` counts the words one inserted, dropped or replaced letter away.
    ``form`` is the most frequent of them (ties: the first by code point) if it
    is at least ``min_ratio`` times as frequent, with its count ``form_n``, else
    null; ``root`` is where following forms ends, the word itself if it has none.

    Null and empty texts have no words, and repeated rows count each. Only the
    text column is read. A table without words gives no rows.
    """
    words = count_words(docs, text_col, min_length, min_count)
    words = stored(words.withColumn("id", F.monotonically_increasing_id()), "words")
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = neighbours(words).join(others, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    is_form = -F.col("best.less") >= min_ratio * F.col("n")
    counted = words.drop("id").join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    counted = stored(counted, "word-forms")
    roots = follow_forms(counted.where("form IS NOT NULL"))
    return counted.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
