"""Nearest-neighbour search in learned partitions.

A graph joins every vector of a sample to its nearest neighbours. Halving that
graph again and again, each time where few links are cut, gives partitions of
equal size. A small linear classifier learns in which partitions the
neighbours of a vector lie. It places every stored vector in its most probable
partition and sends a query to as many partitions as held-out vectors of the
sample need to find their neighbours. There all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.llm.common import read_table, stored
from tenderlens.llm.vector_codes import is_usable

# Vectors from which the partitions are learned, about.
SAMPLE_ROWS = 8_000
HALVINGS = 5
LINKS = 10
# Part of the neighbours of held-out vectors that must lie in the partitions searched.
TARGET_RECALL = 0.94
STEPS = 150
# Vectors, and queries, that one task compares at most, about.
BLOCK_ROWS = 20_000


class Router(NamedTuple):
    """Scores partitions for unit vectors; ``n_probe`` of them are searched."""

    weights: np.ndarray
    bias: np.ndarray
    n_probe: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """The partitions of each vector, most probable first."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")


def units(vectors: pd.Series) -> np.ndarray:
    """The vectors scaled to length one, whatever their size."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked(queries: np.ndarray, rows: np.ndarray, links: int) -> np.ndarray:
    """The ``links`` rows nearest to each query, itself not counted."""
    found = np.empty((len(queries), links), np.int64)
    for start in range(0, len(queries), 200):
        near = queries[start : start + 200] @ rows.T
        near[near > 1 - 1e-9] = -1
        found[start : start + 200] = np.argpartition(near, -links, axis=1)[:, -links:]
    return found


def halved(graph: np.ndarray, halvings: int) -> np.ndarray:
    """A partition for each node: equal halves, again and again, that few links of the graph cross.

    Values start at random and move to the mean of the neighbours' values in the
    same part; this leaves the slowest wave over the part, whose median cuts it.
    """
    rng = np.random.default_rng(0)
    part = np.zeros(len(graph), np.int64)
    node, other = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    for _ in range(halvings):
        inside = part[node] == part[other]
        a = np.concatenate([node[inside], other[inside], np.arange(len(graph))])
        b = np.concatenate([other[inside], node[inside], np.arange(len(graph))])
        degree, size = np.bincount(a, minlength=len(graph)), np.maximum(1, np.bincount(part))
        value = rng.standard_normal(len(graph))
        for _ in range(60):
            value = np.bincount(a, value[b], len(graph)) / degree
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value**2) / size + 1e-300)[part]
        order = np.lexsort((value, part))
        place = np.empty(len(graph), np.int64)
        place[order] = np.arange(len(graph)) - (np.cumsum(size) - size)[part[order]]
        part = 2 * part + (2 * place >= size[part])
    return part


def learn_router(sample: np.ndarray, halvings: int = HALVINGS, target: float = TARGET_RECALL) -> Router:
    """Learn partitions and their classifier from unit vectors; every eighth is held out to choose ``n_probe``."""
    n_parts = 1 << halvings
    if len(sample) < 8 * n_parts:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), 1)
    held_out = np.arange(len(sample)) % 8 == 0
    train = sample[~held_out]
    graph = linked(train, train, LINKS)
    part = halved(graph, halvings)
    wanted = np.zeros((len(train), n_parts))
    np.add.at(wanted, (np.repeat(np.arange(len(train)), LINKS + 1), part[np.c_[np.arange(len(train)), graph]].ravel()), 1)
    wanted /= LINKS + 1
    weights, bias = np.zeros((sample.shape[1], n_parts)), np.zeros(n_parts)
    squares, bias_squares = np.full_like(weights, 1e-8), np.full_like(bias, 1e-8)
    for _ in range(STEPS):
        score = train @ weights + bias
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        wrong = wanted - chance / chance.sum(axis=1, keepdims=True)
        step, bias_step = train.T @ wrong / len(train), wrong.mean(axis=0)
        squares += step**2
        bias_squares += bias_step**2
        weights += 0.5 * step / np.sqrt(squares)
        bias += 0.5 * bias_step / np.sqrt(bias_squares)
    router = Router(weights, bias, n_parts)
    home = router.ranked(train)[:, 0]
    queries = sample[held_out]
    near = linked(queries, train, LINKS)
    probes = np.argsort(router.ranked(queries), axis=1)  # when each partition's turn comes
    turn = np.sort(np.take_along_axis(probes, home[near], axis=1).ravel())
    return router._replace(n_probe=int(turn[int(np.ceil(target * len(turn))) - 1]) + 1)


def best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows with the largest cosine for each query; ties go to the smaller id."""
    found = []
    if len(queries) and len(rows):
        rows = rows.sort_values("_id")
        ids, vectors = rows["_id"].to_numpy(), np.stack(rows["_vector"].to_list()).astype(np.float64)
        unit = units(rows["_vector"])
        wanted, wanted_unit = np.stack(queries["_vector"].to_list()).astype(np.float64), units(queries["_vector"])
        for start in range(0, len(queries), 256):
            near = wanted_unit[start : start + 256] @ unit.T
            least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            # What the block product rounds differently is computed once more, pair by pair.
            q, r = np.nonzero(near >= least[:, None] - 1e-9)
            a, b = wanted[start + q], vectors[r]
            score = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            order = np.lexsort((r, -score, q))
            q, r, score = q[order], r[order], score[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            kept = place < k
            found.append(
                pd.DataFrame({"query": queries["query"].to_numpy()[start + q[kept]], "_id": ids[r[kept]], "score": score[kept]})
            )
    return pd.concat(found) if found else pd.DataFrame({"query": [], "_id": [], "score": []})


def top(rows: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` best scores of each ``key``, numbered from 1 as ``rank``; ties go to the smaller ``_id``."""
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), "_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    rows: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` other rows with the largest cosine for every row that ``is_query`` picks.

    Columns: ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the
    smaller id. Rows without id, and vectors that are null, zero, or hold null,
    infinite or undefined components, take no part; shorter vectors are filled
    with zeros. Rows that repeat id and vector count once. With no other row a
    query has no result. Other columns are not read.

    Partitions are learned from about ``sample_rows`` vectors chosen by a hash;
    every row is placed and searched. A vector that many rows share is compared
    once: of equal vectors only the ``k + 1`` smallest ids can be among the best.
    """
    vector = F.col(vector_col)
    usable = is_usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull()
    longest = rows.where(usable).agg(F.max(F.size(vector))).first()[0] or 1
    number = rows.schema[vector_col].dataType.elementType
    filled = F.concat(vector, F.array_repeat(F.lit(0).cast(number), F.lit(longest) - F.size(vector)))
    clean = rows.where(usable).select(
        F.col(id_col).alias("_id"), filled.alias("_vector"), F.coalesce(is_query, F.lit(False)).alias("_asks")
    )
    clean = stored(clean.distinct(), "vectors")
    n = clean.count()
    place = F.pmod(F.xxhash64("_vector"), F.lit(1 << 30)) / (1 << 30)
    sample = clean.where(place < sample_rows / max(n, 1)).orderBy("_id", "_vector").select("_vector").toPandas()["_vector"]
    router = learn_router(units(sample)) if len(sample) else Router(np.zeros((1, 1)), np.zeros(1), 1)

    def routed(n_parts: int) -> Column:
        def parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                if len(router.bias) == 1:
                    yield pd.Series([[0]] * len(batch))
                else:
                    yield pd.Series(list(router.ranked(units(batch))[:, :n_parts]))

        return F.pandas_udf(parts, "array<int>")("_vector")

    same = Window.partitionBy("_vector").orderBy("_id")
    indexed = clean.withColumn("_nth", F.row_number().over(same)).where(F.col("_nth") <= k + 1)
    indexed = stored(indexed.select("_id", "_vector", routed(1)[0].alias("part")), "vector-index")
    asked = clean.where("_asks").groupBy("_vector").agg(F.min("_id").alias("query"))
    asked = stored(asked.select("query", "_vector", routed(router.n_probe).alias("parts")), "vector-queries")
    probes = asked.select("query", "_vector", F.explode("parts").alias("part"))

    # Large partitions are cut into blocks of rows and of queries; every pair of blocks is one group.
    def blocks(table: DataFrame) -> dict[int, int]:
        return {r["part"]: -(-r["count"] // block_rows) for r in table.groupBy("part").count().collect()}

    def of_part(counts: dict[int, int]) -> Column:
        return F.element_at(F.array(*(F.lit(counts.get(p, 1)) for p in range(len(router.bias)))), F.col("part") + 1)

    row_blocks, query_blocks = of_part(blocks(indexed)), of_part(blocks(probes))

    def dealt(table: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64(table.columns[0]), own_blocks).cast("int"))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0), other_blocks - 1)))

    keys = ["part", "row_block", "query_block"]
    left = dealt(probes, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
    right = dealt(indexed, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
    id_type = clean.schema["_id"].dataType
    schema = T.StructType().add("query", id_type).add("_id", id_type).add("score", "double")
    found = top(left.cogroup(right).applyInPandas(lambda q, r: best(q, r, k + 1), schema), "query", k + 1)

    answers = found.select("query", "_id", "score").join(asked.select("query", "_vector"), "query")
    askers = clean.where("_asks").select(F.col("_id").alias("query_id"), "_vector")
    answers = askers.join(answers, "_vector").where("query_id != _id")
    return top(answers, "query_id", k).select("query_id", "rank", F.col("_id").alias("id"), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(rows, F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
