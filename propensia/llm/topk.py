"""Exact search for the vectors with the largest inner products.

Vectors are dealt by hash into shards of bounded size, queries into blocks. Each shard
grows a ball tree; a node's centre and radius bound the inner product of a query with
anything in it. Leaves are visited in order of that bound until it falls below the
query's k-th best score. A query first searches one shard, and takes the k-th score
found there along to all others, which can then pass over most of their nodes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.llm.common import read, stored

SHARD_VECTORS = 8_000
BLOCK_QUERIES = 8_000
LEAF = 128


class BallTree:
    """Balls around groups of vectors, halved until a ball holds at most ``LEAF``."""

    def __init__(self, vectors: np.ndarray):
        self.centres, self.radii, self.parents, self.leaves = [], [], [], {}
        stack = [(np.arange(len(vectors)), -1)]
        while stack:
            rows, parent = stack.pop()
            own, node = vectors[rows], len(self.centres)
            centre = own.mean(0)
            away = np.linalg.norm(own - centre, axis=1)
            self.centres.append(centre), self.radii.append(away.max()), self.parents.append(parent)
            if len(rows) <= LEAF:
                self.leaves[node] = rows
                continue
            one = own[away.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            order = np.argsort(own @ (other - one), kind="stable")
            stack += [(rows[order[:len(rows) // 2]], node), (rows[order[len(rows) // 2:]], node)]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, what no inner product within the node and those above it exceeds."""
        length = np.linalg.norm(queries, axis=1)[:, None]
        most = queries @ self.centres.T + length * self.radii
        most += 1e-9 * (1 + length * (np.linalg.norm(self.centres, axis=1) + self.radii))  # rounding
        for node, parent in enumerate(self.parents[1:], 1):
            np.minimum(most[:, node], most[:, parent], out=most[:, node])
        return most


def search(tree: BallTree, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best ids that reach its ``floor``; -inf where there are fewer.

    An id with several vectors counts once, by the best of them.
    """
    repeated = len(np.unique(ids)) < len(ids)
    best, who = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    nodes = np.array(list(tree.leaves))
    bounds = tree.bounds(queries)[:, nodes]
    order = np.argsort(-bounds, axis=1, kind="stable")
    active = np.arange(len(queries))
    for turn in range(len(nodes)):
        leaf = order[active, turn]
        going = bounds[active, leaf] >= np.maximum(best[active, -1], floor[active])
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for one in np.unique(leaf):
            at, rows = active[leaf == one], tree.leaves[nodes[one]]
            scores = queries[at] @ vectors[rows].T
            scores[own[at][:, None] == ids[rows]] = -np.inf
            scores = np.concatenate([best[at], scores], axis=1)
            names = np.concatenate([who[at], np.broadcast_to(ids[rows], (len(at), len(rows)))], axis=1)
            if repeated:
                by_id = np.lexsort((-scores, names), axis=1)
                scores, names = np.take_along_axis(scores, by_id, 1), np.take_along_axis(names, by_id, 1)
                scores[:, 1:][names[:, 1:] == names[:, :-1]] = -np.inf
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[at], who[at] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return best, who


def _search_shard(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        rows = np.vstack(vectors["vector"].to_numpy()).astype(float)
        best, who = search(BallTree(rows), rows, vectors["id"].to_numpy(), np.vstack(queries["vector"].to_numpy()).astype(float),
                           queries["id"].to_numpy(), queries["floor"].to_numpy(), k)
        at, rank = np.nonzero(np.isfinite(best))
        return pd.DataFrame({"query_id": queries["id"].to_numpy()[at], "vec_id": who[at, rank],
                             "score": best[at, rank].astype("int64")})

    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` ids of largest inner product, all if fewer.

    Both tables have ``id`` (an integer) and ``vector`` (an array of integers, in absolute
    value below 2^20, so that products are exact). Ties go to the smaller id. Vectors with
    the query's own id are no candidates. An id that occurs several times, in either table,
    counts once: its score is the largest that any of its vectors reaches. Only vectors of
    a query's length are compared with it. Vectors that are NULL, empty or hold NULL take no
    part. No queries or no vectors give an empty result.
    """
    sound = "id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    vectors = stored(vectors.select("id", "vector").where(sound).distinct(), "vectors")
    queries = stored(queries.select("id", "vector").where(sound).distinct(), "queries")
    shards = max(1, math.ceil(vectors.count() / SHARD_VECTORS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = ["length", "shard", "block"]
    dealt = vectors.withColumn("length", F.size("vector")).withColumn("shard", deal(shards)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*keys)
    asked = queries.withColumn("length", F.size("vector")).withColumn("home", deal(shards)).withColumn(
        "block", F.pmod(F.xxhash64(F.lit("block"), "id"), F.lit(blocks)).cast("int"))

    def searched(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).cogroup(dealt).applyInPandas(_search_shard(k), "query_id long, vec_id long, score long")

    best = lambda found: found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    first = stored(best(searched(asked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(float("-inf"))))), "first-scores")
    kth = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("kth"))
    rest = asked.join(kth, "id", "left").withColumn("floor", F.coalesce("kth", F.lit(float("-inf")))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best(first.union(searched(rest))).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The 5 best other vectors for each ``every``-th one, components in steps of 1/256."""
    rows = read(spark, data_dir, "embeddings").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))").select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(rows.where(F.col("id") % every == 0), rows)
