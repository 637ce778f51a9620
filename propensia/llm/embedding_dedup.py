"""Near-duplicate embeddings: every pair above a cosine, found by cover trees.

Unit vectors with a cosine above a threshold lie within some reach of each other, so
triangle inequalities can rule out whole balls of vectors at once.

Equal vectors are merged first. A cell of vectors that is too large for one task is split
around some of its own vectors, and again wherever a part is still too large. Two cells are
compared only if their balls come within reach; parts of cells that don't are never looked at.
The task that compares two cells grows a cover tree for each: nested balls whose radii halve
from level to level. Both trees are walked together. A pair of balls out of reach is dropped,
one wholly within reach is linked without looking at its vectors, others are opened.

A task tells for each vector how many it found linked, and one vector of its group: groups
of thousands of near copies don't become millions of pairs. Vectors without any structure
have no balls to tell apart, so each pair of their cells is compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.functions.hashing import seeded_uniform
from propensia.llm.common import read, stored
from propensia.llm.simhash import components

#: Vectors that one cell holds at most.
CELL_VECTORS = 8_000
#: Parts that a cell of twice that size is split into, on average, and centres sent to all tasks at a time.
PARTS, SENT_CENTRES = 8, 4_000
_BLOCK = 512
#: Above the rounding errors of distances between unit vectors.
_SLACK = 1e-6


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.vstack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)  # squares of very large numbers would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class CoverTree:
    """Balls around unit vectors. A ball's children cover it with half its radius; the first has the same
    centre, and no centre lies in an earlier sibling. A ball of one vector has radius 0 and no children."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.children = vectors, []
        centres, radii, self.members = [], [], []
        waiting = [(np.arange(len(vectors)), distances(vectors @ vectors[0]), None)]
        while waiting:
            members, away, parent = waiting.pop()
            node, radius = len(centres), away.max() if len(members) > 1 else 0.0
            if parent is not None:
                self.children[parent].append(node)
            centres.append(members[0]), self.children.append([]), self.members.append(members)
            radii.append(max(radius, _SLACK) if len(members) > 1 else 0.0)
            if len(members) > 1:
                parts = self._halved(members, radius / 2) if radius > _SLACK else [(m, np.zeros(1)) for m in members[:, None]]
                waiting += [(*part, node) for part in parts]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def _halved(self, left: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while len(left):
            away = distances(self.vectors[left[:_BLOCK]] @ self.vectors[left].T)
            free = np.ones(len(left), bool)
            for i in range(len(away)):
                if free[i]:
                    own = np.flatnonzero(free & (away[i] <= radius))
                    free[own] = False
                    yield left[own], away[i, own]
            left = left[free]


class Links:
    """What a walk through two trees finds: how many vectors each is linked with, copies counted, and groups."""

    def __init__(self, copies: np.ndarray):
        self.copies, self.count, self.group = copies, np.zeros(len(copies), np.int64), np.arange(len(copies))

    def pairs(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.count, a, self.copies[b])
        np.add.at(self.count, b, self.copies[a])
        self._join(a, b)

    def within(self, members: np.ndarray) -> None:
        self.count[members] += self.copies[members].sum() - self.copies[members]
        self._join(members[:-1], members[1:])

    def between(self, a: np.ndarray, b: np.ndarray) -> None:
        self.count[a] += self.copies[b].sum()
        self.count[b] += self.copies[a].sum()
        self._join(np.append(a, b[:-1]), np.append(np.full(len(a), b[0]), b[1:]))

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            one, other = self.group[a], self.group[b]
            apart = one != other
            if not apart.any():
                return
            a, b, one, other = a[apart], b[apart], one[apart], other[apart]
            up = np.arange(len(self.group))
            np.minimum.at(up, np.maximum(one, other), np.minimum(one, other))
            while (up != up[up]).any():
                up = up[up]
            self.group = up[self.group]


def walk(x: CoverTree, y: CoverTree, links: Links, cosine: float) -> None:
    """Adds all pairs of a vector in ``x`` and one in ``y`` with at least this cosine. The trees are the same, or
    ``y``'s vectors are numbered after those of ``x``."""
    reach, same, shift = math.sqrt(2 - 2 * cosine), x is y, 0 if x is y else len(x.vectors)
    waiting = [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        opened, right = np.array(x.children[a] or [a]), np.array(y.children[b] or [b])
        for start in range(0, len(opened), _BLOCK):
            left = opened[start:start + _BLOCK]
            cosines = x.vectors[x.centres[left]] @ y.vectors[y.centres[right]].T
            away, balls = distances(cosines), x.radii[left][:, None] + y.radii[right]
            near = away <= balls + reach + _SLACK
            if same and a == b:
                near &= left[:, None] <= right
            single = balls == 0
            i, j = np.nonzero(near & single & (cosines >= cosine))
            p, q = x.centres[left[i]], y.centres[right[j]] + shift
            links.pairs(p[p != q], q[p != q])
            whole = near & ~single & (away + balls <= reach - _SLACK)
            for i, j in np.argwhere(whole).tolist():
                if same and left[i] == right[j]:
                    links.within(x.members[left[i]])
                else:
                    links.between(x.members[left[i]], y.members[right[j]] + shift)
            i, j = np.nonzero(near & ~single & ~whole)
            waiting += zip(left[i].tolist(), right[j].tolist())


def _compared(cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        first = (rows["cell"] == rows["a"]).to_numpy()
        rows = pd.concat([rows[first], rows[~first]])
        links, parts = Links(rows["copies"].to_numpy()), [CoverTree(unit(rows["vector"][:first.sum()]))]
        if not first.all():
            parts.append(CoverTree(unit(rows["vector"][first.sum():])))
        walk(parts[0], parts[-1], links, cosine)
        ids, found = rows["id"].to_numpy(), np.flatnonzero(links.count)
        return pd.DataFrame({"id": ids[found], "n": links.count[found], "other": ids[links.group[found]]})

    return run


def _split(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """``vectors`` with the nearest of their cell's centres as new ``cell``; ``parent`` is the old one."""
    held = {cell: (own["id"].to_numpy(), unit(own["vector"])) for cell, own in centres.toArrow().to_pandas().groupby("cell")}
    sent = vectors.sparkSession.sparkContext.broadcast(held)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(parent=batch["cell"])
            for cell, own in batch.groupby("parent"):
                if cell in sent.value:
                    ids, middle = sent.value[cell]
                    cosines = unit(own["vector"]) @ middle.T
                    batch.loc[own.index, "cell"] = ids[cosines.argmax(1)]
                    batch.loc[own.index, "away"] = distances(cosines.max(1))
            yield batch

    return stored(vectors.drop("parent").mapInPandas(assign, vectors.drop("parent").schema.add("parent", "long")), "cells")


def _apart(x: Column, y: Column) -> Column:
    """The distance of two vectors, scaled to length 1."""
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)
    return F.sqrt(F.greatest(2 - 2 * dot(x, y) / F.sqrt(dot(x, x)) / F.sqrt(dot(y, y)), F.lit(0.0)))


def cells(vectors: DataFrame, cosine: float, cell_vectors: int = CELL_VECTORS) -> tuple[DataFrame, DataFrame]:
    """``vectors`` with a ``cell`` of bounded size, and the pairs (a, b) of cells that can hold links.

    Takes ``cell``, ``id``, ``vector`` and ``away``; a cell is named by the vector at its centre. Only
    vectors that share a cell at first are ever compared.
    """
    pairs = vectors.select(F.col("cell").alias("a"), F.col("cell").alias("b")).distinct()
    step = 0
    while True:
        large = vectors.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_vectors)
        if not (total := large.agg(F.sum("n")).first()[0]):
            return vectors, pairs
        share = min(PARTS / 2 / cell_vectors, SENT_CENTRES / total)
        chosen = vectors.join(large, "cell", "left_semi").where(seeded_uniform(step, "centre", "id") < share)
        vectors, step = _split(vectors, chosen.select("cell", "id", "vector")), step + 1
        balls = stored(vectors.groupBy("parent", "cell").agg(F.max("away").alias("radius")).join(
            vectors.select(F.col("id").alias("cell"), F.col("vector").alias("middle")), "cell"), "balls")
        side = lambda name: balls.select(F.col("parent").alias(name), F.struct("cell", "radius", "middle").alias(f"in_{name}"))
        apart = _apart(F.col("in_a.middle"), F.col("in_b.middle"))
        within = apart <= F.col("in_a.radius") + F.col("in_b.radius") + math.sqrt(2 - 2 * cosine) + _SLACK
        pairs = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(
            ((F.col("a") != F.col("b")) | (F.col("in_a.cell") <= F.col("in_b.cell"))) & (within | F.isnan(apart))).select(
            F.col("in_a.cell").alias("a"), F.col("in_b.cell").alias("b")), "cell-pairs")


def near_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93,
                    cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label and length are linked if their cosine is at least ``cosine``
    (above 0, below 1). ``n_links`` counts the other vectors linked directly, equal ones
    included; ``component_id`` is the smallest key that links lead to; the row that has it is
    kept. Vectors that are NULL, empty, zero or hold NULL, NaN or infinite numbers are linked
    with nothing, nor are those without a label. Rows count one by one, also where keys are
    missing or repeated; a row without a key is kept if none of its component has one. Other
    columns are ignored. An empty table gives an empty result.
    """
    rows = rows.select(F.col(key).alias("_key"), F.col(label).alias("_label"), F.col(vector).alias("_vector"))
    sound = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("_vector", lambda x: x != 0)
    distinct = stored(rows.where(sound & F.col("_label").isNotNull()).groupBy("_label", "_vector").agg(
        F.min("_key").alias("_least"), F.count(F.lit(1)).alias("copies")).withColumn("id", F.monotonically_increasing_id()), "vectors")
    kinds = distinct.groupBy("_label", F.size("_vector").alias("_length")).agg(F.min("id").alias("cell"))
    start = distinct.withColumn("_length", F.size("_vector")).join(kinds, ["_label", "_length"]).select(
        "cell", "id", "copies", F.col("_vector").alias("vector"), F.lit(2.0).alias("away"))
    dealt, pairs = cells(start, cosine, cell_vectors)
    sides = pairs.withColumn("cell", F.explode(F.array_distinct(F.array("a", "b"))))
    found = stored(sides.join(dealt.select("cell", "id", "copies", "vector"), "cell").groupBy("a", "b").applyInPandas(
        _compared(cosine), "id long, n long, other long"), "links")

    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counted = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = stored(distinct.join(counted, "id", "left").join(groups, "id", "left").select(
        "_label", "_vector", "_least", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
        F.coalesce("component", "id").alias("component")), "components")
    least = named.groupBy("component").agg(F.min("_least").alias("_least"))
    named = stored(named.drop("_least").join(least, "component").drop("component"), "components")
    return rows.join(named.withColumn("_found", F.lit(True)), ["_label", "_vector"], "left").select(
        F.col("_key").alias(key), F.coalesce("n", F.lit(0)).alias("n_links"),
        F.when(F.col("_found"), F.col("_least")).otherwise(F.col("_key")).alias("component_id")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label with a cosine of at least 0.93."""
    return near_duplicates(read(spark, data_dir, "embeddings"))
