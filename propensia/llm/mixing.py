"""Mixing sources to target weights.

Documents are summed up by the set of sources they belong to. A small min-cost flow
then routes the words of each such pattern to the quotas of its sources. A pattern can
give its words several times; each further time costs more than the one before, so
documents are repeated only where a quota can't be met otherwise, and evenly. Last,
seeded documents are chosen until each pattern's words are reached.

Only one row per pattern reaches the driver: combinations of sources that occur, not documents.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.llm.common import numbered, read, stored, word_count

Pattern = tuple[str | None, ...]


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                   most: float = 3.0) -> dict[str | None, float]:
    """``total`` shared out by weight; no source gets more than ``most`` times its size,
    and what it can't take is shared among the others, by weight again."""
    targets = {s: 0.0 for s in sizes}
    open_, left = {s for s in sizes if sizes[s] > 0 and weights[s] > 0}, float(total)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route_words(patterns: dict[Pattern, int], targets: dict[str | None, float], repeats: int = 3) -> dict[Pattern, int]:
    """Words to take from each pattern: a min-cost flow from patterns to source quotas.

    The n-th use of a pattern's words costs n - 1 a word. Successive cheapest paths
    give the largest total, and of those the one that repeats least.
    """
    names = list(patterns)
    sources = sorted(targets, key=lambda s: (s is None, s or ""))
    start, end, node = 0, 1, {("p", p): i + 2 for i, p in enumerate(names)}
    node |= {("s", s): len(node) + 2 + i for i, s in enumerate(sources)}
    to, room, cost, arcs = [], [], [], [[] for _ in range(len(node) + 2)]

    def link(a: int, b: int, capacity: int, price: int) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            arcs[x].append(len(to))
            to.append(y), room.append(c), cost.append(p)

    for p in names:
        for n in range(repeats):
            link(start, node["p", p], patterns[p], n)
        for s in p:
            link(node["p", p], node["s", s], repeats * patterns[p], 0)
    for s in sources:
        link(node["s", s], end, round(targets[s]), 0)

    height = [0] * len(arcs)  # keeps reduced costs from falling below zero
    while True:
        far, via, queue = [math.inf] * len(arcs), [-1] * len(arcs), [(0, start)]
        far[start] = 0
        while queue:
            d, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for e in arcs[a]:
                step = d + cost[e] + height[a] - height[to[e]]
                if room[e] > 0 and step < far[to[e]]:
                    far[to[e]], via[to[e]] = step, e
                    heapq.heappush(queue, (step, to[e]))
        if far[end] == math.inf:
            break
        height = [h + min(f, far[end]) for h, f in zip(height, far)]
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = to[via[at] ^ 1]
        flow = min(room[e] for e in path)
        for e in path:
            room[e] -= flow
            room[e ^ 1] += flow
    return {p: sum(room[e ^ 1] for e in arcs[node["p", p]] if e % 2 == 0) for p in names}


def _fill(bucket: pd.DataFrame) -> pd.DataFrame:
    """Takes documents in seeded order, passing over those that no longer fit; then the
    smallest one left, if that brings the sum nearer."""
    bucket, left, more = bucket.sort_values(["_order", "_size", "_key"]), bucket["_need"].max(), []
    for size in bucket["_size"]:
        more.append(int(0 < size <= left))
        left -= size * more[-1]
    size, at = min(((s, i) for i, s in enumerate(bucket["_size"]) if s and not more[i]), default=(0, 0))
    more[at] += int(0 < size < 2 * left)
    return bucket.assign(_more=more)[["_key", "_size", "_pattern", "_more"]]


def mix(docs: DataFrame, weights, key: str = "doc_id", sources: str = "sources", size: str = "size", share: float = 1.0,
        most: int = 3, seed: int = 17, order: str | None = None) -> DataFrame:
    """One row per document: ``key``, ``size``, ``source_size``, ``target``, ``taken``.

    ``sources`` is an array of the sources a document belongs to (NULL is a source
    too), ``size`` its number of words. ``weights`` gets the sources in order of their
    code points, NULL last, and returns their weights. ``share`` of all words is shared
    out. ``taken`` is a multiple of the document's size, up to ``most``; documents stay
    whole, so a source's sum misses its target by up to half a short document.
    ``source_size`` and ``target`` sum over the document's sources. The same input and
    seed give the same mix, however the rows are partitioned.

    Empty texts take part with size 0. Documents without any source aren't taken. Each row
    is decided on its own, also where keys are missing or repeated; the column ``order``, by
    default a hash of key and size, should then tell rows apart, as the seed shuffles rows by
    it. An empty table gives an empty result.
    """
    own = F.array_sort(F.array_distinct(sources))
    docs = stored(docs.select(F.col(key).alias("_key"), F.coalesce(own, F.array().cast("array<string>")).alias("_sources"),
                              F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("_size"),
                              (F.col(order) if order else F.xxhash64(key, size)).alias("_order")), "document-sizes")
    found = docs.groupBy("_sources").agg(F.sum("_size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    patterns = {tuple(r["_sources"]): r["words"] for r in found}
    sizes: dict[str | None, int] = {}
    for pattern, words in patterns.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + words
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = capped_targets(sizes, dict(zip(ordered, weights(ordered))), share * sum(patterns.values()), most)
    routed = route_words({p: w for p, w in patterns.items() if p and w}, targets, most)

    # A pattern's documents are dealt into buckets, about as many as the square root of
    # their number. Buckets are taken whole, in order; in the last, documents one by one.
    plan = docs.sparkSession.createDataFrame(
        [(i, r["_sources"], *divmod(routed.get(tuple(r["_sources"]), 0), r["words"] or 1), math.ceil(math.sqrt(r["n"]) / 2),
          sum(sizes[s] for s in r["_sources"]), float(sum(targets[s] for s in r["_sources"]))) for i, r in enumerate(found)],
        "_pattern int, _sources array<string>, _times long, _rest long, _buckets long, _source_size long, _target double")
    dealt = docs.join(F.broadcast(plan), "_sources").withColumn("_order", F.xxhash64(F.lit(seed), "_order")).withColumn(
        "_bucket", F.pmod("_order", "_buckets"))
    upto = Window.partitionBy("_pattern").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cut = dealt.where("_rest > 0").groupBy("_pattern", "_rest", "_bucket").agg(F.sum("_size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(upto), F.lit(0))).where("before < _rest and _rest <= before + words").select(
        "_pattern", F.col("_bucket").alias("_cut"), (F.col("_rest") - F.col("before")).alias("_need"))
    dealt = dealt.select("_key", "_size", "_pattern", "_order", "_bucket").join(F.broadcast(cut), "_pattern", "left")
    whole = dealt.where("_cut is null or _bucket != _cut").select(
        "_key", "_size", "_pattern", F.coalesce(F.col("_bucket") < F.col("_cut"), F.lit(False)).cast("long").alias("_more"))
    last = dealt.where("_bucket = _cut").groupBy("_pattern").applyInPandas(
        _fill, whole.schema)
    return whole.union(last).join(F.broadcast(plan), "_pattern").select(
        F.col("_key").alias(key), F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * (F.col("_times") + F.col("_more"))).alias("taken"))


def cycled(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating."""
    return [1.0 + i % 3 for i in range(len(sources))]


def _measured(docs: DataFrame, key: str) -> DataFrame:
    """What the mix needs of each document; ``content`` tells apart those that share an id or have none."""
    return docs.select(key, F.array("source").alias("sources"), word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "text").alias("content"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source, with weights 1, 2, 3, repeating."""
    return mix(_measured(read(spark, data_dir, "documents"), "doc_id"), cycled, order="content")


def resampled(docs: DataFrame, weights=cycled, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: rows that aren't taken go, rows taken n times come n times."""
    rows = numbered(docs)
    taken = mix(_measured(rows, "_row"), weights, "_row", seed=seed, order="content").where("taken > 0").select(
        "_row", (F.col("taken") / F.col("size")).cast("int").alias("_times"))
    return rows.join(taken, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_row", "_times", "_copy")
