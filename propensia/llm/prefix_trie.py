"""Conversations as a trie: what they share at their beginning is one node, stored and computed once.

A node stands for a distinct sequence of first turns. For caches and packed training batches
each node tells how many conversations go through it, and what sharing saves below it.

A turn is reduced to a digest before anything is shuffled, and a conversation to the chain of
digests of its beginnings, which name the nodes. Equal conversations are merged before their
nodes are counted, so a very common one weighs no more than others.

Sums over subtrees come from a centroid decomposition. Parts of the trie that fit into a
task are cut off and summed there; the rest, with their totals added where they hung, is the
next, much smaller trie. Within a task, each component is split at its centroid, below which
lies at most half of it; the total from there down is added to all nodes from the centroid up
to the component's top. So a chain of thousands of turns takes no more steps than a bush.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.llm.common import stored, word_count

#: Nodes that are summed in one task, about.
PART_NODES = 50_000
#: Ids of conversations that are spelled in one piece.
PIECE_IDS = 1 << 16


def subtree_sums(parents: np.ndarray, depths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node, its row of ``values`` summed over itself and all nodes below it. Parents are
    positions, -1 above a top."""
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)
    n, sums, joined = len(parents), np.zeros_like(values), parents >= 0
    left = np.ones(n, bool)
    while left.any():
        levels = [level[left[level]] for level in levels]
        hanging = [level[joined[level]] for level in levels]
        size, top = left.astype(np.int64), np.arange(n)
        for own in reversed(hanging):
            np.add.at(size, parents[own], size[own])
        for own in hanging:
            top[own] = top[parents[own]]
        heavy = left & (2 * size >= size[top])
        centroid = heavy.copy()
        centroid[parents[heavy & joined]] = False

        over, total = np.where(centroid, np.arange(n), -1), np.zeros_like(values)
        for own in hanging:
            over[own] = np.where(centroid[own], own, over[parents[own]])
        below = np.flatnonzero(left & (over >= 0))
        np.add.at(total, over[below], values[below])
        path = centroid.copy()
        for own in reversed(hanging):
            up = own[path[own]]
            path[parents[up]], total[parents[up]] = True, total[up]
        sums[path] += total[path]

        left &= ~centroid
        joined &= left & left[parents]
    return sums


def _sum_part(rows: pd.DataFrame) -> pd.DataFrame:
    place = pd.Series(np.arange(len(rows)), index=rows["node"])
    parents = place.reindex(rows["parent"]).fillna(-1).to_numpy(np.int64)
    sums = subtree_sums(parents, rows["depth"].to_numpy(), rows[["n_leaves", "saved_tokens"]].to_numpy(np.int64))
    return rows[["node", "parent"]].assign(top=parents < 0, n_leaves=sums[:, 0], saved_tokens=sums[:, 1])


def rolled_up(nodes: DataFrame, paths: DataFrame, part_nodes: int = PART_NODES) -> DataFrame:
    """(node, n_leaves, saved_tokens) summed over subtrees.

    ``nodes`` has node, parent, depth and the two values; ``paths`` has ``nodes``, arrays from
    the top down that hold every node.
    """
    nodes, done = nodes.select("node", "parent", "depth", "n_leaves", "saved_tokens"), None
    while True:
        paths = paths.withColumn("path", F.element_at("nodes", -1))
        passed = paths.select("path", F.size("nodes").alias("length"), F.posexplode("nodes").alias("depth", "node"))
        #: No subtree has more nodes than the paths through its top have from there on.
        large = stored(passed.groupBy("node").agg(F.sum(F.col("length") - F.col("depth")).alias("most")).where(
            F.col("most") > part_nodes).select("node"), "large-subtrees")
        cut = stored(paths.join(passed.join(large, "node", "left_semi").groupBy("path").agg(F.count(F.lit(1)).alias("above")),
                                "path", "left").withColumn("above", F.coalesce("above", F.lit(0)).cast("int")), "cut-paths")
        parts = max(1, math.ceil(nodes.count() / part_nodes))
        part = cut.where(F.col("above") < F.size("nodes")).select(
            F.pmod(F.xxhash64(F.get("nodes", F.col("above"))), F.lit(parts)).alias("part"),
            F.explode(F.slice("nodes", F.col("above") + 1, F.size("nodes"))).alias("node")).distinct()
        summed = stored(nodes.join(part, "node").groupBy("part").applyInPandas(
            _sum_part, "node binary, parent binary, top boolean, n_leaves long, saved_tokens long"), "summed-parts")
        found = summed.select("node", "n_leaves", "saved_tokens")
        done = found if done is None else done.union(found)
        if large.isEmpty():
            return done
        hung = summed.where("top").groupBy(F.col("parent").alias("node")).agg(
            F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
        nodes = stored(nodes.join(large, "node", "left_semi").join(hung, "node", "left").select(
            "node", "parent", "depth", (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens")), "upper-nodes")
        ends = nodes.join(nodes.select(F.col("parent").alias("node")), "node", "left_anti").select("node")
        paths = stored(cut.where("above > 0").select(F.slice("nodes", 1, F.col("above")).alias("nodes")).withColumn(
            "node", F.element_at("nodes", -1)).join(ends, "node", "left_semi").groupBy("node").agg(
            F.first("nodes").alias("nodes")).select("nodes"), "upper-paths")


def _beginnings(turns: pd.Series) -> pd.Series:
    """For each conversation the digests of its beginnings, from none of its turns to all."""
    def chain(digests) -> list[bytes]:
        found = [b""]
        for digest in digests:
            found.append(hashlib.sha256(found[-1] + digest).digest())
        return found

    return pd.Series([chain(t) for t in turns], dtype=object)


def _spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per node of its pieces of ids, which come in order and are never held together."""
    node, digest, begun = None, None, False
    for batch in batches:
        out = []
        for key, ids in zip(batch["node"], batch["ids"]):
            if digest is None or key != node:
                if digest is not None:
                    out.append((node, digest.hexdigest()))
                node, digest, begun = key, hashlib.sha256(), False
            if ids:
                digest.update((b"," if begun else b"") + ids.encode())
                begun = True
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text", part_nodes: int = PART_NODES) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the empty one included.

    ``conv_id`` is the smallest conversation that starts so, ``n_convs`` their number;
    ``depth`` counts the turns, ``parent_conv_id`` belongs to the sequence without the last one.
    ``n_children`` counts the sequences that are one turn longer and ``n_leaves`` those from here
    on that nothing continues. ``saved_tokens`` is the number of words not processed again if
    all turns from here on are processed once for each node. ``ends_sha256`` digests the ids,
    in order and with commas, of the conversations that end here.

    ``ids`` may name conversations, in a column like ``turns`` has, that have no turns. Turns are
    ordered by number, NULL first; those that share a number are all kept, in an order that
    depends on role and text alone. NULL roles and texts count as empty. Rows without a
    conversation id form one conversation, which counts but isn't named. Other columns are
    ignored. Without conversations the result is empty. A conversation's digests, not its
    texts, must fit into one row.
    """
    role_text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    said = turns.select(F.col(conversation).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.unhex(F.sha2(F.concat(F.octet_length(role_text[0]).cast("string"), F.lit(":"), *role_text), 256)).alias("digest"),
        word_count(role_text[1]).alias("words")).alias("turn"))
    if ids is not None:
        said = said.unionByName(ids.select(F.col(conversation).alias("conv_id")).withColumn("turn", F.lit(None).cast(said.schema["turn"].dataType)))
    listed = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    beginnings = F.pandas_udf(_beginnings, "array<binary>")
    whole = stored(listed.select("conv_id", "turns.words", beginnings("turns.digest").alias("nodes")).withColumn(
        "end", F.element_at("nodes", -1)), "conversations")

    distinct = stored(whole.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"),
                                               F.first("words").alias("words"), F.first("nodes").alias("nodes")), "distinct-conversations")
    passed = distinct.select("conv_id", "n", "words", "nodes", F.posexplode("nodes").alias("depth", "node"))
    nodes = stored(passed.select(
        "node", "depth", "conv_id", "n", F.when(F.col("depth") > 0, F.get("nodes", F.col("depth") - 1)).alias("parent"),
        F.when(F.col("depth") > 0, F.get("words", F.col("depth") - 1)).otherwise(0).alias("words")).groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs")), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    values = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    sums = rolled_up(values, distinct.select("nodes"), part_nodes)

    pieces = whole.groupBy(F.col("end").alias("node"), F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    ends = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInPandas(
        _spelled, "node binary, ends_sha256 string")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(ends, "node", "left").join(above, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
