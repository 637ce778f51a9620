"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents whose fingerprints differ in few bits are linked, and linked documents form
a component, however long the chain between them.

Equal fingerprints are merged first. The 64 bits are then cut into blocks, two more
than the bits that may differ, so linked fingerprints always agree in two blocks at
least. Each choice of two blocks and their content is a shard: fingerprints that can be
linked meet in one, and a shard stays small even among billions. The task that owns a
shard grows its BK-tree, in which a child's key is its integer Hamming distance to its
parent, and follows only edges within the radius. Trees aren't sent around, as their
size grows with the corpus. From a shard come the links that span its groups, not
all pairs. The components are found by passing the smallest id along the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.common import numbered, one_of_each, read, stored

SEED = 42
#: Shingles whose bits are counted at a time; bounds the memory that a very long text takes.
_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 4) -> int:
    """The 64-bit SimHash of a whole text, as a signed integer.

    A-Z are lower-cased, words are what ASCII white space separates, and every run of
    ``words`` words counts, repeats included; a shorter text counts as one run, and an
    empty one has fingerprint 0. A bit is set if it is set in over half of the hashes.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    line, lengths = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts, words = ends - lengths, min(words, len(found))
    hashed, counts, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(found) - words + 1
    for i in range(0, n, _BLOCK):
        to = min(i + _BLOCK, n)
        part = np.array([hashed(line[a:b], SEED) for a, b in
                         zip(starts[i:to].tolist(), ends[i + words - 1:to + words - 1].tolist())], np.uint64)
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


class BkTree:
    """Distinct fingerprints by Hamming distance, grouped by links as they are added.

    A node's children are keyed by their distance to it; a search follows only the keys
    that can lead to a fingerprint within the radius. It passes over branches that
    wholly belong to the group the new fingerprint has already joined, so a crowd of
    near copies costs little more than its number.
    """

    def __init__(self, radius: int):
        self.radius, self.root = radius, None
        self.children: dict[int, dict[int, int]] = {}
        self.up: dict[int, int] = {}
        #: A member of the one group that a node's whole branch belongs to, or None.
        self.only: dict[int, int | None] = {}

    def group(self, value: int) -> int:
        up = self.up
        while up[value] != value:
            up[value] = value = up[up[value]]
        return value

    def _link(self, value: int) -> None:
        stack = [self.root]
        while stack:
            node = stack.pop()
            if (one := self.only[node]) is not None and self.group(one) == self.group(value):
                continue
            distance = (node ^ value).bit_count()
            if distance <= self.radius:
                self.up[self.group(value)] = self.group(node)
            stack += [child for edge, child in self.children[node].items() if abs(edge - distance) <= self.radius]

    def add(self, value: int) -> None:
        self.up[value] = self.only[value] = value
        self.children[value] = {}
        if self.root is None:
            self.root = value
            return
        self._link(value)
        node = self.root
        while True:
            if (one := self.only[node]) is not None and self.group(one) != self.group(value):
                self.only[node] = None
            edge = (node ^ value).bit_count()
            if edge not in self.children[node]:
                self.children[node][edge] = value
                return
            node = self.children[node][edge]


def _spanning_links(radius: int):
    def links(values: list[int], ids: list[int]) -> Iterator[tuple[int, int]]:
        """Each fingerprint's id with the smallest id of its group in the shard."""
        tree, least = BkTree(radius), {}
        for v in values:
            tree.add(v)
        for v, i in zip(values, ids):
            g = tree.group(v)
            least[g] = min(i, least.get(g, i))
        for v, i in zip(values, ids):
            if least[tree.group(v)] != i:
                yield i, least[tree.group(v)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Reads rows sorted by shard, so a shard may go on in the next batch."""
        shard, values, ids = None, [], []
        for batch in batches:
            found = []
            for key, value, i in zip(batch["shard"].tolist(), batch["print"].tolist(), batch["id"].tolist()):
                if key != shard:
                    if len(values) > 1:
                        found += links(values, ids)
                    shard, values, ids = key, [], []
                values.append(value & 0xFFFFFFFFFFFFFFFF)
                ids.append(i)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        if len(values) > 1:
            yield pd.DataFrame(links(values, ids), columns=["a", "b"], dtype="int64")

    return run


def shards(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` once for each two blocks of its bits, ``shard`` telling which blocks and what they hold."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    pairs = [m | n for m, n in combinations(masks, 2)]
    held = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for i, m in enumerate(pairs)]
    return prints.select("id", "print", F.explode(F.array(*held)).alias("shard"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Each round gives every id the smallest label among its neighbours, then the label of
    that label, so chains shorten by more than half. Rounds end when none changes.
    """
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels")
    while True:
        heard = links.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = stored(labels.join(heard, F.col("a") == F.col("id")).select(
            "id", F.col("component").alias("old"), F.least("component", "heard").alias("component")), "labels")
        further = nearer.select(F.col("id").alias("component"), F.col("component").alias("further"))
        jumped = stored(nearer.join(further, "component").select("id", "old", F.col("further").alias("component")), "labels")
        if jumped.where("old != component").isEmpty():
            return jumped.select("id", "component")
        labels = jumped.select("id", "component")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``key``, ``print`` (64 bits, signed) and ``component_id``,
    the smallest key among the documents it can reach by links.

    Fingerprints that differ in ``radius`` bits or fewer are linked. NULL and empty texts
    have fingerprint 0 and are linked like any other. Keys are integers; a row without one
    gets no component of its own but its group's. An empty table gives an empty result.
    """
    hashed = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, words) for t in texts], dtype="int64"), "long")
    prints = stored(docs.select(F.col(key).alias("id"), hashed(F.col(text)).alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("id")), "fingerprints")
    sharded = shards(distinct.where("id is not null"), radius).repartition("shard").sortWithinPartitions("shard")
    found = components(sharded.select("shard", "print", "id").mapInPandas(_spanning_links(radius), "a long, b long"))
    named = stored(distinct.join(found, "id", "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "id").alias("component_id")), "components")
    return prints.join(named, F.col("print") == F.col("_print")).select(F.col("id").alias(key), "print", "component_id")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, in hex, and component, for runs of 4 words and up to 4 differing bits."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each component: the one with the smallest id.

    Rows count one by one, also where ids are missing or repeated.
    """
    rows = numbered(docs)
    found = near_duplicates(rows.select("_row", "text"), "_row").select("_row", "component_id")
    return one_of_each(rows, found.join(rows.select("_row", "doc_id"), "_row"), "component_id", "doc_id")
