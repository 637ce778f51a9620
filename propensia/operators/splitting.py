"""Exact-size, seeded splits and folds.

Rows get a seeded hash; an exact rank by (hash, key) within each class decides
membership. Ranks are computed without one huge window partition: the top
bits of the hash cut each class into buckets of similar size, a small table of
per-bucket counts gives each bucket's offset, and ``row_number`` runs inside
buckets only. Quotas come from per-class counts, a summary of a few rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensia.functions.hashing import HASH_BITS, seeded_hash

RANK_BUCKET_BITS = 12


def exact_rank(df: DataFrame, by: Sequence[str], hash_col: str, key: str, out: str = "_rank",
               bucket_bits: int = RANK_BUCKET_BITS, bucket=None, order: Sequence[str] | None = None) -> DataFrame:
    """0-based rank of each row within ``by`` ordered by (hash, key).

    ``bucket`` and ``order`` rank by other columns instead: ``bucket`` must be
    an int expression that never decreases along ``order``.
    """
    b_expr = bucket if bucket is not None else F.shiftright(F.col(hash_col), HASH_BITS - bucket_bits).cast("int")
    b = df.withColumn("_bucket", b_expr)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*[F.col(c) for c in by] or [F.lit(0)]).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    # At most (groups x buckets) rows: a bounded table, safe to broadcast.
    j = b.join(F.broadcast(offsets), [*by, "_bucket"])
    inner = Window.partitionBy(*by, "_bucket").orderBy(*(order or [hash_col, key]))
    return j.withColumn(out, (F.col("_off") + F.row_number().over(inner) - 1).cast("long")).drop("_bucket", "_off")


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class (a handful of rows reach the driver)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def train_quotas(counts: dict, test_size: float) -> dict:
    """Training rows per class: n_test = ceil(t n); the n - n_test training rows are
    shared in proportion to class size, leftovers to the largest remainders."""
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    exact = {c: n_train * k / n for c, k in counts.items()} if n else {}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = n_train - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), str(c)))[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label: str = "label", test_size: float = 0.3, seed: int = 13,
                     key: str = "row_id", out: str = "split") -> DataFrame:
    """Adds ``split`` ('train' or 'test') with exact per-class sizes."""
    quotas = train_quotas(class_counts(df, label), test_size)
    h = df.withColumn("_h", seeded_hash(seed, "split", key))
    ranked = exact_rank(h, [label], "_h", key)
    q = F.create_map(*[F.lit(x) for c, v in sorted(quotas.items()) for x in (c, v)])
    return ranked.withColumn(out, F.when(F.col("_rank") < q[F.col(label)], "train").otherwise("test")).drop(
        "_h", "_rank")


def stratified_kfold(df: DataFrame, k: int = 5, label: str = "label", seed: int = 13, key: str = "row_id",
                     out: str = "fold") -> DataFrame:
    """Adds ``fold`` in 0..k-1: within each class and overall, sizes differ by at most 1.

    Classes are laid end to end (by label) and rows dealt round-robin by their
    rank, so class i's rank r sits at global position offset_i + r.
    """
    counts = class_counts(df, label)
    offsets, acc = {}, 0
    for c in sorted(counts):
        offsets[c] = acc
        acc += counts[c]
    h = df.withColumn("_h", seeded_hash(seed, "fold", key))
    ranked = exact_rank(h, [label], "_h", key)
    off = F.create_map(*[F.lit(x) for c, v in sorted(offsets.items()) for x in (c, v)])
    return ranked.withColumn(out, F.pmod(off[F.col(label)] + F.col("_rank"), F.lit(k)).cast("int")).drop(
        "_h", "_rank")


def kfold(df: DataFrame, k: int = 5, seed: int = 13, key: str = "row_id", out: str = "fold") -> DataFrame:
    """Adds ``fold`` in 0..k-1 ignoring the class; sizes differ by at most 1."""
    h = df.withColumn("_h", seeded_hash(seed, "kfold", key))
    ranked = exact_rank(h, [], "_h", key)
    return ranked.withColumn(out, F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_h", "_rank")
