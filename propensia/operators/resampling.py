"""Class rebalancing: random over- and undersampling and class weights.

Sizes are exact and draws are seeded hashes. Copies are drawn by generating
``n_new`` draw ids with ``spark.range`` (distributed), hashing each to a rank
of the minority class and joining on that rank: uniform draws spread evenly
over the join keys, so no task receives a hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensia.functions.hashing import seeded_hash, seeded_uniform
from propensia.operators.splitting import class_counts, exact_rank


def parse_ratio(ratio) -> float:
    return 1.0 if ratio == "auto" else float(ratio)


def minority_majority(counts: dict) -> tuple:
    """(minority label, majority label); ties go to the larger label as minority."""
    ordered = sorted(counts.items(), key=lambda kv: (kv[1], -kv[0]))
    return ordered[0][0], ordered[-1][0]


def oversample_count(n_min: int, n_maj: int, ratio: float) -> int:
    m = math.floor(ratio * n_maj - n_min)
    if m < 0:
        raise ValueError(f"ratio {ratio} would need rows removed (minority {n_min}, majority {n_maj})")
    return m


def _draws(df: DataFrame, n_draws: int, n_pool: int, seed: int, purpose: str) -> DataFrame:
    spark = df.sparkSession
    return spark.range(n_draws).select(
        F.col("id").alias("_draw"),
        F.floor(seeded_uniform(seed, purpose, F.col("id")) * n_pool).cast("long").alias("_rank"),
    )


def _ranked(df: DataFrame, key: str, seed: int, purpose: str) -> DataFrame:
    h = df.withColumn("_h", seeded_hash(seed, purpose, key))
    return exact_rank(h, [], "_h", key).drop("_h")


def random_oversample(df: DataFrame, label: str = "label", ratio=0.4, seed: int = 13,
                      key: str = "row_id") -> DataFrame:
    """All rows once (synthetic false, source_id = key) plus floor(r n_maj - n_min)
    copies of minority rows drawn with replacement, each with a fresh key."""
    counts = class_counts(df, label)
    if len(counts) < 2:
        return df.withColumns({"source_id": F.col(key), "synthetic": F.lit(False)})
    minority, majority = minority_majority(counts)
    m = oversample_count(counts[minority], counts[majority], parse_ratio(ratio))
    base = df.withColumns({"source_id": F.col(key), "synthetic": F.lit(False)})
    if m == 0:
        return base
    max_key = df.agg(F.max(key)).first()[0]
    pool = _ranked(df.where(F.col(label) == minority), key, seed, "oversample_rank")
    draws = _draws(df, m, counts[minority], seed, "oversample")
    copies = draws.join(pool, "_rank").select(
        *[F.col(c) for c in df.columns if c != key],
        (F.lit(max_key) + 1 + F.col("_draw")).alias(key), F.col(key).alias("source_id"),
        F.lit(True).alias("synthetic"),
    )
    return base.unionByName(copies)


def random_undersample(df: DataFrame, label: str = "label", ratio=0.4, replacement: bool = False,
                       seed: int = 13, key: str = "row_id") -> DataFrame:
    """Every minority row once and exactly floor(n_min / r) majority rows; ``draw``
    numbers repeated draws of the same key from 1."""
    counts = class_counts(df, label)
    if len(counts) < 2:
        return df.withColumn("draw", F.lit(1))
    minority, majority = minority_majority(counts)
    q = math.floor(counts[minority] / parse_ratio(ratio))
    if q > counts[majority]:
        raise ValueError(f"ratio {ratio} would need majority rows added ({q} > {counts[majority]})")
    mino = df.where(F.col(label) == minority).withColumn("draw", F.lit(1))
    pool = _ranked(df.where(F.col(label) == majority), key, seed, "undersample_rank")
    if not replacement:
        kept = pool.where(F.col("_rank") < q).drop("_rank").withColumn("draw", F.lit(1))
        return mino.unionByName(kept)
    draws = _draws(df, q, counts[majority], seed, "undersample")
    picked = draws.join(pool, "_rank")
    numbered = picked.withColumn("draw", F.row_number().over(Window.partitionBy(key).orderBy("_draw")))
    return mino.unionByName(numbered.drop("_rank", "_draw"))


def balanced_class_weights(df: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """weight = n / (n_classes * n_class), from per-class counts."""
    counts = class_counts(df, label)
    n, k = sum(counts.values()), len(counts)
    weights = {c: n / (k * v) for c, v in counts.items()}
    m = F.create_map(*[F.lit(x) for c, w in sorted(weights.items()) for x in (c, float(w))])
    return df.withColumn(out, m[F.col(label)])
