"""What logged scores are worth: observed rates at each score, and gains from calling the best-scored first."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensia.operators.metrics import running_sums
from propensia.operators.splitting import exact_rank
from propensia.session import stored

#: Distinct scores that one task pools at a time, and how many tasks' pools the next step brings together.
CHUNK_SCORES = 50_000
MERGED_CHUNKS = 64


def pool_violators(first: list[int], n: list[int], positives: list[int]) -> list[tuple[int, int, int]]:
    """Adjacent groups (first position, rows, positives), merged until the share of positives rises throughout."""
    pools: list[tuple[int, int, int]] = []
    for start, rows, hits in zip(first, n, positives):
        while pools and pools[-1][2] * rows >= hits * pools[-1][1]:
            start, rows, hits = pools[-1][0], pools[-1][1] + rows, pools[-1][2] + hits
            pools.pop()
        pools.append((start, rows, hits))
    return pools


def isotonic_rates(df: DataFrame, by: str, label: str = "label", score: str = "proba") -> DataFrame:
    """Per group and distinct score: ``n``, ``positives`` and ``calibrated``, the least-squares fit
    of the label that never falls as the score rises. NULL and NaN scores are left out.

    Violators may be pooled in any order, so chunks of neighbouring scores are pooled
    first, then the few pools that remain of many chunks together.
    """
    counts = df.where(F.col(score).isNotNull() & ~F.isnan(score)).groupBy(by, F.col(score).alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("positives"), F.lit(1).alias("one"))
    points = stored(running_sums(counts, [by], ["one"], descending=False).select(
        by, "s", "n", "positives", F.col("cum_one").cast("long").alias("first"),
        F.floor(F.col("cum_one") / CHUNK_SCORES).alias("chunk")), "score-counts")

    def pooled(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first")
        found = pool_violators(*(group[c].tolist() for c in ("first", "n", "positives")))
        return pd.DataFrame(found, columns=["first", "n", "positives"]).assign(**{by: group[by].iloc[0], "chunk": group["chunk"].iloc[0]})

    schema = points.select("first", "n", "positives", by, "chunk").schema
    pools = points
    for _ in range(3):
        pools = pools.groupBy(by, "chunk").applyInPandas(pooled, schema).withColumn("chunk", F.floor(F.col("chunk") / MERGED_CHUNKS))
    pools = stored(pools.withColumn("chunk", F.lit(0).cast("long")).groupBy(by, "chunk").applyInPandas(pooled, schema), "score-pools")

    # Each chunk of scores meets the pools that reach into it.
    after = F.lead("first").over(Window.partitionBy(by).orderBy("first"))
    last = points.groupBy(by).agg(F.max("chunk").alias("last_chunk"))
    reaching = pools.withColumn("until", after - 1).join(last, by).select(
        by, "first", (F.col("positives") / F.col("n")).alias("rate"), F.explode(F.sequence(
            F.floor(F.col("first") / CHUNK_SCORES), F.coalesce(F.floor(F.col("until") / CHUNK_SCORES), "last_chunk"))).alias("chunk"))

    def rated(scores: pd.DataFrame, pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("first")
        at = np.searchsorted(pools["first"].to_numpy(), scores["first"].to_numpy(), side="right") - 1
        return scores[[by, "s", "n", "positives"]].assign(calibrated=pools["rate"].to_numpy()[at])

    return points.groupBy(by, "chunk").cogroup(reaching.groupBy(by, "chunk")).applyInPandas(
        rated, points.select(by, "s", "n", "positives", F.lit(0.0).alias("calibrated")).schema).withColumnRenamed("s", score)


def _tenth(position: Column, n: Column) -> Column:
    """10 position / n, rounded up."""
    return F.floor((position * 10 + n - 1) / n).cast("int")


def gains_by_decile(df: DataFrame, by: Sequence[str], key: str = "score_id", label: str = "label", score: str = "proba") -> DataFrame:
    """Per group and tenth of its rows, best scores first: ``contacts``, ``positives``, cumulative ``gain`` and ``lift``.

    Ties go to the smaller key. Rows that share a score are counted together; only the
    few scores that a border between tenths cuts through have their rows ranked.
    """
    scored = df.where(F.col(score).isNotNull() & ~F.isnan(score)).select(*by, key, F.col(label).alias("y"), F.col(score).alias("s"))
    counts = scored.groupBy(*by, "s").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("pos"),
                                          F.min(key).alias("low"), F.max(key).alias("high"))
    totals = counts.groupBy(*by).agg(F.sum("n").alias("all"), F.sum("pos").alias("all_pos"))
    placed = stored(running_sums(counts, by, ["n"], descending=True).join(totals, list(by)).withColumn(
        "before", F.col("cum_n") - F.col("n")).withColumn("decile", _tenth(F.col("before") + 1, F.col("all"))).withColumn(
        "until", _tenth(F.col("cum_n"), F.col("all"))), "score-places")

    whole = placed.where("decile = until").select(*by, "decile", "n", "pos")
    cut = placed.where("decile < until").select(*by, "s", "low", "high", "before", "all")
    part = F.floor((F.col(key) - F.col("low")) / (F.col("high") - F.col("low") + 1) * 4096).cast("int")
    ranked = exact_rank(scored.join(F.broadcast(cut), [*by, "s"]), [*by, "s"], "", key, bucket=part, order=[key])
    single = ranked.select(*by, _tenth(F.col("before") + F.col("_rank") + 1, F.col("all")).alias("decile"),
                           F.lit(1).cast("long").alias("n"), (F.col("y") == 1).cast("long").alias("pos"))
    tenths = whole.union(single).groupBy(*by, "decile").agg(F.sum("n").alias("contacts"), F.sum("pos").alias("positives"))
    upto = Window.partitionBy(*by).orderBy("decile")
    reached, called = F.sum("positives").over(upto), F.sum("contacts").over(upto)
    return tenths.join(totals, list(by)).select(
        *by, "decile", "contacts", "positives", F.try_divide(reached.cast("double"), F.col("all_pos")).alias("gain"),
        F.try_divide(reached.cast("double") * F.col("all"), called.cast("double") * F.col("all_pos")).alias("lift"))
