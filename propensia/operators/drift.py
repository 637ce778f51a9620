"""How far new rows have moved from the rows that a model learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.operators.metrics import running_sums


def _counts(df: DataFrame, columns: Sequence[str], kind: str, side: str) -> DataFrame:
    """Rows per (feature, value) on one side; NULL is a value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("s")) for c in columns]))
    other = "old" if side == "new" else "new"
    return df.select(pairs.alias("p")).groupBy("p.feature", "p.s").agg(F.count(F.lit(1)).alias(side)).withColumn(
        other, F.lit(0).cast("long"))


def _both(old: DataFrame, new: DataFrame, columns: Sequence[str], kind: str) -> tuple[DataFrame, DataFrame]:
    """Counts of both sides per value, and per feature."""
    counts = _counts(old, columns, kind, "old").unionByName(_counts(new, columns, kind, "new")).groupBy("feature", "s").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    known = F.col("s").isNotNull()
    totals = counts.groupBy("feature").agg(*[x for side in ("old", "new") for x in (
        F.sum(side).alias(f"{side}_rows"), F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"{side}_known"))])
    return counts.where(known), totals


def feature_drift(old: DataFrame, new: DataFrame, text: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """One row per feature: shares of NULLs, ``distance`` between the two distributions, ``unseen_share``.

    The distance is the total variation for text and the largest gap between the
    cumulative shares for numbers, 0 to 1; NULL when a side has no value.
    """
    share = lambda side, c: F.try_divide(F.col(c).cast("double"), F.col(f"{side}_known"))
    levels, level_totals = _both(old, new, text, "string")
    moved = levels.join(F.broadcast(level_totals), "feature").groupBy("feature").agg(
        (F.sum(F.abs(share("old", "old") - share("new", "new"))) / 2).alias("distance"),
        F.coalesce(F.sum(F.when(F.col("old") == 0, share("new", "new"))), F.lit(0.0)).alias("unseen_share"))
    values, value_totals = _both(old, new, numbers, "double")
    # Rises with the value, and spreads values of any size over some thousand buckets.
    bucket = F.floor(F.signum("s") * F.log2(1 + F.abs("s")) * 64).cast("int")
    gaps = running_sums(values, ["feature"], ["old", "new"], descending=False, bucket=bucket).join(
        F.broadcast(value_totals), "feature").groupBy("feature").agg(
        F.max(F.abs(share("old", "cum_old") - share("new", "cum_new"))).alias("distance"),
        F.lit(None).cast("double").alias("unseen_share"))
    both = (F.col("old_known") > 0) & (F.col("new_known") > 0)
    nulls = lambda side: F.try_divide((F.col(f"{side}_rows") - F.col(f"{side}_known")).cast("double"), F.col(f"{side}_rows"))
    return level_totals.union(value_totals).join(moved.union(gaps), "feature", "left").select(
        "feature", nulls("old").alias("old_null_share"), nulls("new").alias("new_null_share"),
        F.when(both, F.col("distance")).alias("distance"), F.when(both, F.col("unseen_share")).alias("unseen_share"))
