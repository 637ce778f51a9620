"""Segments worth calling first: combinations of traits with a reliably high rate of positives."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def wilson_lower(positives: Column, n: Column, z: float) -> Column:
    """The lower end of Wilson's interval for the share ``positives / n``."""
    p = positives / n
    return (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def priority_segments(rows: DataFrame, columns: Sequence[str], label: str = "label", z: float = 3.0, most_traits: int = 3,
                      no_level: Sequence[str] = ("unknown",)) -> DataFrame:
    """Segments of one to ``most_traits`` traits whose ``lower_bound`` beats the overall rate and every broader segment.

    A trait is a level of one of ``columns``; NULL and ``no_level`` are none. Rows are counted once by all columns
    together, and segments are summed up from those counts, whose number the levels bound.
    """
    level = lambda c: F.when(~F.col(c).isin(*no_level), F.col(c)).alias(c)
    counts = rows.groupBy(*[level(c) for c in columns]).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos"))
    sets = [s for size in range(1, most_traits + 1) for s in combinations(columns, size)]
    trait = lambda c: F.concat(F.lit(f"{c}="), F.col(c))
    known = lambda s: F.when(F.forall(F.array(*map(F.col, s)), lambda v: v.isNotNull()), F.array(*map(trait, s)))
    found = counts.select(F.explode(F.array_compact(F.array(*map(known, sets)))).alias("traits"), "n", "pos").groupBy("traits").agg(
        F.sum("n").alias("contacts"), F.sum("pos").alias("positives")).withColumn(
        "lower_bound", wilson_lower(F.col("positives"), F.col("contacts"), z))

    # Every segment made of only some of its traits, by their places.
    places = [[i for i in s] for size in range(1, most_traits) for s in combinations(range(most_traits), size)]
    size = F.size("traits")
    broader = F.array_compact(F.array(*[F.when((size > len(s)) & (size > s[-1]), F.array(*[F.get("traits", F.lit(i)) for i in s])) for s in places]))
    bounds = found.select(F.col("traits").alias("part"), F.col("lower_bound").alias("part_bound"))
    beaten = found.select("traits", "lower_bound", F.explode(broader).alias("part")).join(bounds, "part").where(
        F.col("part_bound") >= F.col("lower_bound")).select("traits")
    overall = counts.agg((F.sum("pos") / F.sum("n")).alias("overall"))
    best = found.join(F.broadcast(overall), F.col("lower_bound") > F.col("overall")).join(beaten, "traits", "left_anti")
    segment = F.array_join("traits", " & ")
    return best.select(segment.alias("segment"), "contacts", "positives", (F.col("positives") / F.col("contacts")).alias("rate"), "lower_bound",
                       F.row_number().over(Window.orderBy(F.desc("lower_bound"), segment)).alias("rank"))
