"""Whether one of two models ranks the same rows better, or whether it may be chance (DeLong's test)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.functions.stats import chi2_upper_tail
from propensia.operators.metrics import running_sums
from propensia.session import stored


def _places(counts: DataFrame, score: str) -> DataFrame:
    """For each pair of models and distinct ``score``: twice the rows of the other class that a row with this score
    beats, ties counted once; ``beats`` for positives, ``beaten`` for negatives."""
    per_score = counts.groupBy("pair", F.col(score).alias("s")).agg(
        F.sum("negatives").alias("neg"), F.sum("positives").alias("pos"))
    run = running_sums(per_score, ["pair"], ["neg", "pos"], descending=False)
    totals = per_score.groupBy("pair").agg(F.sum("pos").alias("all_pos"))
    return run.join(totals, "pair").select(
        "pair", F.col("s").alias(score), (2 * F.col("cum_neg") - F.col("neg")).alias(f"beats_{score}"),
        (2 * (F.col("all_pos") - F.col("cum_pos")) + F.col("pos")).alias(f"beaten_{score}"))


def paired_auc_test(scores: DataFrame, model: str = "model_name", key: str = "row_id", label: str = "label", score: str = "proba") -> DataFrame:
    """One row per pair of models that share rows: both ROC AUCs on those rows and the p-value of their difference.

    ``scores`` holds at most one row per model and ``key``, none of them without a score. Rows on whose label the two
    models disagree don't count. Rows with equal scores in both models are counted together first. All sums are
    of whole numbers, so models that rank alike have a standard error of exactly 0.
    """
    per_row = scores.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        F.col(model).alias("m"), F.col(label).alias("y"), F.col(score).alias("s")))).alias("all"))  # one entry per model
    later = F.transform("all", lambda a, i: F.transform(
        F.filter(F.slice("all", i + 2, F.size("all")), lambda b: b["y"] == a["y"]),
        lambda b: F.struct(F.struct(a["m"].alias("model_a"), b["m"].alias("model_b")).alias("pair"), a["y"].alias("y"), a["s"].alias("a"), b["s"].alias("b"))))
    counts = stored(per_row.select(F.explode(F.flatten(later)).alias("p")).select("p.*").groupBy("pair", "a", "b").agg(
        F.count_if(F.col("y") == 1).alias("positives"), F.count_if(F.col("y") != 1).alias("negatives")), "paired-scores")

    placed = counts.join(_places(counts, "a"), ["pair", "a"]).join(_places(counts, "b"), ["pair", "b"])
    wide = lambda c: F.col(c).cast("decimal(19,0)")

    def sums(name: str, rows: str) -> list:
        by_a, by_b = wide(f"{name}_a"), wide(f"{name}_b")
        apart = by_a - by_b
        return [F.sum(by_a * F.col(rows)).alias(f"{name}_a"), F.sum(by_b * F.col(rows)).alias(f"{name}_b"),
                F.sum((apart * apart).cast("decimal(38,0)") * F.col(rows)).cast("decimal(38,0)").alias(f"{name}_squares")]

    found = placed.groupBy("pair").agg(F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"),
                                       *sums("beats", "positives"), *sums("beaten", "negatives"))
    pos, neg = F.col("positives").cast("double"), F.col("negatives").cast("double")

    def spread(name: str, n: str, others) -> F.Column:
        """Sample variance of the shares' differences, over their number. Equal differences give exactly 0."""
        total = (F.col(f"{name}_a") - F.col(f"{name}_b")).cast("decimal(38,0)")
        mean = total.cast("double") / F.col(n)
        alike = (total % F.col(n) == 0) & (F.col(f"{name}_squares") == (total / F.col(n)).cast("decimal(19,0)") * total)
        around = F.greatest(F.col(f"{name}_squares").cast("double") - mean * total.cast("double"), F.lit(0.0))
        return F.when(alike, 0.0).otherwise(around / (F.col(n) - 1) / F.col(n) / (4 * others * others))

    auc = lambda m: F.when((pos > 0) & (neg > 0), F.col(f"beats_{m}").cast("double") / (2 * pos * neg))
    error = F.when((pos > 1) & (neg > 1), F.sqrt(spread("beats", "positives", neg) + spread("beaten", "negatives", pos)))
    tested = found.select("pair.*", "positives", "negatives", auc("a").alias("auc_a"), auc("b").alias("auc_b"),
                          (F.col("beats_a") == F.col("beats_b")).alias("equal"), error.alias("standard_error"))
    z = (F.col("auc_a") - F.col("auc_b")) / F.nullif(F.col("standard_error"), F.lit(0.0))
    # The square of a standard normal variable is chi-square with one degree of freedom.
    p = F.when(F.col("standard_error") == 0, F.col("equal").cast("double")).otherwise(F.col("tail"))
    return tested.withColumn("tail", chi2_upper_tail(z * z, F.lit(1))).withColumn("p_value", p).drop("equal", "tail")
