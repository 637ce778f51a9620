"""Evaluation of binary classifiers, grouped (per model, per fold, per campaign).

Count metrics come from one aggregation of the four confusion cells per group.
Ranking metrics (ROC AUC, ROC curve, average precision) need running sums over
distinct scores; scores are first reduced to (group, score) counts, then the
running sums are taken in two levels: totals per (group, score bucket) give
each bucket's offset, and a window inside each bucket finishes the sum. No
group's scores are ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 4096
CLIP = 1e-15


def _c(name: str) -> Column:
    return F.col(name)


def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction",
                     positive: int = 1) -> DataFrame:
    """tp, fp, fn, tn and n per group."""
    y, p = _c(label) == positive, _c(prediction) == positive
    return df.groupBy(*by).agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(df: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Four rows per group, (label, prediction) in {0, 1}², zero cells included."""
    cc = confusion_counts(df, by, label, prediction)
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).cast("tinyint").alias("label"), F.lit(b).cast("tinyint").alias("prediction"),
                 F.col(c).alias("n"))
        for a, b, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]]))
    return cc.select(*by, cells.alias("c")).select(*by, "c.label", "c.prediction", "c.n")


def _zdiv(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def precision(tp="tp", fp="fp") -> Column:
    return _zdiv(_c(tp), _c(tp) + _c(fp))


def recall(tp="tp", fn="fn") -> Column:
    return _zdiv(_c(tp), _c(tp) + _c(fn))


def f1(tp="tp", fp="fp", fn="fn") -> Column:
    return _zdiv(2 * _c(tp), 2 * _c(tp) + _c(fp) + _c(fn))


def count_metrics(cc: DataFrame, by: Sequence[str]) -> DataFrame:
    """accuracy, balanced accuracy, precision, recall, F1 and MCC from confusion counts."""
    tp, fp, fn, tn = (_c(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    pos, neg = tp + fn, tn + fp
    rec_pos = F.when(pos > 0, tp / pos)
    rec_neg = F.when(neg > 0, tn / neg)
    balanced = F.try_divide(F.coalesce(rec_pos, F.lit(0.0)) + F.coalesce(rec_neg, F.lit(0.0)),
                            rec_pos.isNotNull().cast("double") + rec_neg.isNotNull().cast("double"))
    denom = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(denom > 0, (tp * tn - fp * fn) / denom).otherwise(F.lit(0.0))
    return cc.select(
        *by, "n",
        _zdiv(_c("tp") + _c("tn"), _c("n")).alias("accuracy"),
        balanced.alias("balanced_accuracy"),
        precision().alias("precision"), recall().alias("recall"), f1().alias("f1"),
        mcc.alias("mcc"),
    )


def score_counts(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "proba") -> DataFrame:
    """Positives and negatives per (group, distinct score); NULL scores left out."""
    return df.where(_c(score).isNotNull()).groupBy(*by, F.col(score).alias("s")).agg(
        F.count_if(_c(label) == 1).alias("pos"), F.count_if(_c(label) != 1).alias("neg"),
    )


def _bucket(s: Column, buckets: int) -> Column:
    return F.least(F.greatest(F.floor(s * buckets), F.lit(-1)), F.lit(buckets)).cast("int")


def running_sums(counts: DataFrame, by: Sequence[str], value_cols: Sequence[str], descending: bool,
                 buckets: int = SCORE_BUCKETS, bucket: Column | None = None) -> DataFrame:
    """Add ``cum_<v>``: inclusive running sums of each value over scores ``s`` in the
    given direction, per group. Scores are taken as probabilities in [0, 1] for
    bucketing; any value still orders correctly, only balance suffers. ``bucket``, an
    integer that never falls as ``s`` rises, suits values of another range."""
    b = counts.withColumn("b", _bucket(_c("s"), buckets) if bucket is None else bucket)
    per_b = b.groupBy(*by, "b").agg(*[F.sum(v).alias(f"bt_{v}") for v in value_cols])
    order_b = F.desc("b") if descending else F.asc("b")
    w_b = Window.partitionBy(*by).orderBy(order_b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_b.select(*by, "b", *[F.coalesce(F.sum(f"bt_{v}").over(w_b), F.lit(0)).alias(f"off_{v}")
                                        for v in value_cols])
    order_s = F.desc("s") if descending else F.asc("s")
    w_s = Window.partitionBy(*by, "b").orderBy(order_s).rowsBetween(Window.unboundedPreceding, 0)
    j = b.join(offsets, [*by, "b"])
    return j.select(*counts.columns, *[(F.col(f"off_{v}") + F.sum(v).over(w_s)).alias(f"cum_{v}")
                                       for v in value_cols])


def roc_auc(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "proba") -> DataFrame:
    """Exact ROC AUC per group with ties counted half: positives, negatives, roc_auc."""
    counts = score_counts(df, by, label, score)
    run = running_sums(counts, by, ["neg"], descending=False)
    contrib = run.select(*by, "pos", "neg", (_c("pos") * (_c("cum_neg") - _c("neg") + _c("neg") / 2.0)).alias("x"))
    agg = contrib.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                   F.sum("x").alias("x"))
    auc = F.when((_c("positives") > 0) & (_c("negatives") > 0),
                 _c("x") / (_c("positives").cast("double") * _c("negatives")))
    return agg.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def roc_auc_approx(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "proba",
                   quantiles: int = 2000, accuracy: int = 20000) -> DataFrame:
    """ROC AUC from a bounded summary: scores are cut at approximate quantiles of each
    class, so no bucket holds more than about 1/quantiles of either class, and
    each bucket counts as one tied score. The error is below 1/(2 quantiles)
    plus the sketch's rank error."""
    scored = df.where(_c(score).isNotNull()).select(*by, _c(label).alias("y"), _c(score).alias("s"))
    probs, step = [i / quantiles for i in range(1, quantiles)], 64
    cuts = scored.groupBy(*by).agg(
        F.percentile_approx(F.when(_c("y") == 1, _c("s")), probs, accuracy).alias("qp"),
        F.percentile_approx(F.when(_c("y") != 1, _c("s")), probs, accuracy).alias("qn"),
    ).select(*by, F.array_sort(F.array_distinct(F.concat(
        F.coalesce("qp", F.array().cast("array<double>")), F.coalesce("qn", F.array().cast("array<double>"))
    ))).alias("cuts")).withColumn("heads", F.filter("cuts", lambda c, i: i % step == 0))
    j = scored.join(cuts, list(by))
    # How many cuts lie below the score: first by every 64th cut, then among those that follow the last one below.
    heads = F.size(F.filter("heads", lambda c: c < _c("s")))
    within = F.size(F.filter(F.slice("cuts", F.greatest(heads - 1, F.lit(0)) * step + 1, F.lit(step)), lambda c: c < _c("s")))
    bucket = F.greatest(heads - 1, F.lit(0)) * step + within
    per = j.groupBy(*by, bucket.alias("s")).agg(
        F.count_if(_c("y") == 1).alias("pos"), F.count_if(_c("y") != 1).alias("neg"))
    w = Window.partitionBy(*by).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    run = per.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = run.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                               F.sum(_c("pos") * (_c("below") + _c("neg") / 2.0)).alias("x"))
    auc = F.when((_c("positives") > 0) & (_c("negatives") > 0),
                 _c("x") / (_c("positives").cast("double") * _c("negatives")))
    return agg.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def roc_curve(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "proba") -> DataFrame:
    """(point, threshold, fpr, tpr) per group: a start at (0, 0), then one point per
    distinct score, by descending threshold; groups need both classes."""
    counts = score_counts(df, by, label, score).withColumn("one", F.lit(1))
    run = running_sums(counts, by, ["pos", "neg", "one"], descending=True)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    j = run.join(totals, list(by)).where((_c("P") > 0) & (_c("N") > 0))
    pts = j.select(*by, _c("cum_one").cast("int").alias("point"), _c("s").alias("threshold"),
                   (_c("cum_neg") / _c("N")).alias("fpr"), (_c("cum_pos") / _c("P")).alias("tpr"))
    start = totals.where((_c("P") > 0) & (_c("N") > 0)).select(
        *by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def average_precision(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "proba") -> DataFrame:
    """Step-wise average precision per group; NULL without positives."""
    counts = score_counts(df, by, label, score)
    run = running_sums(counts, by, ["pos", "neg"], descending=True)
    x = _c("pos") * _c("cum_pos") / (_c("cum_pos") + _c("cum_neg"))
    agg = run.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum(x).alias("x"))
    return agg.select(*by, F.when(_c("P") > 0, _c("x") / _c("P")).alias("average_precision"))


def log_loss(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "proba") -> DataFrame:
    """Mean negative log likelihood per group, probabilities clipped to [1e-15, 1 - 1e-15];
    NULL when any probability of the group is NULL."""
    p = F.least(F.greatest(_c(score), F.lit(CLIP)), F.lit(1 - CLIP))
    ll = -F.ln(F.when(_c(label) == 1, p).otherwise(1 - p))
    return df.groupBy(*by).agg(
        F.when(F.count_if(_c(score).isNull()) == 0, F.avg(ll)).alias("log_loss"),
        F.count_if(_c(score).isNull()).alias("__null_scores"),
    )


def evaluate(df: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction",
             score: str | None = "proba") -> DataFrame:
    """Count metrics per group, plus roc_auc and log_loss when scores are given
    (NULL for a group with any NULL score)."""
    out = count_metrics(confusion_counts(df, by, label, prediction), by)
    if score is None:
        return out.withColumns({"roc_auc": F.lit(None).cast("double"), "log_loss": F.lit(None).cast("double")})
    ll = log_loss(df, by, label, score)
    auc = roc_auc(df, by, label, score).select(*by, "roc_auc")
    j = out.join(ll, list(by), "left").join(auc, list(by), "left")
    return j.select(*out.columns,
                    F.when(_c("__null_scores") == 0, _c("roc_auc")).alias("roc_auc"), "log_loss")


def classification_report(df: DataFrame, by: Sequence[str], label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per class (each taken as positive): precision, recall, F1, support; then
    accuracy, macro and weighted averages. Five rows per group."""
    cc = confusion_counts(df, by, label, prediction)
    c1 = (precision(), recall(), f1(), _c("tp") + _c("fn"))
    c0 = (precision("tn", "fn"), recall("tn", "fp"), f1("tn", "fn", "fp"), _c("tn") + _c("fp"))
    acc = _zdiv(_c("tp") + _c("tn"), _c("n"))
    n = _c("n").cast("double")

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("entry"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    w0, w1 = c0[3] / n, c1[3] / n
    rows = F.array(
        entry("0", *c0), entry("1", *c1),
        entry("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, _c("n")),
        entry("macro avg", (c0[0] + c1[0]) / 2, (c0[1] + c1[1]) / 2, (c0[2] + c1[2]) / 2, _c("n")),
        entry("weighted avg", c0[0] * w0 + c1[0] * w1, c0[1] * w0 + c1[1] * w1, c0[2] * w0 + c1[2] * w1, _c("n")),
    )
    return cc.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def threshold_metrics(df: DataFrame, by: Sequence[str], thresholds: Sequence[float], label: str = "label",
                      score: str = "proba") -> DataFrame:
    """tp, fp, fn, precision, recall and F1 per group and threshold, calling a row
    positive when its score is at or above the threshold."""
    scored = df.where(_c(score).isNotNull())
    ts = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    long = scored.select(*by, _c(label).alias("y"), _c(score).alias("s"), ts)
    agg = long.groupBy(*by, "threshold").agg(
        F.count_if((_c("y") == 1) & (_c("s") >= _c("threshold"))).alias("tp"),
        F.count_if((_c("y") != 1) & (_c("s") >= _c("threshold"))).alias("fp"),
        F.count_if((_c("y") == 1) & (_c("s") < _c("threshold"))).alias("fn"),
    )
    return agg.select(*by, "threshold", "tp", "fp", "fn", precision().alias("precision"),
                      recall().alias("recall"), f1().alias("f1"))


def f1_score(df: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    cc = confusion_counts(df, by, label, prediction)
    return cc.select(*by, "n", f1().alias("f1"))
