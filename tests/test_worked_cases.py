"""Small worked cases with values that follow from the formulas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from propensia.operators import cleaning, encoding, imputation, metrics, resampling, splitting


def approx(v, tol=1e-6):
    return pytest.approx(v, abs=tol)


def _table(spark, counts):
    rows = []
    for i, row in enumerate(counts):
        for label, n in enumerate(row):
            rows.append(("f", str(i), label, n))
    return spark.createDataFrame(rows, "feature string, level string, label tinyint, n bigint")


def test_median_and_robust_scale(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 10]], "x double")
    assert imputation.MedianImputer(inputCols=["x"]).fit(df).get("medians")["x"] == 3.0
    model = encoding.RobustScaler(inputCols=["x"], outputCols=["s"]).fit(df)
    got = model.transform(spark.createDataFrame([(10.0,)], "x double")).first().s
    assert got == approx(1.866667)
    const = encoding.RobustScaler(inputCols=["x"], outputCols=["s"]).fit(spark.createDataFrame([(5.0,)] * 3, "x double"))
    assert const.transform(spark.createDataFrame([(7.0,)], "x double")).first().s == 2.0


def test_hierarchical_imputation(spark):
    rows = [
        (1, "admin", "primary", "cellular"), (2, "admin", "primary", "telephone"), (3, "admin", "primary", "unknown"),
        (4, "admin", "secondary", "telephone"), (5, "admin", "tertiary", "unknown"),
        (6, "student", "secondary", "unknown"), (7, "retired", "tertiary", None),
        (8, "services", "primary", "cellular"), (9, "services", "primary", "cellular"),
        (10, "unknown", "primary", "telephone"), (11, "admin", "unknown", "telephone"),
    ]
    df = spark.createDataFrame(rows, "row_id long, job string, education string, contact string")
    kept = cleaning.drop_missing_rows(df, ["job", "education"])
    model = imputation.HierarchicalModeImputer().fit(kept)
    got = {r.row_id: r.contact for r in model.transform(kept).collect()}
    assert got[3] == "cellular" and got[5] == "telephone" and got[6] == "telephone" and got[7] == "cellular"
    assert 10 not in got and 11 not in got


def test_missing_row_filters(spark):
    # Made-up spellings of a missing job.
    vals = ["admin", "unknown", " Unknown ", "", "\t", None]
    df = spark.createDataFrame([(i, v, "primary") for i, v in enumerate(vals)], "row_id long, job string, education string")
    assert {r.job for r in cleaning.drop_missing_rows(df).collect()} == {"admin", " Unknown ", "", "\t"}
    assert [r.job for r in cleaning.filter_unknown_rows(df).collect()] == ["admin"]


def test_cyclical_encodings(spark):
    df = spark.createDataFrame([(1, "jan"), (1, " APR "), (1, "xyz"), (1, "5")], "day long, month string")
    out = encoding.CyclicalEncoder(offset=1).transform(df).collect()
    assert (out[0].day_sin, out[0].day_cos) == (approx(0.0, 1e-12), approx(1.0, 1e-12))
    assert (out[1].month_sin, out[1].month_cos) == (approx(1.0, 1e-12), approx(0.0, 1e-12))
    assert out[2].month_sin is None and out[3].month_sin is None
    strict = encoding.CyclicalEncoder(offset=0, strict=True)
    ok = strict.transform(spark.createDataFrame([(31, "dec"), (31, "mar")], "day long, month string")).collect()
    assert ok[0].day_sin == approx(0.0, 1e-12) and ok[1].month_sin == approx(1.0, 1e-12)
    with pytest.raises(Exception):
        strict.transform(spark.createDataFrame([(1, "xyz")], "day long, month string")).collect()


def test_ordinal_and_one_hot_unseen(spark):
    fit = spark.createDataFrame([("no",), ("yes",)], "h string")
    apply = spark.createDataFrame([("maybe",), (None,), ("yes",)], "h string")
    codes = [r.c for r in encoding.OrdinalEncoder(inputCols=["h"], outputCols=["c"]).transform(apply).collect()]
    assert codes == [-1, None, 1]
    onehot = encoding.OneHotEncoder(inputCols=["h"], asArray=True).fit(fit).transform(apply).collect()
    assert [r.h_onehot for r in onehot] == [[0, 0], [0, 0], [0, 1]]


def _labels(spark, neg, pos):
    rows = [(i, 0) for i in range(neg)] + [(neg + i, 1) for i in range(pos)]
    return spark.createDataFrame(rows, "row_id long, label tinyint")


def test_stratified_split_sizes(spark):
    out = splitting.stratified_split(_labels(spark, 93, 7), test_size=0.3, seed=13)
    got = {(r.label, r.split): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert got == {(0, "train"): 65, (1, "train"): 5, (0, "test"): 28, (1, "test"): 2}


def test_split_independent_of_partitioning(spark):
    df = _labels(spark, 93, 7)
    a = {r.row_id: r.split for r in splitting.stratified_split(df.repartition(7), seed=5).collect()}
    b = {r.row_id: r.split for r in splitting.stratified_split(df.coalesce(1), seed=5).collect()}
    assert a == b


def test_fold_sizes(spark):
    out = splitting.stratified_kfold(_labels(spark, 93, 7), k=5, seed=13)
    per = out.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        sizes = [r["count"] for r in per if r.label == lab]
        assert max(sizes) - min(sizes) <= 1
    overall = [r["count"] for r in out.groupBy("fold").count().collect()]
    assert max(overall) - min(overall) <= 1 and sum(overall) == 100


def test_resampling_sizes(spark):
    df = _labels(spark, 93, 7)
    over = resampling.random_oversample(df, ratio=0.4, seed=13)
    assert over.where("synthetic").count() == 30 and over.select("row_id").distinct().count() == 130
    under = resampling.random_undersample(df, ratio=0.4, seed=13)
    assert under.where("label = 0").count() == 17 and under.where("label = 1").count() == 7
    with pytest.raises(ValueError):
        resampling.random_undersample(df, ratio=0.01)
    w = resampling.balanced_class_weights(df).groupBy("label").agg(F.sum("weight").alias("s")).collect()
    assert all(r.s == approx(50.0) for r in w)


def _points(spark):
    rows = [(i, float(x), 0) for i, x in enumerate([0, 1, 5, 20, 30])] + [(10 + i, float(x), 1) for i, x in enumerate([6, 9, 13])]
    return spark.createDataFrame([(i, [x], y) for i, x, y in rows], "row_id long, features array<double>, label tinyint")


def _scores(spark):
    rows = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.6), (0, 0.4), (0, 0.2), (0, 0.1), (0, 0.1)]
    return spark.createDataFrame([("m", y, int(p > 0.5), p) for y, p in rows],
                                 "model_name string, label int, prediction int, proba double")


def test_metrics_worked_case(spark):
    r = metrics.evaluate(_scores(spark), ["model_name"]).first()
    assert r.accuracy == approx(0.75) and r.balanced_accuracy == approx(0.733333)
    assert r.precision == approx(0.666667) and r.recall == approx(0.666667) and r.f1 == approx(0.666667)
    assert r.mcc == approx(0.466667) and r.roc_auc == approx(0.866667) and r.log_loss == approx(0.424182)
    ap = metrics.average_precision(_scores(spark), ["model_name"]).first().average_precision
    assert ap == approx(0.755556)
    assert metrics.roc_auc_approx(_scores(spark), ["model_name"]).first().roc_auc == approx(0.866667, 0.002)
    curve = metrics.roc_curve(_scores(spark), ["model_name"]).orderBy("point").collect()
    xs, ys = [c.fpr for c in curve], [c.tpr for c in curve]
    assert (xs[-1], ys[-1]) == (1.0, 1.0)
    assert sum((xs[i] - xs[i - 1]) * (ys[i] + ys[i - 1]) / 2 for i in range(1, len(xs))) == approx(0.866667)


def test_metrics_zero_division(spark):
    df = _scores(spark).withColumn("prediction", F.lit(0))
    r = metrics.evaluate(df, ["model_name"]).first()
    assert (r.precision, r.recall, r.f1, r.mcc) == (0.0, 0.0, 0.0, 0.0)
