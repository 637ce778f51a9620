"""The kernel classifier on a shape that no straight border can cut out, and the approximate AUC beside the exact one."""

import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from propensia.operators import metrics, models


def test_a_rare_class_inside_a_ring_is_found(spark, tmp_path):
    draw = random.Random(8)
    points = [(draw.uniform(-2, 2), draw.uniform(-2, 2)) for _ in range(1500)]
    rows = [(i, [x, y], int(x * x + y * y < 0.4)) for i, (x, y) in enumerate(points)]
    df = spark.createDataFrame(rows, "row_id long, features array<double>, label int").withColumn("features_vec", array_to_vector("features"))
    fit, unseen = df.where("row_id % 3 > 0"), df.where("row_id % 3 = 0")
    model = PipelineModel(stages=[models.make_classifier("svm", n_landmarks=60).fit(fit)])
    scored = models.score(model, unseen).withColumn("m", F.lit(1))
    assert metrics.roc_auc(scored, ["m"], score="probability").first()["roc_auc"] > 0.97
    model.write().save(str(tmp_path / "svm"))
    again = models.score(PipelineModel.load(str(tmp_path / "svm")), unseen)
    assert again.select("row_id", "probability").exceptAll(scored.select("row_id", "probability")).isEmpty()


def test_kernel_values_are_never_stored(spark, monkeypatch):
    rows = [(i, [x / 10, (i * 7 % 31) / 10], int(abs(x - 12) < 4 + i % 3)) for i, x in ((i, i * 13 % 29) for i in range(300))]
    df = spark.createDataFrame(rows, "row_id long, features array<double>, label int").coalesce(1)
    stored, persist = [], type(df).persist
    monkeypatch.setattr(type(df), "persist", lambda self, *a: stored.append(self.columns) or persist(self, *a))
    models.make_classifier("svm", n_landmarks=20).fit(df)
    assert stored == [["label", "features", "weight"]]


def test_a_convex_function_is_minimised():
    scales = np.array([1.0, 30.0, 400.0])
    found = models.minimised(lambda w: (float(scales @ (w - 2) ** 2), 2 * scales * (w - 2)), np.zeros(3), most=100, tol=1e-12)
    assert abs(found - 2).max() < 1e-4


def test_approximate_auc_is_close_whatever_the_number_of_cuts(spark):
    draw = random.Random(6)
    rows = [(m, int(draw.random() < s), s) for m in ("a", "b") for s in (draw.random() ** 3 for _ in range(3000))] + [("c", 1, 0.5), ("c", 0, 0.5)]
    df = spark.createDataFrame(rows, "m string, label int, proba double")
    exact = {r["m"]: r["roc_auc"] for r in metrics.roc_auc(df, ["m"]).collect()}
    for quantiles in (3, 50, 1000):
        found = {r["m"]: r["roc_auc"] for r in metrics.roc_auc_approx(df, ["m"], quantiles=quantiles).collect()}
        assert all(abs(found[m] - exact[m]) <= 1 / (2 * quantiles) + 1e-3 for m in exact)
