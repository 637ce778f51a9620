"""Calibration, gains, histories, repeated forms, drift and the outcome table, against small cases and plain loops."""

import datetime as dt
import random

from propensia.operators import calibration, drift
from propensia.plans.common import clean

START = dt.datetime(2024, 1, 1)


def test_calibrated_rates_never_fall_and_keep_the_sum(spark, monkeypatch):
    draw = random.Random(3)
    rows = [("a", 0.2, 1), ("a", 0.4, 0), ("a", 0.6, 0), ("a", 0.9, 1), ("a", None, 1), ("a", float("nan"), 1), ("c", 0.5, 0)]
    rows += [("b", x, int(draw.random() < x)) for x in (round(draw.random(), 3) for _ in range(600))]
    df = spark.createDataFrame(rows, "m string, proba double, label int")
    monkeypatch.setattr(calibration, "CHUNK_SCORES", 40)  # so that pools reach across chunks
    monkeypatch.setattr(calibration, "MERGED_CHUNKS", 3)
    got = {(r["m"], r["proba"]): r for r in calibration.isotonic_rates(df, "m").collect()}
    assert [round(got["a", s]["calibrated"], 9) for s in (0.2, 0.4, 0.6, 0.9)] == [0.333333333] * 3 + [1.0]
    assert got["c", 0.5]["calibrated"] == 0
    scores = sorted({s for m, s, _ in rows if m == "b"})
    hits = [sum(y for m, x, y in rows if m == "b" and x == s) for s in scores]
    n = [sum(m == "b" and x == s for m, x, _ in rows) for s in scores]
    # The fit at i: the largest over starts up to i of the smallest mean over ends from i on.
    below = lambda values: [sum(values[:i]) for i in range(len(values) + 1)]
    up, rows_up = below(hits), below(n)
    for i in range(0, len(scores), 23):
        expected = max(min((up[b] - up[a]) / (rows_up[b] - rows_up[a]) for b in range(i + 1, len(scores) + 1)) for a in range(i + 1))
        assert abs(got["b", scores[i]]["calibrated"] - expected) < 1e-9
    assert len(got) == len(scores) + 5


def test_gains_rank_ties_by_key(spark):
    draw = random.Random(5)
    rows = [("a", i, 1.0 - i / 20, int(i in (1, 3))) for i in range(1, 11)]
    rows += [("b", i, draw.choice([0.2, 0.2, 0.7]), int(draw.random() < 0.3)) for i in range(1, 138)]
    rows += [("none", 1, 0.5, 0), ("none", 2, None, 1)]
    got = {}
    for r in calibration.gains_by_decile(spark.createDataFrame(rows, "m string, score_id long, proba double, label int"), ["m"]).collect():
        got.setdefault(r["m"], {})[r["decile"]] = r
    assert [(got["a"][d]["gain"], round(got["a"][d]["lift"], 6)) for d in (1, 2, 3)] == [(0.5, 5.0), (0.5, 2.5), (1.0, 3.333333)]
    ordered = sorted((r for r in rows if r[0] == "b"), key=lambda r: (-r[2], r[1]))
    for d in range(1, 11):
        part = [r[3] for i, r in enumerate(ordered, 1) if -(-10 * i // len(ordered)) == d]
        assert (got["b"][d]["contacts"], got["b"][d]["positives"]) == (len(part), sum(part))
    assert [(d, r["gain"], r["lift"]) for d, r in got["none"].items()] == [(10, None, None)]


def test_drift_distances(spark):
    old = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, None)], "t string, x int")
    new = spark.createDataFrame([("a", 2), ("c", 4)], "t string, x int")
    got = {r["feature"]: tuple(r)[1:] for r in drift.feature_drift(old, new, ["t"], ["x"]).collect()}
    assert got == {"t": (0.25, 0.0, 0.5, 0.5), "x": (0.25, 0.0, 0.5, None)}
    empty = {r["feature"]: tuple(r)[1:] for r in drift.feature_drift(old, new.where("false"), ["t"], ["x"]).collect()}
    assert empty == {"t": (0.25, None, None, None), "x": (0.25, None, None, None)}


def test_few_columns_give_the_same_clean_rows(spark, data_root):
    data = f"{data_root}/odd"
    whole = clean(spark, data)
    for columns in (("label",), ("duration", "job", "called_at")):
        narrow = clean(spark, data, *columns)
        assert narrow.columns == ["row_id", *columns]
        assert narrow.exceptAll(whole.select("row_id", *columns)).isEmpty() and narrow.count() == whole.count()
