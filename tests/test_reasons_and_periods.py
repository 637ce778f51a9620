"""Reasons for scores, label periods, segments, paired AUCs and compared models, against brute force over small tables."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector

from propensia.operators import models, paired, segments

START = dt.datetime(2024, 1, 1)


def test_paired_aucs_follow_the_worked_case_and_brute_force(spark):
    a, b, y = [.9, .6, .7, .2, .1], [.8, .3, .3, .5, .1], [1, 1, 0, 0, 0]
    draw = random.Random(4)
    scores = [("a", i, y[i], a[i]) for i in range(5)] + [("b", i, y[i], b[i]) for i in range(5)]
    more = [(i, draw.randrange(2), round(draw.random(), 1), round(draw.random(), 2)) for i in range(100, 220)]
    scores += [("c", i, label, s) for i, label, s, _ in more] + [("d", i, label if i > 105 else 1 - label, s) for i, label, _, s in more]
    scores += [("e", i, label, s / 2) for i, label, s, _ in more]  # ranks like c
    scores += [("f", 900, 1, 0.5), ("g", 900, 1, 0.7)]
    found = {(r["model_a"], r["model_b"]): r for r in paired.paired_auc_test(
        spark.createDataFrame(scores, "model_name string, row_id long, label int, proba double")).collect()}
    assert set(found) == {("a", "b"), ("c", "d"), ("c", "e"), ("d", "e"), ("f", "g")}
    r = found["a", "b"]
    assert [round(r[c], 6) for c in ("auc_a", "auc_b", "standard_error", "p_value")] == [0.833333, 0.75, 0.235702, 0.723674]
    assert (found["c", "e"]["standard_error"], found["c", "e"]["p_value"]) == (0.0, 1.0)
    assert [found["f", "g"][c] for c in ("positives", "negatives", "auc_a", "standard_error", "p_value")] == [1, 0, None, None, None]

    both = [(label, s, t) for i, label, s, t in more if i > 105]
    pos, neg = [p for p in both if p[0]], [n for n in both if not n[0]]
    won = lambda p, n: (p > n) + (p == n) / 2
    u = [sum(won(p[1], n[1]) - won(p[2], n[2]) for n in neg) / len(neg) for p in pos]
    w = [sum(won(p[1], n[1]) - won(p[2], n[2]) for p in pos) / len(pos) for n in neg]
    error = math.sqrt(np.var(u, ddof=1) / len(pos) + np.var(w, ddof=1) / len(neg))
    r = found["c", "d"]
    assert (r["positives"], r["negatives"]) == (len(pos), len(neg))
    assert abs(r["standard_error"] - error) < 1e-12 and abs(r["auc_a"] - r["auc_b"] - np.mean(u)) < 1e-12
    assert abs(r["p_value"] - math.erfc(abs(np.mean(u)) / error / math.sqrt(2))) < 1e-9


def test_segments_beat_every_broader_one(spark):
    draw = random.Random(9)
    columns, levels = ["a", "b", "c", "d"], ["x", "y", "unknown", None]
    rows = [[draw.choice(levels) for _ in columns] for _ in range(4000)]
    rows = [(*r, int(draw.random() < 0.05 + 0.2 * (r[0] == "x") + 0.2 * (r[1] == "y" and r[3] == "x"))) for r in rows]
    got = segments.priority_segments(spark.createDataFrame(rows, "a string, b string, c string, d string, label int"), columns, z=1.0).collect()

    def bound(positives, n, z=1.0):
        p = positives / n
        return (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)

    assert round(bound(10, 100, 3.0), 6) == 0.040713
    bounds = {}
    for size in (1, 2, 3):
        for chosen in combinations(range(4), size):
            for values in {tuple(r[i] for i in chosen) for r in rows}:
                if set(values) <= {"x", "y"}:
                    labels = [r[4] for r in rows if tuple(r[i] for i in chosen) == values]
                    bounds[tuple(f"{columns[i]}={v}" for i, v in zip(chosen, values))] = (bound(sum(labels), len(labels)), len(labels), sum(labels))
    overall = sum(r[4] for r in rows) / len(rows)
    expected = [(s, *b) for s, b in bounds.items() if b[0] > overall and all(
        bounds[part][0] < b[0] for size in range(1, len(s)) for part in combinations(s, size))]
    expected.sort(key=lambda e: (-e[1], " & ".join(e[0])))
    assert len(expected) > 3
    assert [(r["segment"], r["contacts"], r["positives"]) for r in sorted(got, key=lambda r: r["rank"])] == [(" & ".join(s), n, p) for s, _, n, p in expected]
