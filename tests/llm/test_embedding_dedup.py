import numpy as np
import pytest

from propensia.llm import embedding_dedup


def by_hand(rows, cosine=0.93):
    """Links and components from all pairs."""
    sound = [i for i, (_, v, label) in enumerate(rows)
             if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = {i: {i} for i in range(len(rows))}
    for i in sound:
        for j in sound:
            a, b = np.array(rows[i][1]), np.array(rows[j][1])
            if rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                near[i].add(j)
    out = []
    for i, (key, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        out.append((key, len(near[i]) - 1, min(ids, default=None), key == min(ids, default=None)))
    return sorted(out, key=str)


def clustered():
    """Made up for the test: clusters of near copies, chains, exact and scaled copies, and lone vectors."""
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(12, 8))
    rows = [middles[i % 12] + rng.normal(size=8) * (0.02, 0.25, 0.5)[i % 3] for i in range(500)] + list(rng.normal(size=(150, 8)))
    rows += [rows[0]] * 5 + [rows[1] * 3, rows[1] * 0.1]
    return [(i, [float(x) for x in v], "hot" if i % 3 else "rare") for i, v in enumerate(rows)]


@pytest.mark.parametrize("cell_vectors", [embedding_dedup.CELL_VECTORS, 40])
def test_equals_all_pairs(spark, cell_vectors):
    rows = clustered()
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = embedding_dedup.near_duplicates(docs, cell_vectors=cell_vectors).collect()
    assert sorted(map(tuple, found), key=str) == by_hand(rows)
    assert max(r["n_links"] for r in found) > 20


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [2.0, 0.0], 1), (None, [1.0, 0.01], 1), (None, [-1.0, 0.0], 1), (3, [1.0, 0.0], 2),
            (4, [1.0, 0.0], None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0], 1), (8, [1.0, None], 1), (9, [float("nan"), 1.0], 1),
            (10, [1.0, 0.0, 0.0], 1), (11, [1e300, 0.0], 1), (12, [1.0, 0.0], 2)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {(r[0], r[1], r[2], r[3]) for r in embedding_dedup.near_duplicates(docs).collect()}
    assert found == {(1, 3, 1, True), (1, 0, 1, True), (2, 3, 1, False), (None, 3, 1, False), (None, 0, None, True), (3, 1, 3, True),
                     (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True), (7, 0, 7, True), (8, 0, 8, True), (9, 0, 9, True),
                     (10, 0, 10, True), (11, 3, 1, False), (12, 1, 3, False)}
    assert embedding_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_far_cells_are_never_compared(spark):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(10, 16))
    rows = [(i, (middles[i % 10] + rng.normal(size=16) * 0.01).tolist()) for i in range(600)]
    start = spark.createDataFrame(rows, "id long, vector array<double>").selectExpr("0L as cell", "id", "1L as copies", "vector", "2d as away")
    dealt, pairs = embedding_dedup.cells(start, 0.93, 90)
    n = dealt.select("cell").distinct().count()
    assert n >= 10 and pairs.count() < n * n / 4
