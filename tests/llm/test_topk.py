import numpy as np
import pytest

from propensia.llm import topk

SCHEMA = "id long, vector array<long>, score string"


@pytest.mark.parametrize("spread", [3, 300])
def test_best_products_against_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 400)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 50)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-spread, spread + 1, (1500, 6)) + 4 * spread * rng.integers(0, 3, (1500, 1))
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)]
    odd = [(5000, None, ""), (5001, [], ""), (5002, [1, None, 2, 3, 4, 5], ""), (5003, [7, 7], ""), (5004, [1, 2], ""), (None, [0] * 6, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got: dict[int, list] = {}
    for r in topk.top_k(table.where("id % 10 = 0 or id = 5003"), table, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    scores = vectors @ vectors.T
    for q in range(0, 1500, 10):
        order = sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        assert got.pop(q) == [(n + 1, i, scores[q, i]) for n, i in enumerate(order)]
    assert got == {5003: [(1, 5004, 21)]}


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert topk.top_k(table, table).count() == 0


def test_repeated_ids_count_once_by_their_best_vector(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 100)
    rng = np.random.default_rng(6)
    rows = [(i % 120, v.tolist(), "") for i, v in enumerate(rng.integers(-50, 51, (300, 4)))]
    table = spark.createDataFrame(rows + rows[:150], SCHEMA)
    got: dict[int, list] = {}
    for r in topk.top_k(table.where("id < 20"), table, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(20):
        best: dict[int, int] = {}
        for a in (v for i, v, _ in rows if i == q):
            for i, b, _ in rows:
                if i != q:
                    best[i] = max(best.get(i, -10**9), int(np.dot(a, b)))
        assert got[q] == sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5]
