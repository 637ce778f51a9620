import pytest
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from propensia.llm import mixing

SCHEMA = "doc_id long, sources array<string>, size long, target string"


@given(st.dictionaries(st.text(max_size=3), st.tuples(st.integers(0, 10**6), st.integers(1, 3)), min_size=1))
def test_targets_share_everything_and_respect_the_cap(sources):
    sizes, weights = {s: n for s, (n, _) in sources.items()}, {s: w for s, (_, w) in sources.items()}
    targets = mixing.capped_targets(sizes, weights, sum(sizes.values()))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(t <= 3 * sizes[s] * (1 + 1e-9) for s, t in targets.items())
    free = {round(t / weights[s], 6) for s, t in targets.items() if t < 3 * sizes[s] * (1 - 1e-9)}
    assert max(free, default=0) - min(free, default=0) < 1e-3


def test_shared_words_go_where_others_fall_short():
    patterns = {("a",): 100, ("b",): 50, ("a", "b"): 200}
    routed = mixing.route_words(patterns, {"a": 150.0, "b": 200.0})
    assert routed == {("a",): 100, ("b",): 50, ("a", "b"): 200}  # nothing repeated
    routed = mixing.route_words(patterns, {"a": 100.0, "b": 500.0})
    assert sum(routed.values()) == 600 and max(routed[p] - 2 * patterns[p] for p in routed) <= 0  # no third use needed


def test_mix_meets_its_targets_with_whole_documents(spark):
    rows = [(i, [f"s{i % 3}"] if i % 11 else [None], 20 + i * 7 % 180, "") for i in range(3000)] + [(9001, ["s0"], 0, ""), (9002, None, 5, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    run = lambda d: {r["doc_id"]: r for r in mixing.mix(d, mixing.cycled).collect()}
    out = run(docs)
    assert len(out) == len(rows)
    for source in ("s0", "s1", "s2", None):
        own = [out[i] for i, s, *_ in rows if s == [source]]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.001 * own[0]["target"]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in out.values())
    assert out[9002]["taken"] == 0
    assert run(docs.repartition(7)) == out
    assert mixing.mix(docs.limit(0), mixing.cycled).count() == 0


def test_resampled_repeats_rows(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "ab"[i % 10 == 0], i) for i in range(200)], "doc_id long, text string, source string, size long")
    out = mixing.resampled(docs)
    assert out.columns == docs.columns
    words = {r[0]: r[1] * 10 for r in out.groupBy("source").agg(F.count("*")).collect()}
    assert words == {"a": 1400, "b": 600}  # b stops at three times its size


def test_each_row_gets_its_own_number_of_copies_where_ids_are_repeated_or_missing(spark):
    ids = lambda i: None if i % 3 == 0 else i % 5
    docs = spark.createDataFrame([(ids(i), f"{i} " + "w " * 9, "b" if i % 10 == 0 else "a") for i in range(600)],
                                 "doc_id long, text string, source string")
    copies = lambda d: {r["text"]: (r["source"], r["count"]) for r in mixing.resampled(d).groupBy("text", "source").count().collect()}
    out = copies(docs)
    assert max(n for _, n in out.values()) == 3
    assert {s: sum(n for t, n in out.values() if t == s) for s in "ab"} == {"a": 420, "b": 180}  # b stops at three times its size
    assert copies(docs.repartition(7)) == out
