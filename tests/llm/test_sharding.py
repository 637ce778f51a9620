from propensia.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


def test_shards_fit_and_only_full_ones_split(spark):
    rows = [(i, "x" * (i * 37 % 500), "") for i in range(2000)] + [(5000, "y" * 9000, ""), (5001, None, ""), (None, "z", "")]
    out = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), 4000).collect()
    assert len(out) == len(rows) and sum(r["bytes"] for r in out) == sum(len(t or "") for _, t, _ in rows)
    shards: dict[str, int] = {}
    for r in out:
        shards[r["shard"]] = shards.get(r["shard"], 0) + r["bytes"]
    assert all(r["shard_bytes"] == shards[r["shard"]] for r in out)
    for shard, size in shards.items():
        assert size <= 4000 or size == 9000
        assert not any(other != shard and other.startswith(shard) for other in shards)
        if shard:  # its parent was too large to stay whole
            assert sum(n for other, n in shards.items() if other.startswith(shard[:-1])) > 4000


def test_one_shard_when_all_fits_and_none_for_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", ""), (2, "b", ""), (2, "b", "")], SCHEMA)
    assert {r["shard"] for r in sharding.assign_shards(docs, 100).collect()} == {""}
    assert sharding.assign_shards(docs.limit(0), 100).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * 100, "") for i in range(200)], SCHEMA)
    sharding.write_shards(docs, f"file://{tmp_path}/shards", 2000)
    back = spark.read.parquet(f"file://{tmp_path}/shards")
    assert back.count() == 200 and back.select("shard").distinct().count() >= 10


def test_rows_with_missing_or_repeated_ids_are_written_once(spark, tmp_path):
    rows = [(None if i % 3 else i % 4, f"{i:0100}") for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = sharding.document_shards(spark, str(tmp_path), 2000).collect()
    assert len(out) == 300 and len({r["shard"] for r in out}) >= 15
    assert all(r["bytes"] == 100 and r["shard_bytes"] <= 2000 for r in out)
