import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from propensia.llm import warc

SCHEMA = "page_id long, url string, html string, payload string"
ROWS = [(1, "http://a/", "same"), (2, "http://b/\r\nWARC-Type: response", "same"), (7, None, "same"), (3, "c", None), (4, "d", ""),
        (5, "e", "WARC/1.1\r\n\r\nWARC-Type: x\r\n\r\n"), (6, "f", "é" * 200_000)]


def test_pages_come_back_from_their_archives(spark, tmp_path):
    path = f"file://{tmp_path}/archives"
    warc.archive_pages(spark.createDataFrame([(*r, "") for r in ROWS], SCHEMA), path)
    table = spark.read.format("warc").load(path)
    out = {int(r["record_id"].rsplit(":")[-1]): r for r in table.collect()}
    assert len(out) == len(ROWS)
    for page, url, html in ROWS:
        data, r = (html or "").encode(), out[page]
        first = {1: 7, 2: 7, 3: 4}.get(page)
        assert (r["record_type"], r["refers_to"]) == (("revisit", f"urn:page:{first}") if first else ("response", None))
        assert r["payload"] == (None if first else data) and r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert table.where("record_type = 'revisit'").count() == 3
    assert table.where(F.col("record_id").isin("urn:page:6", "urn:page:7") & (F.col("payload_bytes") > 10)).count() == 1
    assert spark.read.format("warc").option("payload", "false").load(path).where("payload is not null").count() == 0


def test_small_payloads_can_be_left_whole_and_no_pages_add_nothing(spark, tmp_path):
    path = f"file://{tmp_path}/archives"
    pages = spark.createDataFrame([(*r, "") for r in ROWS], SCHEMA)
    warc.archive_pages(pages, path, least=5)
    warc.archive_pages(pages.limit(0), path)
    assert spark.read.format("warc").load(path).where("record_type = 'response'").count() == len(ROWS)


def test_an_empty_table_and_the_profile_of_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(*r, "") for r in ROWS], SCHEMA)
    pages.limit(0).write.parquet(f"{tmp_path}/data/pages.parquet")
    assert warc.archived_pages(spark, f"{tmp_path}/data").collect() == []
    revisit = warc.record_bytes({"record_type": "revisit", "record_id": "urn:1", "target_uri": "u", "refers_to": "urn:2",
                                 "payload_digest": "x", "payload_bytes": 3, "payload": None})
    assert b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n" in gzip.decompress(revisit)


def test_archives_of_other_programs(spark, tmp_path):
    """Plain records, and gzip members that don't say how long they are."""
    record = lambda i, body: (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{i}>\r\n"
                              f"Content-Type: text/plain\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
    records = [record(i, bytes([65 + i]) * i * 40_000) for i in range(5)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.use_warc(spark)
    table = spark.read.format("warc").load(f"file://{tmp_path}")
    assert sorted(len(r["payload"]) for r in table.collect()) == sorted(2 * [i * 40_000 for i in range(5)])
    assert [r["payload"] for r in table.where("record_id = 'urn:4'").collect()] == [b"E" * 160_000] * 2


def test_a_page_with_several_payloads_keeps_them_all(spark, tmp_path):
    rows = [(5, "A"), (5, "B"), (7, "A"), (6, "C"), (6, "D"), (8, "C"), (9, "D")]
    warc.archive_pages(spark.createDataFrame([(i, "u", h, "") for i, h in rows], SCHEMA), f"file://{tmp_path}/archives")
    out = spark.read.format("warc").load(f"file://{tmp_path}/archives").collect()
    assert len(out) == len(rows)
    assert sorted((r["record_id"], bytes(r["payload"])) for r in out if r["record_type"] == "response") == [
        ("urn:page:5", b"B"), ("urn:page:7", b"A"), ("urn:page:8", b"C"), ("urn:page:9", b"D")]


def test_all_kinds_of_records_however_they_are_packed(spark, tmp_path):
    kinds = ["warcinfo", "request", "response", "resource", "metadata", "conversion"]
    record = lambda kind, body: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\n"
                                 f"Content-Type: text/plain\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
    bodies = {kind: f"{kind}\r\n\r\n".encode() * 20_000 for kind in kinds}
    records = [record(*b) for b in bodies.items()]
    whole = b"".join(records)
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(whole))
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(gzip.compress(whole[i:i + 70_001]) for i in range(0, len(whole), 70_001)))
    (tmp_path / "each.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "plain.warc").write_bytes(whole)
    warc.use_warc(spark)
    table = spark.read.format("warc").load(f"file://{tmp_path}")
    assert sorted((r["record_type"], bytes(r["payload"])) for r in table.collect()) == sorted([*bodies.items()] * 4)
    assert [bytes(r["payload"]) for r in table.where("record_type = 'conversion'").collect()] == [bodies["conversion"]] * 4
