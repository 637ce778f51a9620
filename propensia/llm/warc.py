"""WARC archives as a Spark data source, and pages archived in them without repeated payloads.

``spark.dataSource.register(WarcDataSource)`` makes the format ``warc`` known.

Reading plans one partition for each file. A record's headers are parsed first; filters on its type
and other header columns, pushed down by Spark where
``spark.sql.python.filterPushdown.enabled`` is set, then decide whether its payload
is decoded at all. The option ``payload`` = ``false`` never decodes one. Records may be
plain or gzipped, one or many to a gzip member. Members written here say how long they are
(the gzip extra field ``sl``), so an unwanted one is stepped over without being inflated.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import time
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)

from propensia.llm.common import read, stored
from propensia.session import scratch_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
#: Columns and the header fields that hold them.
FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
          "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
#: Says of a revisit that its payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = b"\r\n\r\n"
CHUNK = 1 << 16
BATCH_BYTES = 8 << 20
FILE_BYTES = 256 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(name: str, value: object) -> str:
    """A header line; line breaks within a value are percent-encoded."""
    return "" if value is None else f"{name}: {str(value).replace(chr(13), '%0D').replace(chr(10), '%0A')}\r\n"


def record_bytes(row: Row) -> bytes:
    """A record of the given columns as one gzip member that tells its length."""
    block = b""
    if row["payload"] is not None:
        block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(row["payload"])
                 + BREAK + bytes(row["payload"]))
    angled = lambda name: row[name] and f"<{row[name]}>"
    head = "WARC/1.1\r\n" + "".join([
        _line("WARC-Type", row["record_type"]), _line("WARC-Record-ID", angled("record_id")),
        _line("WARC-Date", time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())), _line("WARC-Target-URI", row["target_uri"]),
        _line("WARC-Refers-To", angled("refers_to")), _line("WARC-Profile", SAME_PAYLOAD if row["record_type"] == "revisit" else None),
        _line("WARC-Payload-Digest", row["payload_digest"] and "sha1:" + row["payload_digest"]),
        _line("WARC-Payload-Length", row["payload_bytes"]), _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", len(block))]) + "\r\n"
    raw = head.encode("utf-8", "replace") + block + BREAK
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(raw) + packer.flush()
    length = 24 + len(packed) + 8
    extra = b"sl" + struct.pack("<HII", 8, length if length < 1 << 32 else 0, len(raw) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + packed
            + struct.pack("<II", zlib.crc32(raw), len(raw) & 0xFFFFFFFF))


class _Records:
    """Steps through an archive: ``next()`` gives a record's headers, ``block()`` the content behind them.

    From the first gzip member on that doesn't say that it holds one record of a known
    length, the archive is read as one stream, however its records lie in members.
    """

    def __init__(self, file):
        self.file, self.at, self.stream = file, 0, None

    def _more(self) -> bytes:
        """The next decoded bytes of this record, empty at the end of a gzip member."""
        if self.unzip is None:
            return self.file.read(CHUNK)
        while not self.unzip.eof:
            raw = self.file.read(CHUNK)
            if not raw:
                raise ValueError("an archive ends within a record")
            if data := self.unzip.decompress(raw):
                return data
        return b""

    def _parse(self, lines: list[bytes]) -> dict[str, str]:
        fields = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
        self.headers = {name.strip().lower(): value.strip() for name, _, value in fields}
        self.left = int(self.headers["content-length"])
        return self.headers

    def _streamed(self) -> dict[str, str] | None:
        """The headers of the next record in the stream."""
        if self.stream is None:
            self.file.seek(self.at)
            self.stream = gzip.GzipFile(fileobj=self.file, mode="rb")
        while (line := self.stream.readline()) and not line.strip():
            pass
        if not line:
            return None
        lines = []
        while line.strip():
            lines.append(line)
            line = self.stream.readline()
        if not line:
            raise ValueError("an archive holds a record without complete headers")
        return self._parse(lines)

    def next(self) -> dict[str, str] | None:
        if self.stream:
            return self._streamed()
        self.file.seek(self.at)
        start = self.file.read(4096)
        if not start:
            return None
        self.unzip = zlib.decompressobj(31) if start[:2] == b"\x1f\x8b" else None
        self.known = whole = 0
        if self.unzip and start[3] & 4 and start[12:14] == b"sl":
            self.known, whole = struct.unpack("<II", start[16:24])
        if self.unzip and not self.known:
            return self._streamed()
        self.seen = self.unzip.decompress(start) if self.unzip else start
        while BREAK not in self.seen:
            more = self._more()
            if not more:
                raise ValueError("an archive holds a record without complete headers")
            self.seen += more
        head, _, self.seen = self.seen.partition(BREAK)
        self._parse(head.split(b"\r\n"))
        self.body_at = self.at + len(head) + len(BREAK)
        if self.unzip and (len(head) + self.left + 2 * len(BREAK)) & 0xFFFFFFFF != whole:
            return self._streamed()  # more than this record is in the member
        return self.headers

    def block(self) -> bytes:
        if self.stream:
            data = self.stream.read(self.left)
            if len(data) < self.left:
                raise ValueError("an archive ends within a record")
            self.left = 0
            return data
        length, parts, held = self.left, [self.seen], len(self.seen)
        while held < length:
            parts.append(self._more())
            if not parts[-1]:
                raise ValueError("an archive ends within a record")
            held += len(parts[-1])
        return b"".join(parts)[:length]

    def skip(self) -> None:
        """Moves on to the next record, decoding nothing more than it must."""
        if self.stream:
            while self.left:
                data = self.stream.read(min(self.left, CHUNK))
                if not data:
                    raise ValueError("an archive ends within a record")
                self.left -= len(data)
        elif self.unzip is None:
            self.at = self.body_at + self.left + len(BREAK)
        else:
            self.at += self.known


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.payload, self.filters = options["path"], options.get("payload", "true") == "true", []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes filters on columns that headers hold; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) and f.attribute[0] in FIELDS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        system, folder = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(folder, recursive=False))
        return [ArchiveFile(f.path) for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))]

    def _wanted(self, row: dict[str, object]) -> bool:
        for f in self.filters:
            value = row[f.attribute[0]]
            if value is None or isinstance(f, EqualTo) and value != f.value or isinstance(
                    f, In) and value not in f.value or isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives has no partitions
            return
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                            for n in [*FIELDS, "payload_bytes", "payload"]])
        system, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with system.open_input_file(partition.path) as file:
            records = _Records(file)
            while (headers := records.next()) is not None:
                row = {c: headers.get(name) for c, name in FIELDS.items()}
                for c in ("record_id", "refers_to"):
                    row[c] = row[c] and row[c].strip("<>")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                if self._wanted(row):
                    row |= {"payload": None, "payload_bytes": int(headers.get("warc-payload-length", -1))}
                    if self.payload and row["record_type"] != "revisit":
                        payload = records.block()
                        if headers.get("content-type", "").startswith("application/http"):
                            payload = payload.partition(BREAK)[2]
                        # Other hashes than SHA-1 in base 32, and digests of a payload in segments, can't be compared.
                        if len(row["payload_digest"] or "") == 32 and "warc-segment-number" not in headers and payload_digest(
                                payload) != row["payload_digest"]:
                            raise ValueError(f"the payload of {row['record_id']} doesn't have the digest that its headers name")
                        row |= {"payload": payload, "payload_bytes": len(payload)}
                        held += len(payload)
                    row["payload_bytes"] = None if row["payload_bytes"] < 0 else row["payload_bytes"]
                    rows.append(row)
                    if held >= BATCH_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                records.skip()
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    """Tasks write hidden files; the commit gives those of successful tasks their final names."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, rows: Iterator[Row]) -> WrittenFiles:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder, recursive=True)
        names, file = [], None
        for row in rows:
            if file is None:
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                file = system.open_output_stream(f"{folder}/_{names[-1]}.part")
            file.write(record_bytes(row))
            if file.tell() >= FILE_BYTES:
                file = file.close()
        if file is not None:
            file.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{folder}/_{name}.part", f"{folder}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.delete_file(f"{folder}/_{name}.part")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write with mode append")
        return WarcWriter(dict(self.options))


def use_warc(spark: SparkSession) -> None:
    """Makes the format known to the session and lets Spark push filters into it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, path: str, least: int = 0, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Adds a record for each page to the archives in the folder ``path``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest key
    becomes a response record; the others become revisit records that name it and hold no
    payload. NULL payloads count as empty. Rows that share key and payload are alike. A key
    may come with several payloads; key and digest together then tell which record a revisit
    means. An empty table adds no archive. Other columns are ignored.
    """
    use_warc(pages.sparkSession)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    source = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), payload.alias("payload"))
    digests = stored(source.select("_key", F.sha1("payload").alias("_sha1"), F.length("payload").alias("_bytes")), "payload-digests")
    same = stored(digests.where(F.col("_bytes") >= least).groupBy("_sha1").agg(
        F.max("_key").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "payload-groups")
    again = stored(digests.join(same, "_sha1").where("_key != _first").select(
        F.col("_key").alias("_again"), F.col("_sha1").alias("_same"), "_first").distinct(), "revisits")
    name = lambda c: F.concat(F.lit("urn:page:"), c.cast("string"))
    revisit = F.col("_first").isNotNull()
    source.withColumn("_sha1", F.sha1("payload")).join(
        again, (F.col("_key") == F.col("_again")) & (F.col("_sha1") == F.col("_same")), "left").select(
        name(F.col("_key")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("_url").alias("target_uri"), name(F.col("_first")).alias("refers_to"),
        base32(F.col("_sha1")).alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload")).write.format("warc").mode("append").save(path)


def base32(hexadecimal):
    """A 160-bit number from hexadecimal to upper-case base 32: five bits for each character."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 2), 40, "0") for i in range(1, 41, 10)])
    digits = [F.conv(F.substring(bits, i, 5), 2, 10).cast("int") + 1 for i in range(1, 161, 5)]
    return F.concat(*[F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), d, F.lit(1)) for d in digits])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages in the shared folder and tells of each what its record, read back, holds."""
    path = scratch_dir(spark, "archives")
    archive_pages(read(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    records = spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit"))
    return records.select(
        page(F.col("record_id")).alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", F.when(F.col("refers_to").isNotNull(), page(F.col("refers_to"))).alias("refers_to"))
