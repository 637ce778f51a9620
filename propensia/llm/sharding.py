"""Sharding by extendible hashing.

A directory is indexed by the first bits of each document's hash. A bucket that is
larger than the byte limit splits on another bit, and only that one, until every
bucket fits; several directory entries may thus lead to one bucket. Buckets are the shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.common import read, stored
from propensia.session import scratch_dir

#: Bits by which the directory grows where buckets are still too large.
STEP = 6
SHARD_BYTES = 1 << 20


def _prefix(hashed: Column, bits: Column | int) -> Column:
    """The first ``bits`` of a 64-bit hash as text of 0 and 1."""
    return F.substring(F.lpad(F.bin(hashed), 64, "0"), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def _hash(key: str, text: str) -> Column:
    return F.xxhash64(F.lit("shard"), F.col(key), F.col(text))


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``bytes``, ``shard``, ``shard_bytes``.

    ``shard`` is the hash prefix that the shard's documents share, as 0s and 1s; one
    shard for all has the empty prefix. ``bytes`` is the text's length in UTF-8, 0 for
    NULL. Shards hold at most ``limit`` bytes. A single document above the limit has a
    shard of its own, and so have rows that agree in both key and text, which no hash can
    tell apart. An empty table gives an empty result.
    """
    sized = stored(docs.select(
        F.col(key).alias("_key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("_bytes"),
        _hash(key, text).alias("_hash")), "document-hashes")
    total = sized.agg(F.sum("_bytes")).first()[0] or 0
    depth, above = max(0, math.ceil(math.log2(max(1, total / limit)))) + STEP, 0
    open_, closed = sized, None
    while True:
        # Bytes of each directory entry, then of every bucket it could belong to.
        entries = open_.groupBy(_prefix(F.col("_hash"), depth).alias("_entry")).agg(F.sum("_bytes").alias("_bytes"))
        levels = entries.withColumn("_bits", F.explode(F.sequence(F.lit(above), F.lit(depth))))
        buckets = levels.groupBy(F.substring("_entry", F.lit(1), F.col("_bits")).alias("shard")).agg(
            F.sum("_bytes").alias("shard_bytes"))
        fits = (F.col("shard_bytes") <= limit) | (F.length("shard") == 64)
        directory = stored(levels.select("_entry", F.substring("_entry", F.lit(1), F.col("_bits")).alias("shard")).join(
            buckets.where(fits), "shard").groupBy("_entry").agg(
            F.min(F.struct(F.length("shard").alias("bits"), "shard", "shard_bytes")).alias("_bucket")), "shard-directory")
        placed = open_.withColumn("_entry", _prefix(F.col("_hash"), depth)).join(directory, "_entry", "left")
        done = placed.where("_bucket is not null").select("_key", "_bytes", "_bucket.shard", "_bucket.shard_bytes")
        closed = done if closed is None else closed.union(done)
        open_ = stored(placed.where("_bucket is null").select(*sized.columns), "oversized-buckets")
        if open_.isEmpty():
            return closed.select(F.col("_key").alias(key), F.col("_bytes").alias("bytes"), "shard", "shard_bytes")
        above, depth = depth + 1, min(64, depth + STEP)


def document_shards(spark: SparkSession, data_dir: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Writes all documents in shards of at most 1 MB of text and tells where each was read back."""
    docs, path = read(spark, data_dir, "documents").select("doc_id", "text"), scratch_dir(spark, "shards")
    write_shards(docs, path, limit)
    rows = spark.read.schema(docs.schema.add("shard", "string")).parquet(path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), F.substring("shard", 2, 64).alias("shard"))
    return rows.join(rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes")), "shard").select(
        "doc_id", "bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int, key: str = "doc_id", text: str = "text") -> None:
    """Writes ``docs`` to ``path`` as Parquet, one folder ``shard=...`` for each shard.

    Each row finds its shard by its own hash, so keys may be missing or repeated.
    """
    shards = stored(assign_shards(docs, limit, key, text).select(F.col("shard").alias("_shard")).distinct(), "shards")
    least = shards.agg(F.min(F.length("_shard"))).first()[0] or 0
    # No shard's prefix begins another's, so exactly one fits a hash.
    fits = (F.substring("_bits", 1, least) == F.substring("_shard", 1, least)) & F.col("_bits").startswith(F.col("_shard"))
    docs.withColumn("_bits", _prefix(_hash(key, text), 64)).drop("shard").join(shards, fits).withColumn(
        "shard", F.concat(F.lit("b"), "_shard")).drop("_bits", "_shard").repartition("shard").write.partitionBy("shard").parquet(path)
