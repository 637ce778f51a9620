"""Exact de-duplication by progressive refinement.

1. One pass groups documents by the length of their normalised text and the hash
   of its first characters. Only groups of two or more can hold copies.
2. Those groups are marked in a bitmap of fixed size, small enough to send to every
   executor whatever the size of the corpus.
3. A second pass takes the full hash of the documents that the bitmap lets through.
   Two groups may share a bit; that costs a needless hash and changes no result.

Texts never move between executors, only keys and hashes do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.common import numbered, one_of_each, read, single_spaced, stored

PREFIX_CHARS = 256
#: 8 MB as bitmaps of 32,768 bits each, the unit of Spark's bitmap functions.
FILTER_BITS = 1 << 26


def _bit(length: Column, prefix: Column) -> Column:
    """The bit, from 1, of a group in the bitmap."""
    return F.pmod(F.xxhash64(length, prefix), F.lit(FILTER_BITS)) + 1


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept`` and the columns named in ``carry``.

    Texts are equal when they are identical after each run of ASCII white space is
    replaced by one space; NULL counts as empty. Of equal texts the document with the
    smallest key stays (one without a key only if no other has one). Rows that share
    their key are one document: they stay or go together. An empty table gives an
    empty result. Columns of ``docs`` that aren't named are ignored.
    """
    plain = single_spaced(F.col(text))
    length, prefix = F.length(plain), F.xxhash64(F.substring(plain, 1, PREFIX_CHARS))
    shared = docs.select(length.alias("length"), prefix.alias("prefix")).groupBy("length", "prefix").count().where("count > 1")
    bit = _bit(F.col("length"), F.col("prefix"))
    bitmaps = shared.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))

    own = _bit(length, prefix)
    position = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    survives = F.col("_bits").isNotNull() & (F.getbit(byte, (position % 8).cast("int")) == 1)
    hashed = stored(
        docs.select(F.col(key).alias("_key"), F.col(text).alias(text), *[F.col(c).alias(f"_carry_{c}") for c in carry])
        .withColumn("_bucket", F.bitmap_bucket_number(own))
        .join(F.broadcast(bitmaps), "_bucket", "left")
        .select("_key", *[f"_carry_{c}" for c in carry], F.when(survives, F.sha2(plain, 256)).alias("_hash")),
        "text-hashes")
    groups = stored(hashed.where("_hash is not null").groupBy("_hash").agg(
        F.min("_key").alias("_keep"), F.count(F.lit(1)).alias("_size")).where("_size > 1"), "copy-groups")

    columns = ["_key", *[f"_carry_{c}" for c in carry]]
    alone = hashed.where("_hash is null").select(*columns, F.col("_key").alias("_keep"), F.lit(1).cast("long").alias("_size"))
    compared = hashed.where("_hash is not null").join(groups, "_hash", "left").select(
        *columns, F.when(F.col("_size").isNull(), F.col("_key")).otherwise(F.col("_keep")).alias("_keep"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("_size"))
    return alone.union(compared).select(
        F.col("_key").alias(key), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col("_key").eqNullSafe(F.col("_keep")).alias("kept"), *[F.col(f"_carry_{c}").alias(c) for c in carry])


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row for each text, columns unchanged.

    Texts are compared as in ``exact_duplicates``, and the row with the smallest key stays.
    Rows count one by one, also where keys are missing or repeated.
    """
    rows = numbered(docs)
    copies = exact_duplicates(rows.select("_row", F.col(key).alias("_id"), text), "_row", text, carry=("_id",)).where("group_size > 1")
    return one_of_each(rows, copies, "keep_id", "_id")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and the digest of its normalised text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return exact_duplicates(docs.withColumn("text_sha256", F.sha2(single_spaced(F.col("text")), 256)), carry=("text_sha256",))
