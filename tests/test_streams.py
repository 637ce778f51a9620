"""Streams take small files together, and white space is stripped by looking at the ends of a text."""

import datetime
import os

from pyspark.sql import functions as F

from propensia.functions.text import strip_space


def test_white_space_of_every_kind_is_stripped(spark):
    df = spark.range(0x3100).select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c")).select(
        F.concat("c", "c", F.lit("a"), "c", F.lit("b"), "c").alias("text"))
    as_pattern = F.regexp_replace("text", r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    assert df.where(~strip_space("text").eqNullSafe(as_pattern)).isEmpty()
    assert df.where(F.length(strip_space("text")) < F.length("text")).count() == 25
