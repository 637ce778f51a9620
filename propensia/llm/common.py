"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.session import scratch_dir, table_path

#: A run of ASCII white space other than one single space.
_LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe
    from lost executors. Joins of stored tables can be split by Spark when a key is hot."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored, with a number of its own for each row in ``_row``: ids may be missing or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def one_of_each(rows: DataFrame, groups: DataFrame, group: str, key: str) -> DataFrame:
    """``rows`` from ``numbered``, without their numbers, and with one row for each group.

    ``groups`` has ``_row``, ``key`` and ``group``; rows that it doesn't hold all stay. The
    row with the smallest key stays, one without a key only if no other has one, and of rows
    that share the smallest key any one. All joins are by ``_row``, so large groups are spread.
    """
    groups = stored(groups.select("_row", F.col(key).alias("_key"), F.col(group).alias("_group")), "row-groups")
    first = groups.groupBy("_group").agg(F.min(F.struct(F.col("_key").isNull().alias("none"), "_key", "_row")).alias("_first"))
    gone = stored(groups.join(first.select("_first._row"), "_row", "left_anti").select("_row"), "dropped-rows")
    return rows.join(gone, "_row", "left_anti").drop("_row")


def single_spaced(text: Column) -> Column:
    """Every run of ASCII white space as one space; NULL as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _LOOSE_SPACE, " ")


def word_count(text: Column) -> Column:
    """Number of runs of characters that aren't ASCII white space."""
    line = F.trim(single_spaced(text))
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(line == "", F.lit(0)).otherwise(spaces + 1).cast("long")
