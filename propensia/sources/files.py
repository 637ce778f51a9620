"""File sinks and sources: headed CSV exports and split-partitioned Parquet stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV settings that keep every value: NULL is written as \N and a blank string as
# "", padding and tabs are kept, quoted fields may span lines, timestamps keep
# microseconds. Text that begins with a backslash gets another, so none looks like NULL.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
#: A file whose fields may span lines is read by one task, so none gets more rows than this.
ROWS_PER_FILE = 250_000


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with all its text columns changed."""
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, StringType)})


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV files; re-running replaces them."""
    rows = _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    rows.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV read with a declared schema (never inferred)."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="").csv(path)
    return _texts(rows, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))


def write_stages(df: DataFrame, path: str, partition: str = "split") -> None:
    """Write a table partitioned by split; re-running replaces the whole table."""
    df.write.mode("overwrite").partitionBy(partition).parquet(path)


def read_stage(spark: SparkSession, path: str, split: str | None = None, partition: str = "split") -> DataFrame:
    """Read all splits, or one: the filter on the partition column prunes the other folders."""
    df = spark.read.parquet(path)
    return df if split is None else df.where(F.col(partition) == split)
