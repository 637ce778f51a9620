"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensia.session import table_path
from propensia.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contacts")


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaigns")


def outcome_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outcome_updates")


def prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prospects")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")
