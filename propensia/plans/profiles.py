"""Profiling and cleaning jobs over the contact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import cleaning, profiling
from propensia.plans.common import NUMERIC, clean, known
from propensia.session import table_path
from propensia.sources import tables
from propensia.sources.schemas import FEATURES

MEASURED = ["age", "balance", "duration", "campaign", "day"]


def rate_by_segment(spark: SparkSession, data_dir: str, column: str = "job") -> DataFrame:
    """Which segments to prioritise: positive rate per level of ``column``."""
    return profiling.rate_by_segment(known(spark, data_dir, column, "label"), column).select(
        "level", "rows", "positives", "rate", "rank"
    )


def rate_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rate_by_campaign(clean(spark, data_dir, "campaign_id", "called_at", "loaded_at", "label"),
                                      tables.campaigns(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_profile(tables.contacts(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_profile(tables.contacts(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_counts(clean(spark, data_dir, *FEATURES, "label"), [*FEATURES, "label"])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "day", "label"]
    return profiling.value_counts(clean(spark, data_dir, *cols), cols)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_balance(clean(spark, data_dir, "label"))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_summary(clean(spark, data_dir, *MEASURED), MEASURED)


def box_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_summary(
        clean(spark, data_dir, *MEASURED, "label"), MEASURED, by=["label"]
    )


def box_summary_approx(spark: SparkSession, data_dir: str, accuracy: int = 20000) -> DataFrame:
    return profiling.box_summary(
        clean(spark, data_dir, *MEASURED), MEASURED, approx_accuracy=accuracy
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.iqr_outliers(clean(spark, data_dir, *MEASURED), MEASURED)


def sentinel_to_null(spark: SparkSession, data_dir: str, sentinel: str = "unknown") -> DataFrame:
    raw = tables.contacts(spark, data_dir).select("row_id", "job", "education", "contact")
    return cleaning.sentinel_to_null(raw, sentinel=sentinel)


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.contacts(spark, data_dir).select("row_id", "job", "education", "contact", "y")
    return cleaning.drop_missing_rows(raw, ["job", "education"])


def filter_unknown_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.contacts(spark, data_dir).select("row_id", "job", "education", "contact", "y")
    return cleaning.filter_unknown_rows(raw, ["job", "education"])


def encode_label(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    raw = tables.contacts(spark, data_dir).select("row_id", "y")
    return cleaning.encode_label(raw, strict=strict)


def select_features(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    return cleaning.select_features(tables.contacts(spark, data_dir), strict=strict)


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input checks; columns count as there only if the files themselves hold them."""
    stored = spark.read.parquet(table_path(data_dir, "contacts")).columns
    contacts = tables.contacts(spark, data_dir)
    return cleaning.validate_dataset(contacts.select(*[c for c in contacts.columns if c in stored]))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = clean(spark, data_dir, keep=("y",)).select("row_id", "y", "job", "education", "contact", "duration")
    labels = cleaning.latest_labels(tables.outcome_updates(spark, data_dir))
    return cleaning.attach_labels(feats, labels.select("row_id", F.col("label").alias("y")), label="y")


def align_on_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts = tables.contacts(spark, data_dir).select("row_id")
    scores = tables.model_scores(spark, data_dir).select("row_id", "score_id")
    left, right = cleaning.align_on_keys(contacts, scores)
    return left.select(
        F.lit("features").alias("side"), F.col("row_id").alias("key_id"), F.lit(None).cast("bigint").alias("source_id")
    ).unionByName(
        right.select(F.lit("scores").alias("side"), F.col("row_id").alias("key_id"), F.col("score_id").alias("source_id"))
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n clean contacts with the smallest row_id (a top-n, so each task keeps n)."""
    cols = ["row_id", "age", "job", "marital", "education", "balance", "contact", "month", "duration", "label"]
    return clean(spark, data_dir).select(*cols).orderBy("row_id").limit(n)


