"""Evaluation jobs over the logged output of trained models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import calibration, metrics, paired
from propensia.plans.modelling import _tag
from propensia.session import job_dir
from propensia.sources import tables

BY_MODEL = ["model_name"]


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores with repeated copies (same score_id) counted once."""
    return tables.model_scores(spark, data_dir).dropDuplicates(["score_id"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(scores(spark, data_dir), BY_MODEL)


def evaluate_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metrics per model; the confusion matrix and per-class report are written alongside."""
    s = scores(spark, data_dir)
    out = out_dir or job_dir(spark, "evaluate_classifier", _tag(data_dir))
    metrics.confusion_matrix(s, BY_MODEL).write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    metrics.classification_report(s, BY_MODEL).write.mode("overwrite").parquet(f"{out}/classification_report")
    return metrics.evaluate(s, BY_MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(scores(spark, data_dir), BY_MODEL)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc_approx(scores(spark, data_dir), BY_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(scores(spark, data_dir), BY_MODEL)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(scores(spark, data_dir), BY_MODEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(scores(spark, data_dir), BY_MODEL)


def threshold_metrics(spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (0.5,)) -> DataFrame:
    return metrics.threshold_metrics(scores(spark, data_dir), BY_MODEL, thresholds)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscription rate really seen at each logged probability, never falling as it rises."""
    return calibration.isotonic_rates(scores(spark, data_dir), "model_name")


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of subscribers reached by calling only the best-scored tenth, two tenths and so on."""
    return calibration.gains_by_decile(scores(spark, data_dir), BY_MODEL)


def metrics_by_campaign(spark: SparkSession, data_dir: str, model_name: str = "gbt_final_ros") -> DataFrame:
    """F1 and ROC AUC of one model per campaign of the scored contacts."""
    s = scores(spark, data_dir).where(F.col("model_name") == model_name)
    contacts = tables.contacts(spark, data_dir).select("row_id", "campaign_id").where("campaign_id is not null").distinct()
    camps = tables.campaigns(spark, data_dir).select("campaign_id", "campaign_code")
    j = s.join(contacts, "row_id").join(camps, "campaign_id")
    by = ["campaign_id", "campaign_code"]
    cc = j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("prediction") == 1).alias("predicted"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col("label") != 1) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") != 1)).alias("fn"),
    )
    auc = metrics.roc_auc(j, by).select(*by, "roc_auc")
    return cc.join(auc, by, "left").select(*by, "n", "positives", "predicted", metrics.f1().alias("f1"), "roc_auc")


def paired_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each two models that scored the same contacts: whether one really ranks them better. A contact's latest score counts."""
    logged = scores(spark, data_dir).where(F.col("proba").isNotNull() & ~F.isnan("proba"))
    latest = logged.groupBy("model_name", "row_id").agg(F.max(F.struct("scored_at", "score_id", "label", "proba")).alias("last"))
    return paired.paired_auc_test(latest.select("model_name", "row_id", "last.label", "last.proba"))
