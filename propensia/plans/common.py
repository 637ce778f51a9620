"""Inputs shared by the jobs: the clean contact table and its common subsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators.cleaning import drop_missing_rows
from propensia.session import stored
from propensia.sources import tables
from propensia.sources.ingest import clean_contacts

# Contacts called before this instant (2025-07-01 00:00 UTC, in epoch seconds)
# are the fitting rows of every fit-then-apply job; later ones are applied to.
FIT_CUTOFF_EPOCH = 1751328000

CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan", "contact", "month"]
NUMERIC = ["age", "balance", "day", "duration", "campaign"]


def fit_rows_filter(column: str = "called_at") -> Column:
    return F.col(column) < F.timestamp_seconds(F.lit(FIT_CUTOFF_EPOCH))


def clean(spark: SparkSession, data_dir: str, *columns: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid contacts, one per row_id, text normalised, label 0/1. Naming the columns needed beside
    ``row_id`` spares reading and comparing the others."""
    return clean_contacts(tables.contacts(spark, data_dir), keep, columns or None)


def known(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean contacts whose job and education are known; ``columns`` as for ``clean``."""
    return drop_missing_rows(clean(spark, data_dir, *columns, *(["job", "education"] if columns else [])), ["job", "education"])


def fit_and_apply(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean contacts split at the fitting cut-off: (older, newer). They are cleaned once and
    stored, as every step that is fitted reads them again."""
    c = stored(clean(spark, data_dir), "clean-contacts")
    return c.where(fit_rows_filter()), c.where(~fit_rows_filter())
