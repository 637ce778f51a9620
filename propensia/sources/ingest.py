"""From raw call exports to the clean contact table.

A raw row is valid when its outcome reads yes or no after trimming and
lower-casing, its day is NULL or 1..31 and its duration is NULL or not
negative. Valid rows keep their values, with the text features normalised
(stripped, lower-cased, blank as NULL) and the outcome coded as ``label``.
Copies share a row_id and are identical, so one row per row_id remains.
Invalid rows go to a quarantine table with the reason.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensia.functions.text import norm
from propensia.sources.schemas import FEATURES, TEXT_FEATURES

KEY_COLUMNS = ["row_id", "customer_id", "campaign_id", "called_at", "loaded_at"]
CLEAN_COLUMNS = [*KEY_COLUMNS, *FEATURES, "label"]
#: About so many raw rows are compared with each other in one task, however large the table.
ROWS_PER_TASK = 250_000


def invalid_reason(df: DataFrame) -> Column:
    """NULL for a valid row, else the first rule it breaks."""
    y = norm(df["y"])
    return (
        F.when(y.isNull() | ~y.isin("yes", "no"), F.lit("label_domain"))
        .when(df["day"].isNotNull() & ~df["day"].between(1, 31), F.lit("day_range"))
        .when(df["duration"].isNotNull() & (df["duration"] < 0), F.lit("duration_negative"))
    )


def normalise(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Text features normalised and ``label`` coded; ``keep`` names raw columns to carry."""
    y = norm(df["y"])
    cols = [
        norm(df[c]).alias(c) if c in TEXT_FEATURES else df[c]
        for c in [*KEY_COLUMNS, *FEATURES]
    ]
    label = F.when(y == "yes", F.lit(1)).when(y == "no", F.lit(0)).cast("tinyint").alias("label")
    extra = [df[c].alias(c) for c in keep if c not in CLEAN_COLUMNS]
    return df.select(*cols, label, *extra)


def norm_features(df: DataFrame) -> DataFrame:
    """``df`` with its text features stripped and lower-cased, blank as NULL."""
    return df.withColumns({c: norm(df[c]) for c in TEXT_FEATURES})


def clean_contacts(raw: DataFrame, keep: tuple[str, ...] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """One normalised row per row_id of a valid raw row. Copies are equal in every column, so
    ``distinct`` finds them, which needs no sort.

    ``columns`` names what else is wanted beside ``row_id``. The others are then neither read nor
    compared, which no optimiser could tell from ``distinct`` over all of them.
    """
    rows = normalise(raw.where(invalid_reason(raw).isNull()), keep)
    if columns is not None:
        rows = rows.select("row_id", *[F.col(f"`{c}`") for c in dict.fromkeys(columns) if c != "row_id"])
    return _near_copies(rows, raw.count()).distinct()


def _near_copies(rows: DataFrame, n: int) -> DataFrame:
    """``rows`` dealt by row_id. Copies then meet in tasks whose number grows with the table, and
    no task has to remember the distinct rows of a whole piece of a file."""
    tasks = math.ceil(n / ROWS_PER_TASK)
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, "row_id")
    return rows.repartition("row_id")


def quarantine(raw: DataFrame) -> DataFrame:
    """Every invalid raw row, as stored, with the rule it breaks."""
    return raw.withColumn("reason", invalid_reason(raw)).where(F.col("reason").isNotNull())
