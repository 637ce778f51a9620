"""Row filters, sentinel handling, label coding, column selection and checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.functions.text import loose_missing, missing_or_sentinel, norm
from propensia.sources.schemas import FEATURES

SENTINEL = "unknown"


def sentinel_to_null(df: DataFrame, columns: Sequence[str] = ("job", "education", "contact"),
                     sentinel: str = SENTINEL) -> DataFrame:
    """Turn values exactly equal to the sentinel into NULL; everything else is kept."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel)) for c in columns})


def drop_missing_rows(df: DataFrame, columns: Sequence[str] = ("job", "education"),
                      sentinel: str = SENTINEL) -> DataFrame:
    """Drop rows where any listed column is NULL or exactly the sentinel."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | missing_or_sentinel(c, sentinel)
    return df.where(~cond)


def filter_unknown_rows(df: DataFrame, columns: Sequence[str] = ("job", "education"),
                        sentinel: str = SENTINEL) -> DataFrame:
    """Drop rows where a listed column is NULL, blank, or the sentinel in any case or padding.

    Kept rows are returned with their stored values.
    """
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull() | loose_missing(c, sentinel)
    return df.where(~cond)


def encode_label(df: DataFrame, column: str = "y", strict: bool = False) -> DataFrame:
    """Add ``label`` (1 for exactly 'yes', 0 for exactly 'no', else NULL) and
    ``lenient_label`` (1 for exactly 'yes', else 0).

    In strict mode, any value other than 'no' or 'yes' raises, naming how many rows are bad.
    """
    y = F.col(column)
    out = df.withColumns(
        {
            "label": F.when(y == "yes", F.lit(1)).when(y == "no", F.lit(0)).cast("tinyint"),
            "lenient_label": F.when(y == "yes", F.lit(1)).otherwise(F.lit(0)).cast("tinyint"),
        }
    )
    if strict:
        bad = out.where(F.col("label").isNull()).count()
        if bad:
            raise ValueError(f"{bad} rows have an outcome other than 'no' or 'yes' in {column!r}")
    return out


def select_columns(df: DataFrame, include: Sequence[str] | None = None,
                   exclude: Sequence[str] | None = None, strict: bool = True) -> DataFrame:
    """Keep the ``include`` columns (in that order) or drop the ``exclude`` ones.

    The strict form fails on a name the table lacks; the lenient form skips it.
    """
    names = include if include is not None else (exclude or [])
    absent = [c for c in names if c not in df.columns]
    if absent and strict:
        raise ValueError(f"columns not in the table: {absent}")
    if include is not None:
        return df.select(*[F.col(f"`{c}`") for c in include if c in df.columns])
    return df.drop(*[c for c in names if c in df.columns])


def select_features(df: DataFrame, label: str = "y", key: str = "row_id",
                    strict: bool = True) -> DataFrame:
    """The key, the thirteen profile features and the label, in that order."""
    return select_columns(df, include=[key, *FEATURES, label], strict=strict)


def drop_features(df: DataFrame, columns: Sequence[str], strict: bool = True) -> DataFrame:
    """Drop columns; the strict form fails on a column the table lacks."""
    return select_columns(df, exclude=columns, strict=strict)


def validate_dataset(df: DataFrame, key: str = "row_id", label: str = "y") -> DataFrame:
    """One row per input check with the number of failing rows.

    All row-level checks come from one aggregation by key, followed by a global
    one over the per-key counts, so the table is scanned and shuffled once.
    """
    spark = df.sparkSession
    required = [key, label, "job", "education", "contact"]
    missing = [c for c in required if c not in df.columns]
    if missing:
        rows = [("required_columns", 1)]
        return spark.createDataFrame(rows, "check_name string, failing_rows bigint").withColumn(
            "passed", F.col("failing_rows") == 0
        )
    day_bad = (F.col("day").isNotNull() & ~F.col("day").between(1, 31)) if "day" in df.columns else F.lit(False)
    dur_bad = (F.col("duration") < 0) if "duration" in df.columns else F.lit(False)
    y = F.col(label)
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y.isNull() | ~y.isin("no", "yes")).alias("label_bad"),
        F.count_if(day_bad).alias("day_bad"),
        F.count_if(F.coalesce(dur_bad, F.lit(False))).alias("dur_bad"),
        F.max(~missing_or_sentinel("contact")).alias("known"),
    )
    total = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("repeated"),
        F.coalesce(F.sum("label_bad"), F.lit(0)).alias("label_bad"),
        F.coalesce(F.sum("day_bad"), F.lit(0)).alias("day_bad"),
        F.coalesce(F.sum("dur_bad"), F.lit(0)).alias("dur_bad"),
        F.coalesce(F.max("known"), F.lit(False)).alias("known"),
    )
    checks = [
        ("required_columns", F.lit(0)),
        ("non_empty", F.when(F.col("rows") == 0, 1).otherwise(0)),
        ("row_id_not_null", F.col("null_key")),
        ("row_id_repeated", F.col("repeated")),
        ("label_domain", F.col("label_bad")),
        ("day_range", F.col("day_bad")),
        ("duration_negative", F.col("dur_bad")),
        ("known_contact", F.when(F.col("known"), 0).otherwise(1)),
    ]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check_name"), v.cast("bigint").alias("failing_rows")) for n, v in checks])
    )
    return total.select(stacked.alias("c")).select(
        "c.check_name", "c.failing_rows", (F.col("c.failing_rows") == 0).alias("passed")
    )


def usable_updates(updates: DataFrame, key: str = "row_id") -> DataFrame:
    """Corrections that read yes or no, coded 1/0."""
    y = norm("y")
    return updates.where(y.isin("yes", "no")).select(
        key, "update_id", "updated_at", F.when(y == "yes", 1).otherwise(0).cast("tinyint").alias("label")
    )


def latest_labels(updates: DataFrame, key: str = "row_id") -> DataFrame:
    """Per key, the latest usable correction (by time, then larger update_id) coded 1/0,
    with the number of usable corrections.

    A max over a struct is a hash aggregate with map-side combine, so a key with
    many corrections never gathers its rows in one place.
    """
    usable = usable_updates(updates, key)
    return usable.groupBy(key).agg(
        F.max(F.struct("updated_at", "update_id", "label")).alias("latest"),
        F.count(F.lit(1)).alias("n_updates"),
    ).select(key, F.col("latest.label").alias("label"), F.col("latest.update_id").alias("last_update_id"),
             "n_updates")


def attach_labels(features: DataFrame, labels: DataFrame, key: str = "row_id",
                  label: str = "label") -> DataFrame:
    """Inner join of features and labels on the key; a label whose name collides with
    a feature column is renamed ``__target__``."""
    target = "__target__" if label in features.columns else label
    right = labels.select(key, F.col(label).alias(target))
    return features.join(right, key, "inner")


def align_on_keys(left: DataFrame, right: DataFrame, key: str = "row_id") -> tuple[DataFrame, DataFrame]:
    """Rows of each side whose key the other side knows (semi joins; never multiplies rows)."""
    return left.join(right.select(key), key, "left_semi"), right.join(left.select(key), key, "left_semi")
