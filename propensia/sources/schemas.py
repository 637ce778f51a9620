"""Declared schemas of the raw tables; reads never infer types."""

from pyspark.sql.types import (
    ByteType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The thirteen profile features of a contact, in their natural order.
FEATURES = [
    "age", "job", "marital", "education", "default", "balance", "housing",
    "loan", "contact", "day", "month", "duration", "campaign",
]
TEXT_FEATURES = ["job", "marital", "education", "default", "housing", "loan", "contact", "month"]
NUMERIC_FEATURES = ["age", "balance", "day", "duration", "campaign"]


def _f(name, dtype):
    return StructField(name, dtype, True)


_PROFILE = [
    _f("age", LongType()), _f("job", StringType()), _f("marital", StringType()),
    _f("education", StringType()), _f("default", StringType()), _f("balance", LongType()),
    _f("housing", StringType()), _f("loan", StringType()), _f("contact", StringType()),
    _f("day", LongType()), _f("month", StringType()), _f("duration", LongType()),
    _f("campaign", LongType()),
]

CONTACTS = StructType(
    [
        _f("row_id", LongType()), _f("customer_id", LongType()), _f("campaign_id", LongType()),
        _f("called_at", TimestampType()), _f("loaded_at", TimestampType()),
        *_PROFILE,
        _f("y", StringType()), _f("call_notes", StringType()),
    ]
)

CAMPAIGNS = StructType(
    [
        _f("campaign_id", LongType()), _f("campaign_code", StringType()),
        _f("channel", StringType()), _f("starts_on", DateType()), _f("ends_on", DateType()),
        _f("offer_rate_pct", DoubleType()), _f("budget_eur", LongType()),
    ]
)

OUTCOME_UPDATES = StructType(
    [
        _f("update_id", LongType()), _f("row_id", LongType()), _f("y", StringType()),
        _f("updated_at", TimestampType()), _f("source", StringType()),
    ]
)

PROSPECTS = StructType(
    [
        _f("prospect_id", LongType()), _f("submitted_at", TimestampType()),
        _f("campaign_id", LongType()), *_PROFILE,
    ]
)

MODEL_SCORES = StructType(
    [
        _f("score_id", LongType()), _f("model_name", StringType()),
        _f("scored_at", TimestampType()), _f("row_id", LongType()),
        _f("label", ByteType()), _f("prediction", ByteType()), _f("proba", DoubleType()),
    ]
)

SCHEMAS = {
    "contacts": CONTACTS,
    "campaigns": CAMPAIGNS,
    "outcome_updates": OUTCOME_UPDATES,
    "prospects": PROSPECTS,
    "model_scores": MODEL_SCORES,
}
