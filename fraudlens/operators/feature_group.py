"""Feature store records: a transaction id, an event time and the numeric features."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.times import utc_date
from fraudlens.operators.features import engineer_features
from fraudlens.schemas import FEATURE_TYPES, LABEL, NUMERIC_FEATURES

RECORD_TYPES = {
    "transaction_id": "string",
    "event_time": "timestamp",
    **{name: FEATURE_TYPES[name] for name in NUMERIC_FEATURES},
}


def to_records(transactions: DataFrame) -> DataFrame:
    """Convert each raw transaction to a feature record."""
    return engineer_features(transactions, categories=(), keep=["event_time"]).select(
        *RECORD_TYPES
    )


def validate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid rows with an ``event_date`` and rejected rows with a ``reject_reason``.

    Raises ``ValueError`` on a schema mismatch, which is a caller error rather than a data quality issue.
    """
    if dict(records.dtypes) != RECORD_TYPES:
        raise ValueError(
            f"Feature records must have the fields {RECORD_TYPES}, not {dict(records.dtypes)}"
        )
    is_missing_id = F.col("transaction_id").isNull() | (F.col("transaction_id") == "")
    is_rejected = is_missing_id | F.col("event_time").isNull()
    reason = F.when(is_missing_id, "missing:transaction_id").otherwise(
        "missing:event_time"
    )
    return (
        records.filter(~is_rejected).withColumn(
            "event_date", utc_date(F.col("event_time"))
        ),
        records.filter(is_rejected).withColumn("reject_reason", reason),
    )


def _newest() -> Column:
    """Select the latest record by event time, breaking ties by the greatest feature values (nulls sort lowest).

    This is a total order, so the result is deterministic regardless of partitioning or duplicates.
    """
    return F.max(F.struct("event_time", *NUMERIC_FEATURES)).alias("newest")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each transaction, without merging fields across versions."""
    return (
        records.groupBy("transaction_id")
        .agg(_newest())
        .select("transaction_id", "newest.*")
    )


def get_records_as_of(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each transaction's latest record and version count as of ``cutoff``."""
    cutoff_date = cutoff.astimezone(timezone.utc).date()
    return (
        history.filter(
            (F.col("event_date") <= cutoff_date) & (F.col("event_time") <= cutoff)
        )
        .groupBy("transaction_id")
        .agg(_newest(), F.count_distinct("event_time").alias("known_versions"))
        .select("transaction_id", "newest.*", "known_versions")
    )


def build_training_sets(
    history: DataFrame, labels: DataFrame, cutoffs: Mapping[str, datetime]
) -> DataFrame:
    """Build a point-in-time training set per named cutoff from transactions with both a record and a label by then.

    Uses the latest label, preferring fraud on ties. Data after the cutoff is excluded, except that
    ``revised_later`` indicates a later record exists. All cutoffs share one aggregation with no join.
    """
    event_time = F.col("event_time")
    as_of = F.col("as_of")
    records = history.select(
        "transaction_id",
        event_time,
        F.struct(event_time, *NUMERIC_FEATURES).alias("record"),
    )
    valid_labels = labels.filter(F.col(LABEL).isin(0, 1))
    label_events = valid_labels.select(
        "transaction_id", event_time, F.struct(event_time, LABEL).alias("label")
    )
    cutoff_map = F.map_from_arrays(
        F.lit(list(cutoffs)), F.lit(list(cutoffs.values()))
    ).cast("map<string, timestamp>")
    latest_aggs = [
        F.max(F.when(event_time <= as_of, F.col(name))).alias(name)
        for name in ("record", "label")
    ]
    return (
        records.unionByName(label_events, allowMissingColumns=True)
        .select("*", F.explode(cutoff_map).alias("training_set", "as_of"))
        .groupBy("training_set", "transaction_id", as_of)
        .agg(
            *latest_aggs,
            F.bool_or((event_time > as_of) & F.col("record").isNotNull()).alias(
                "revised_later"
            ),
        )
        .filter(F.col("record").isNotNull() & F.col("label").isNotNull())
        .select(
            "training_set",
            "transaction_id",
            as_of,
            "record.*",
            f"label.{LABEL}",
            "revised_later",
        )
    )
