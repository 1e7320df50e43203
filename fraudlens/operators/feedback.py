"""Evaluate live fraud decisions against delayed labels.

A ledger entry aggregates all rows of a transaction for one model. Merging entries is order-independent
and idempotent, so late and duplicate rows need no special handling.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numbers import ratio_or_zero
from fraudlens.functions.times import utc_date
from fraudlens.operators.features import engineer_features, is_complete
from fraudlens.operators.scoring import SCORE, Model, is_flagged, score_with_models
from fraudlens.schemas import LABEL

LEDGER_KEY = ["transaction_id", "model_variant"]
LEDGER_SCHEMA = f"""
    transaction_id string, model_variant string, decided_at timestamp, {SCORE} double, {LABEL} bigint,
    first_labelled_at timestamp, last_labelled_at timestamp"""

_DAILY_KEY = ["model_variant", "decision_date"]
_COUNT_COLUMNS = (
    "decisions",
    "awaiting_label",
    "labelled_later",
    "tp",
    "fp",
    "fn",
    "tn",
)
DAILY_METRICS_SCHEMA = f"""
    model_variant string, decision_date date, {", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)},
    precision_score double, recall double"""


def merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Keep the earliest decision and latest label per transaction and model, breaking ties by highest value."""
    decision = F.when(
        F.col("decided_at").isNotNull(), F.struct(-F.unix_micros("decided_at"), SCORE)
    )
    return entries.groupBy(*LEDGER_KEY).agg(
        F.min("decided_at").alias("decided_at"),
        F.max(decision)[SCORE].alias(SCORE),
        F.max(F.struct("last_labelled_at", LABEL))[LABEL].alias(LABEL),
        F.min("first_labelled_at").alias("first_labelled_at"),
        F.max("last_labelled_at").alias("last_labelled_at"),
    )


def build_ledger_entries(
    transactions: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Build ledger entries from rows with an event time. Decisions require complete features; labels do not."""
    event_time = F.col("event_time")
    features_df = engineer_features(
        transactions.filter(event_time.isNotNull()), keep=["event_time"]
    )
    is_scorable = is_complete(features_df)
    is_labelled = F.col(LABEL).isin(0, 1)
    return merge_ledger_entries(
        score_with_models(features_df, models).select(
            *LEDGER_KEY,
            F.when(is_scorable, event_time).alias("decided_at"),
            F.when(is_scorable, F.col(SCORE)).alias(SCORE),
            F.when(is_labelled, F.col(LABEL)).alias(LABEL),
            F.when(is_labelled, event_time).alias("first_labelled_at"),
            F.when(is_labelled, event_time).alias("last_labelled_at"),
        )
    )


def _count_deltas(entries: DataFrame, sign: int) -> DataFrame:
    flagged = is_flagged()
    is_fraud = F.col(LABEL) == 1
    conditions = {
        "decisions": F.lit(True),
        "awaiting_label": F.col(LABEL).isNull(),
        "labelled_later": F.col("first_labelled_at") > F.col("decided_at"),
        "tp": flagged & is_fraud,
        "fp": flagged & ~is_fraud,
        "fn": ~flagged & is_fraud,
        "tn": ~flagged & ~is_fraud,
    }
    deltas = [
        F.when(condition, sign).otherwise(0).cast("bigint").alias(name)
        for name, condition in conditions.items()
    ]
    decisions_df = entries.filter(F.col("decided_at").isNotNull())
    return decisions_df.select(
        "model_variant", utc_date(F.col("decided_at")).alias("decision_date"), *deltas
    )


def update_daily_metrics(
    metrics_df: DataFrame, old_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Incrementally update each model's daily metrics for replaced entries, without rescanning the ledger."""
    retracted_df = metrics_df.select(*_DAILY_KEY, *_COUNT_COLUMNS).unionByName(
        _count_deltas(old_entries, -1)
    )
    totals_df = (
        retracted_df.unionByName(_count_deltas(new_entries, 1))
        .groupBy(*_DAILY_KEY)
        .agg(*[F.sum(c).alias(c) for c in _COUNT_COLUMNS])
    )
    tp, fp, fn = map(F.col, ("tp", "fp", "fn"))
    ratios = {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
    }
    return totals_df.filter(F.col("decisions") > 0).withColumns(ratios)
