"""Analyst reports on transactions and features. Each is one aggregation with a map-side combine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.features import decode_merchant
from fraudlens.functions.times import utc_week_start
from fraudlens.schemas import LABEL

# Class weight of fraud relative to legitimate rows, used when weights are not derived from the data.
FRAUD_WEIGHT = 45.0


def fraud_rate_by_merchant(features: DataFrame) -> DataFrame:
    """Compute transaction count, fraud count and fraud rate per merchant category. Totals include unlabelled rows."""
    # Use decimal arithmetic so that a rate of exactly x.xx5 is rounded up.
    fraud_pct = (
        F.col("fraud_count").cast("decimal(19, 0)") * 100 / F.col("total_transactions")
    )
    return (
        features.groupBy(decode_merchant().alias("merchant_category"))
        .agg(
            F.count("*").alias("total_transactions"), F.sum(LABEL).alias("fraud_count")
        )
        .withColumn("fraud_rate_pct", F.round(fraud_pct, 2).cast("double"))
    )


def weekly_risk_flags(features: DataFrame) -> DataFrame:
    """Count the transactions that raised each risk flag, per UTC week of ``event_time``."""
    is_high_velocity = F.col("high_velocity") == 1
    return (
        features.filter(F.col("event_time").isNotNull())
        .groupBy(utc_week_start(F.col("event_time")).alias("week_start"))
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_if(is_high_velocity).alias("high_velocity_count"),
            F.count_if(F.col("is_night") == 1).alias("night_count"),
            F.count_if(F.col("far_from_home") == 1).alias("far_from_home_count"),
            F.count_if(F.col("new_card") == 1).alias("new_card_count"),
            F.count_if(is_high_velocity & (F.col(LABEL) == 1)).alias(
                "high_velocity_frauds"
            ),
        )
    )


def fixed_weight(fraud_weight: float = FRAUD_WEIGHT) -> Column:
    """Return the class weight: ``fraud_weight`` for fraud, 1 for legitimate and null for unlabelled rows."""
    return F.when(F.col(LABEL) == 1, float(fraud_weight)).when(F.col(LABEL) == 0, 1.0)


def label_summary(transactions: DataFrame) -> DataFrame:
    """Summarise class balance: row count and share per label, plus class weights for labels 0 and 1."""
    row_count = F.col("row_count")
    is_labelled = F.col(LABEL).isin(0, 1)
    counts = transactions.groupBy(LABEL).agg(F.count("*").alias("row_count"))
    totals = counts.agg(
        F.struct(
            F.sum(row_count).alias("all"),
            F.sum(F.when(is_labelled, row_count)).alias("labelled"),
        )
    )
    return counts.withColumn("total", totals.scalar()).select(
        LABEL,
        row_count,
        (row_count / F.col("total.all")).alias("row_share"),
        F.when(is_labelled, row_count / F.col("total.labelled")).alias(
            "labelled_share"
        ),
        F.when(is_labelled, F.col("total.labelled") / (row_count * 2)).alias(
            "balanced_weight"
        ),
        fixed_weight().alias("fixed_weight"),
    )
