"""Queries on raw card transactions: file I/O, feature engineering, reports and training data preparation."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import reports, sampling
from fraudlens.operators.features import (
    engineer_features,
    is_complete,
    filter_labelled_examples,
)
from fraudlens.plans import features as jobs
from fraudlens.schemas import FEATURES, LABEL, TABLES
from fraudlens.session import new_temp_path
from fraudlens.sources.exchange import read_csv, write_csv
from fraudlens.sources.tables import read_table, table_path

TRANSACTIONS_TABLE = "card_transactions"
TRAINING_CUTOFF = datetime(2025, 3, 21, tzinfo=timezone.utc)


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic transactions matching the source row count, write them to CSV and read them back."""
    row_count = read_table(spark, data_dir, TRANSACTIONS_TABLE).count()
    return jobs.generate_transactions(
        spark, row_count, new_temp_path(spark, "synthetic")
    )


def transactions_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the transactions through CSV. NaN and empty strings become null; other values are unchanged."""
    csv_dir = new_temp_path(spark, "exchange")
    write_csv(read_table(spark, data_dir, TRANSACTIONS_TABLE), csv_dir)
    return read_csv(spark, csv_dir, TABLES[TRANSACTIONS_TABLE])


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Parquet feature table from transactions staged as CSV, their upstream format."""
    work_dir = new_temp_path(spark, "features")
    write_csv(
        read_table(spark, data_dir, TRANSACTIONS_TABLE).drop("event_time"),
        f"{work_dir}/raw",
    )
    return jobs.build_feature_table(spark, f"{work_dir}/raw", f"{work_dir}/features")


def fraud_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraud rate per merchant category from the feature table registered in the catalog."""
    work_dir = new_temp_path(spark, "fraud-rates")
    jobs.build_feature_table(
        spark, table_path(data_dir, TRANSACTIONS_TABLE), f"{work_dir}/features"
    )
    return jobs.report_fraud_rates(spark, f"{work_dir}/features", f"{work_dir}/results")


def weekly_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions with high-velocity and other risk flags per week."""
    return reports.weekly_risk_flags(
        engineer_features(
            read_table(spark, data_dir, TRANSACTIONS_TABLE), keep=["event_time"]
        )
    )


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and the class weights used to correct the imbalance."""
    return reports.label_summary(read_table(spark, data_dir, TRANSACTIONS_TABLE))


def merchant_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each transaction's merchant category using a vocabulary fitted on the table."""
    return jobs.encode_merchants(
        spark,
        table_path(data_dir, TRANSACTIONS_TABLE),
        new_temp_path(spark, "vocabulary"),
    )


def shuffle_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all transactions in a seeded random order."""
    return sampling.shuffle_rows(
        read_table(spark, data_dir, TRANSACTIONS_TABLE).drop("event_time")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete, labelled transaction's assignment in the exact 80/20 split used for training."""
    labelled_df = filter_labelled_examples(
        engineer_features(read_table(spark, data_dir, TRANSACTIONS_TABLE))
    )
    return sampling.stratified_split(labelled_df).select(
        "transaction_id", LABEL, "split_name"
    )


def standard_scale(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Standardise all complete feature rows using a scaler fitted on those before the cutoff."""
    features_df = engineer_features(
        read_table(spark, data_dir, TRANSACTIONS_TABLE), keep=["event_time"]
    )
    in_training = F.col("event_time") < cutoff
    scaler_path = f"{new_temp_path(spark, 'scaler')}/scaler.json"
    scaled_df = jobs.standardise_features(
        features_df.filter(is_complete(features_df)), in_training, scaler_path
    )
    return scaled_df.select(
        "transaction_id",
        F.coalesce(in_training, F.lit(False)).alias("in_training"),
        *FEATURES,
    )
