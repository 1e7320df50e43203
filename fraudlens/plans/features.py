"""Jobs that generate raw transactions and transform them into feature tables and reports."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.columns import named
from fraudlens.operators.features import (
    engineer_features,
    feature_columns,
    fit_vocabulary,
    get_distinct_categories,
    one_hot_encode,
)
from fraudlens.operators.reports import fraud_rate_by_merchant
from fraudlens.operators.sampling import SEED
from fraudlens.operators.scaling import Scaler
from fraudlens.operators.synthetic import synthetic_transactions
from fraudlens.schemas import LABEL, MERCHANT_CATEGORIES
from fraudlens.sources import files
from fraudlens.sources.artifacts import save_scaler
from fraudlens.sources.exchange import (
    read_csv,
    read_transactions,
    register_features,
    write_csv,
)
from fraudlens.sources.tables import replace_table

logger = logging.getLogger(__name__)


def generate_transactions(
    spark: SparkSession, rows: int, output_path: str, seed: int = SEED
) -> DataFrame:
    """Write shuffled synthetic transactions as CSV, and report their count and fraud rate in ``_summary.json``."""
    transactions = synthetic_transactions(spark, rows, seed)
    observation = Observation()
    write_csv(
        transactions.observe(
            observation, F.count("*").alias("rows"), F.avg(LABEL).alias("fraud_rate")
        ),
        output_path,
    )
    summary = observation.get if rows else {"rows": 0, "fraud_rate": None}
    files.write_json(spark, f"{output_path}/_summary.json", summary)
    logger.info("Wrote %s to %s", summary, output_path)
    return read_csv(spark, output_path, transactions.schema)


def build_feature_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    one_line_rows: bool = False,
    learn_merchants: bool = False,
) -> DataFrame:
    """Overwrite the Parquet feature table with features computed from raw transactions (CSV or Parquet).

    ``one_line_rows`` makes large CSV files splittable; set it only if no field contains a line break.
    ``learn_merchants`` one-hot encodes every category in the input instead of the six defaults.
    """
    transactions = read_transactions(spark, input_path, one_line_rows)
    categories = (
        get_distinct_categories(transactions)
        if learn_merchants
        else MERCHANT_CATEGORIES
    )
    return replace_table(engineer_features(transactions, categories), output_path)


def report_fraud_rates(
    spark: SparkSession, features_path: str, results_path: str, table: str = "features"
) -> DataFrame:
    """Register the features for SQL as ``table``, then write and return fraud rates by category, highest first."""
    report = fraud_rate_by_merchant(register_features(spark, features_path, table))
    return replace_table(report, results_path).orderBy(
        F.desc_nulls_last("fraud_rate_pct"), "merchant_category"
    )


def encode_merchants(
    spark: SparkSession, input_path: str, vocabulary_path: str
) -> DataFrame:
    """One-hot encode merchant categories with the saved vocabulary, fitting it on the input if none exists."""
    transactions = read_transactions(spark, input_path).select(
        "transaction_id", "merchant_category"
    )
    if not files.is_write_complete(spark, vocabulary_path):
        replace_table(fit_vocabulary(transactions), vocabulary_path)
    return one_hot_encode(transactions, spark.read.parquet(vocabulary_path))


def standardise_features(
    features: DataFrame, is_training_row: Column, scaler_path: str
) -> DataFrame:
    """Fit a scaler on the training rows, save it, and use it to standardise complete feature rows.

    Returns an empty DataFrame if there are no training rows to fit on.
    """
    columns = feature_columns(features)
    if (scaler := Scaler.fit(features.filter(is_training_row), columns)) is None:
        return features.withColumns(
            {name: named(name).cast("double") for name in columns}
        ).limit(0)
    save_scaler(features.sparkSession, scaler, scaler_path)
    return scaler.transform(features)
