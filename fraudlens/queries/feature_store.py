"""Queries on the feature store's history and online table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.feature_group import to_records
from fraudlens.operators.scoring import VARIANTS
from fraudlens.plans.feature_store import (
    FeatureStore,
    read_features_as_of,
    write_training_sets,
)
from fraudlens.session import new_temp_path
from fraudlens.sources.commits import WriterBatch
from fraudlens.sources.deliveries import read_as_stream, read_in_batches
from fraudlens.sources.registry import Deployment
from fraudlens.sources.tables import read_table, table_path
from fraudlens.streaming.ingest import start_feature_store

TRANSACTIONS = "card_transactions"
AS_OF = datetime(2025, 3, 15, tzinfo=timezone.utc)


def _build_populated_store(
    spark: SparkSession, data_dir: str, batches: int, **table_flags: bool
) -> FeatureStore:
    store = FeatureStore(spark, new_temp_path(spark, "feature-store"))
    for batch_id, transactions in enumerate(
        read_in_batches(spark, data_dir, TRANSACTIONS, batches)
    ):
        store.ingest(
            to_records(transactions), WriterBatch("backfill", batch_id), **table_flags
        )
    return store


def feature_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transactions in batches, and return the append-only history."""
    return _build_populated_store(spark, data_dir, batches=2, online=False).history()


def online_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the transactions in batches, and return the online table with the latest record per transaction."""
    return _build_populated_store(spark, data_dir, batches=3, history=False).online()


def features_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Return each transaction's record from the stored history as of ``moment``, excluding later corrections."""
    return read_features_as_of(
        spark,
        _build_populated_store(spark, data_dir, batches=2, online=False).folder,
        moment,
    )


def point_in_time_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the labelled records from the stored history as of each deployed model's creation time."""
    folder = _build_populated_store(spark, data_dir, batches=2, online=False).folder
    deployment = Deployment.of(read_table(spark, data_dir, "model_registry"))
    cutoffs = {variant: deployment.created_at(variant) for variant in VARIANTS}
    training_sets = write_training_sets(
        spark,
        folder,
        table_path(data_dir, TRANSACTIONS),
        cutoffs,
        f"{folder}/training_sets",
    )
    return training_sets.withColumnRenamed("training_set", "model_variant")


def stream_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions, and return the online table with each transaction's history row count."""
    folder = new_temp_path(spark, "feature-store")
    start_feature_store(
        read_as_stream(spark, data_dir, TRANSACTIONS), folder
    ).awaitTermination()
    store = FeatureStore(spark, folder)
    history_counts = (
        store.history()
        .groupBy("transaction_id")
        .agg(F.count("*").alias("history_rows"))
    )
    return store.online().join(history_counts, "transaction_id")
