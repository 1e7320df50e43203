"""Queries for single-model training, model selection and drift-triggered retraining."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.features import engineer_features, filter_labelled_examples
from fraudlens.operators.training import TRAINERS, Trainer, logistic_terms
from fraudlens.plans import retraining, training
from fraudlens.plans.features import build_feature_table
from fraudlens.queries.drift import CHECK_TIME, store_baseline
from fraudlens.session import new_temp_path
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.tables import read_table, table_path
from fraudlens.streaming.retraining import RetrainingLoop

# Minimum ROC AUC for auto-approving a registered model during an unattended replay.
AUTO_APPROVAL_ROC_AUC = 0.8


def _train(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    work_dir = new_temp_path(spark, model_type)
    build_feature_table(
        spark, table_path(data_dir, "card_transactions"), f"{work_dir}/features"
    )
    return training.train_model(
        spark,
        model_type,
        f"{work_dir}/features",
        f"{work_dir}/model",
        f"{work_dir}/runs",
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced logistic regression and return the scored validation set."""
    return _train(spark, data_dir, "logistic_regression")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a gradient-boosted model with 200 trees and return the scored validation set."""
    return _train(spark, data_dir, "boosted_trees")


def train_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural network with two hidden layers and return the scored validation set."""
    return _train(spark, data_dir, "neural_net")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression fitted on all labelled transactions."""
    return logistic_terms(
        filter_labelled_examples(
            engineer_features(read_table(spark, data_dir, "card_transactions"))
        )
    )


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three models' validation metrics, the selected model, and its version if it beat the champion."""
    raw_path = table_path(data_dir, "card_transactions")
    registry_path = table_path(data_dir, "model_registry")
    return training.train_and_select(
        spark, raw_path, new_temp_path(spark, "training"), registry_path
    )


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    check_time: datetime = CHECK_TIME,
    trainers: Mapping[str, Trainer] = TRAINERS,
) -> DataFrame:
    """Check the last six hours for drift, retrain if it is detected, and return the outcome."""
    work_dir = new_temp_path(spark, "retraining")
    return retraining.retrain_on_drift(
        spark,
        log_path=table_path(data_dir, "prediction_log"),
        baseline_path=store_baseline(spark, data_dir, work_dir),
        raw_path=table_path(data_dir, "card_transactions"),
        registry_path=table_path(data_dir, "model_registry"),
        folder=work_dir,
        check_time=check_time,
        trainers=trainers,
    )


def continuous_retraining_loop(
    spark: SparkSession, data_dir: str, trainers: Mapping[str, Trainer] = TRAINERS
) -> DataFrame:
    """Run the retraining loop over all scoring requests and return each cycle's models, drift and retraining result."""
    loop = RetrainingLoop(
        folder=new_temp_path(spark, "loop"),
        raw_path=table_path(data_dir, "card_transactions"),
        registry_path=table_path(data_dir, "model_registry"),
        shared_log_path=table_path(data_dir, "prediction_log"),
        traffic_path=table_path(data_dir, "http_requests"),
        approve=lambda notification: notification.roc_auc >= AUTO_APPROVAL_ROC_AUC,
        trainers=trainers,
    )
    loop.start(
        read_as_stream(spark, data_dir, "score_requests", batches=4)
    ).awaitTermination()
    return loop.journal(spark).orderBy("cycle")
