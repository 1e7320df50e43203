"""Queries that evaluate the stable and canary models on all labelled transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.features import decode_merchant
from fraudlens.operators import canary, quality
from fraudlens.operators.features import engineer_features, filter_labelled_examples
from fraudlens.operators.scoring import CANARY, score_with_models
from fraudlens.plans.feedback import DecisionLedger
from fraudlens.session import new_temp_path
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.registry import Deployment
from fraudlens.sources.tables import read_table
from fraudlens.streaming.ingest import start_label_feedback

MODEL_GROUP_KEYS = ["model_variant"]


def _load_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    return Deployment.of(read_table(spark, data_dir, "model_registry"))


def _score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = filter_labelled_examples(
        engineer_features(read_table(spark, data_dir, "card_transactions"))
    )
    return score_with_models(examples, _load_deployment(spark, data_dir).models())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 of each deployed model."""
    return quality.classification_metrics(
        _score_examples(spark, data_dir), MODEL_GROUP_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's exact ROC-AUC, the metric used for model selection."""
    metrics = quality.model_quality(_score_examples(spark, data_dir), MODEL_GROUP_KEYS)
    return metrics.select(*MODEL_GROUP_KEYS, "positives", "negatives", "roc_auc")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployed model's ROC-AUC with guaranteed bounds, without ranking the rows."""
    return quality.approximate_roc_auc(_score_examples(spark, data_dir))


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that maximise recall within false positive rates of 1, 10 and 50 per thousand."""
    return quality.tune_thresholds(_score_examples(spark, data_dir), MODEL_GROUP_KEYS)


def model_quality_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed models by merchant category to show where each underperforms."""
    scored = _score_examples(spark, data_dir).withColumn(
        "merchant_category", decode_merchant()
    )
    return quality.model_quality(
        scored, [*MODEL_GROUP_KEYS, "merchant_category"]
    ).select(
        *MODEL_GROUP_KEYS,
        "merchant_category",
        (F.col("positives") + F.col("negatives")).alias("total_transactions"),
        F.col("positives").alias("fraud_count"),
        (F.col("tp") + F.col("fp")).alias("flagged"),
        "precision_score",
        "recall",
        "roc_auc",
    )


def canary_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to promote, hold or roll back the canary based on its error rate, latency and ROC-AUC."""
    canary_created_at = _load_deployment(spark, data_dir).created_at(CANARY)
    return canary.canary_verdict(
        read_table(spark, data_dir, "http_requests"),
        roc_auc(spark, data_dir),
        canary_created_at,
    )


def stream_label_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and their late-arriving labels, then return daily decision metrics per deployed model."""
    output_dir = new_temp_path(spark, "feedback")
    models = _load_deployment(spark, data_dir).models()
    start_label_feedback(
        read_as_stream(spark, data_dir, "card_transactions"), models, output_dir
    ).awaitTermination()
    return DecisionLedger(spark, output_dir).daily_record()
