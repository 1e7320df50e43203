"""Queries on past training runs and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.numbers import parse_decimal
from fraudlens.operators import selection
from fraudlens.operators.publishing import model_quality_points
from fraudlens.plans import evaluation
from fraudlens.plans.publishing import publish_metrics, published_metrics_table
from fraudlens.plans.rollout import apply_registry_actions, audit_path
from fraudlens.session import new_temp_path
from fraudlens.sources.registry import ModelRegistry
from fraudlens.sources.tables import read_table, table_path


def candidate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run of each model type per experiment, ranked for model comparison."""
    candidates = selection.rank_candidate_runs(
        read_table(spark, data_dir, "training_runs")
    )
    return candidates.select(
        "experiment",
        "model_type",
        "run_id",
        "start_time",
        "recency",
        "roc_auc",
        "f1",
        "candidate_rank",
    )


def champion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's approved model, its baseline metric, and the number of newer versions pending approval."""
    return selection.get_champions_with_pending(
        read_table(spark, data_dir, "model_registry")
    )


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best recent run and whether it outperforms the approved model."""
    output_dir = new_temp_path(spark, "evaluation")
    runs_path = table_path(data_dir, "training_runs")
    registry_path = table_path(data_dir, "model_registry")
    return evaluation.evaluate_runs(
        spark, runs_path, registry_path, f"{output_dir}/report", output_dir
    ).select(
        "experiment",
        F.col("candidates.run_id").alias("candidate_run_ids"),
        "selected.model_type",
        "selected.run_id",
        "selected.roc_auc",
        "champion_roc_auc",
        "improved",
    )


def register_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the best runs that outperform their champion in a registry copy, returning the new pending versions."""
    registry = ModelRegistry.copy_of(
        spark, table_path(data_dir, "model_registry"), new_temp_path(spark, "registry")
    )
    report = selection.evaluation_report(
        read_table(spark, data_dir, "training_runs"), registry.versions()
    )
    return registry.register(report).select(
        "model_group",
        "model_version",
        "approval_status",
        "model_type",
        "run_id",
        "artifact_path",
        *[parse_decimal(F.col(metric)).alias(metric) for metric in ("roc_auc", "f1")],
    )


def publish_winner_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all metrics of each experiment's best run for the quality dashboard and return them."""
    output_dir = new_temp_path(spark, "publishing")
    publish_metrics(
        model_quality_points(
            selection.select_best_runs(read_table(spark, data_dir, "training_runs"))
        ),
        output_dir,
    )
    points = published_metrics_table(spark, output_dir).read()
    return points.select(
        "experiment",
        "metric_namespace",
        "metric",
        "dimension_name",
        "dimension_value",
        "metric_value",
    )


def retrain_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC-AUC change between consecutive training runs to identify model types that keep degrading."""
    return selection.quality_trend(read_table(spark, data_dir, "training_runs"))


def _roll_out(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    paths = table_path(data_dir, "registry_actions"), table_path(
        data_dir, "model_registry"
    )
    return apply_registry_actions(spark, *paths, output_dir)


def registry_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all registry actions and return each site's history of deployed versions and traffic weights."""
    return _roll_out(spark, data_dir, new_temp_path(spark, "rollout"))


def rollout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct action, its rejection reason (null if applied), and the site's resulting deployment state."""
    output_dir = new_temp_path(spark, "rollout")
    _roll_out(spark, data_dir, output_dir)
    return (
        spark.read.parquet(audit_path(output_dir))
        .select("*", "after.*")
        .drop("before", "after")
    )
