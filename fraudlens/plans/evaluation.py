"""Evaluation job: select each experiment's best run, publish its metrics, and register it if it beats the champion."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.publishing import model_quality_points
from fraudlens.operators.selection import evaluation_report
from fraudlens.plans.publishing import publish_metrics
from fraudlens.session import run_concurrently
from fraudlens.sources.exchange import write_json_report
from fraudlens.sources.registry import ModelRegistry
from fraudlens.sources.tables import read_input


def evaluate(
    runs: DataFrame,
    registry: ModelRegistry,
    report_path: str,
    folder: str,
    min_gain: float = 0.0,
) -> DataFrame:
    """Write the nested report as JSON, publish each selected run's metrics, and register the improved models."""
    report = write_json_report(
        evaluation_report(runs, registry.versions(), min_gain), report_path
    )
    run_concurrently(
        runs.sparkSession,
        lambda: publish_metrics(
            model_quality_points(report.select("experiment", "selected.*")), folder
        ),
        lambda: registry.register(report),
    )
    return report


def evaluate_runs(
    spark: SparkSession,
    runs_path: str,
    registry_path: str,
    report_path: str,
    folder: str,
    min_gain: float = 0.0,
) -> DataFrame:
    """Evaluate all experiments. New versions are added to the registry copy in ``folder``, pending approval."""
    registry = ModelRegistry.copy_of(spark, registry_path, folder)
    return evaluate(
        read_input(spark, runs_path, "training_runs"),
        registry,
        report_path,
        folder,
        min_gain,
    )
