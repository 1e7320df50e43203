"""Convert drift scores and model metrics to data points in a common long format for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT_SCHEMA = """
    metric_namespace string, metric string, dimension_name string, dimension_value string, experiment string,
    run_id string, measured_at timestamp, metric_value double"""
POINT_KEY = ("metric_namespace", "metric", "dimension_value", "run_id", "measured_at")


def model_quality_points(best_runs: DataFrame) -> DataFrame:
    """Return one data point per finite metric of each selected run."""
    return best_runs.select(
        F.lit("ModelQuality").alias("metric_namespace"),
        F.explode("metrics").alias("metric", "metric_value"),
        F.lit("ModelType").alias("dimension_name"),
        F.col("model_type").alias("dimension_value"),
        "experiment",
        "run_id",
        F.col("start_time").alias("measured_at"),
    )


def drift_points(scores: DataFrame, measured_at: Column) -> DataFrame:
    """Return one data point per non-null PSI."""
    return scores.filter(F.col("psi").isNotNull()).select(
        F.lit("DriftDetection").alias("metric_namespace"),
        F.lit("PSI").alias("metric"),
        F.col("psi").alias("metric_value"),
        F.lit("Feature").alias("dimension_name"),
        F.col("feature").alias("dimension_value"),
        F.lit(None).cast("string").alias("experiment"),
        F.lit(None).cast("string").alias("run_id"),
        measured_at.alias("measured_at"),
    )
