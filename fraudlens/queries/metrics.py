"""Queries on scraped and published metric samples for the service and model dashboard panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import dashboards, series
from fraudlens.sources.registry import Deployment
from fraudlens.sources.tables import read_dense_table, read_table

SAMPLES = "metric_samples"


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5xx request counter samples for dev, staging and production."""
    matchers = {
        "status_class": "5..",
        "kube_namespace": "|".join(dashboards.ENVIRONMENTS),
    }
    return series.select_series(
        read_table(spark, data_dir, SAMPLES),
        dashboards.REQUESTS_METRIC,
        matches=matchers,
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute rate per counter series and minute, handling counter resets and missed scrapes."""
    samples = read_dense_table(spark, data_dir, SAMPLES)
    return series.counter_rates(
        samples.filter(F.col("metric").isin(*dashboards.COUNTER_METRICS))
    )


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rate, error percentage with its severity band, and p95 latency per service and minute."""
    return dashboards.service_dashboard(read_dense_table(spark, data_dir, SAMPLES))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p95 and p99 latency per service, route and minute."""
    return dashboards.latency_quantiles(read_dense_table(spark, data_dir, SAMPLES))


def variant_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency and observed versus configured traffic share for the stable and canary models."""
    weights = Deployment.of(read_table(spark, data_dir, "model_registry")).weights
    return dashboards.variant_dashboard(
        read_dense_table(spark, data_dir, SAMPLES), weights
    )


def flagged_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of flagged predictions to typed scoring requests over a fifteen-minute window."""
    return dashboards.flagged_rate(read_dense_table(spark, data_dir, SAMPLES))


def pod_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active pods per environment and minute."""
    return dashboards.pod_counts(read_table(spark, data_dir, SAMPLES))


def published_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily average PSI by feature and ROC-AUC by model type."""
    return dashboards.published_metric_trend(read_table(spark, data_dir, SAMPLES))
