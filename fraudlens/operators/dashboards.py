"""Tables for the service and model dashboards, computed from metric samples."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numbers import is_finite
from fraudlens.functions.statistics import (
    ERROR_PERCENT_THRESHOLDS,
    PSI_THRESHOLDS,
    severity_band,
)
from fraudlens.functions.times import utc_date
from fraudlens.operators.requests import TYPED_ROUTE
from fraudlens.operators.series import (
    RATE_WINDOW,
    bucket_bound,
    count_active_series,
    counter_rates,
    with_quantiles,
)

# Metric names exposed by the services and jobs.
REQUESTS_METRIC = "http_requests_total"
LATENCY_BUCKETS_METRIC = "http_request_duration_seconds_bucket"
FLAGGED_METRIC = "model_fraud_flagged_total"
POD_INFO_METRIC = "kube_pod_info"
COUNTER_METRICS = (REQUESTS_METRIC, LATENCY_BUCKETS_METRIC, FLAGGED_METRIC)

ENVIRONMENTS = ("dev", "staging", "production")
MODEL_JOB_PREFIX = "model-"
LATENCY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
FLAGGED_RATE_WINDOW = timedelta(minutes=15)


def _compute_traffic_rates(
    samples: DataFrame, by: Sequence[str], window: timedelta
) -> DataFrame:
    """Compute ``request_rate``, ``error_rate`` and latency ``buckets`` per group and ``eval_time``.

    Request counters and histogram buckets share one rate computation to avoid a join.
    The request counters are treated as a bucket with a null bound.
    """
    rate, bound = F.col("rate"), F.col("bound")
    is_request = F.col("metric") == REQUESTS_METRIC
    labels = list(dict.fromkeys([*by, "metric", "le", "status_class"]))
    return (
        counter_rates(
            samples.filter(
                F.col("metric").isin(REQUESTS_METRIC, LATENCY_BUCKETS_METRIC)
            ),
            window,
            labels=labels,
        )
        .groupBy(
            *by,
            "eval_time",
            "metric",
            F.when(~is_request, bucket_bound(F.col("le"))).alias("bound"),
        )
        .agg(
            F.sum(rate).alias("rate"),
            F.sum(F.when(F.col("status_class").like("5__"), rate)).alias("error_rate"),
        )
        .filter(is_request | bound.isNotNull())
        .groupBy(*by, "eval_time")
        .agg(
            F.sum(F.when(is_request, rate)).alias("request_rate"),
            F.zeroifnull(F.sum(F.when(is_request, F.col("error_rate")))).alias(
                "error_rate"
            ),
            F.sort_array(
                F.collect_list(
                    F.when(~is_request, F.struct(bound, rate.alias("count")))
                )
            ).alias("buckets"),
        )
    )


def service_dashboard(
    samples: DataFrame, by: Sequence[str] = ("job",), window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute requests per second, server error percentage, its severity band and p95 latency per group and minute."""
    traffic = _compute_traffic_rates(samples, by, window).filter(
        F.col("request_rate").isNotNull()
    )
    return (
        with_quantiles(traffic, {"p95_s": 0.95})
        .withColumn(
            "error_pct", F.try_divide(F.col("error_rate") * 100, "request_rate")
        )
        .withColumn(
            "error_band",
            severity_band(F.round("error_pct", 6), ERROR_PERCENT_THRESHOLDS),
        )
        .select(*by, "eval_time", "request_rate", "error_pct", "error_band", "p95_s")
    )


def latency_quantiles(
    samples: DataFrame,
    by: Sequence[str] = ("job", "route"),
    window: timedelta = RATE_WINDOW,
) -> DataFrame:
    """Compute p50, p95 and p99 latency per group and minute from histogram bucket rates."""
    traffic = _compute_traffic_rates(
        samples.filter(F.col("metric") == LATENCY_BUCKETS_METRIC), by, window
    )
    return with_quantiles(traffic, LATENCY_QUANTILES).select(
        *by, "eval_time", *LATENCY_QUANTILES
    )


def variant_dashboard(
    samples: DataFrame, weights: Mapping[str, int], window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute each model variant's observed and configured traffic share and latency on the typed scoring route."""
    jobs = [MODEL_JOB_PREFIX + variant for variant in weights]
    scoring_samples = samples.filter(
        F.col("job").isin(jobs) & (F.col("route") == TYPED_ROUTE)
    )
    traffic = _compute_traffic_rates(scoring_samples, ["job"], window).filter(
        F.col("request_rate").isNotNull()
    )
    total_rate = F.sum("request_rate").over(Window.partitionBy("eval_time"))
    weight = F.map_from_arrays(F.lit(jobs), F.lit(list(weights.values())))[F.col("job")]
    return with_quantiles(traffic, LATENCY_QUANTILES).select(
        F.substr("job", F.lit(len(MODEL_JOB_PREFIX) + 1)).alias("model_variant"),
        "eval_time",
        "request_rate",
        F.try_divide("request_rate", total_rate).alias("observed_share"),
        F.try_divide(weight, F.lit(sum(weights.values()))).alias("configured_share"),
        *LATENCY_QUANTILES,
    )


def flagged_rate(
    samples: DataFrame,
    routes: Sequence[str] = (TYPED_ROUTE,),
    window: timedelta = FLAGGED_RATE_WINDOW,
) -> DataFrame:
    """Compute the ratio of flagged predictions to scoring requests for each minute.

    Flags are counted on every route, so the ratio can exceed 1 unless ``routes`` includes them all.
    """
    is_flag = F.col("metric") == FLAGGED_METRIC
    is_request = (F.col("metric") == REQUESTS_METRIC) & F.col("route").isin(*routes)
    return (
        counter_rates(samples.filter(is_flag | is_request), window, labels=["metric"])
        .groupBy("eval_time")
        .agg(
            F.sum(F.when(~is_flag, F.col("rate"))).alias("request_rate"),
            F.sum(F.when(is_flag, F.col("rate"))).alias("flagged_per_second"),
        )
        .filter(F.col("request_rate").isNotNull())
        .withColumn("flagged_ratio", F.try_divide("flagged_per_second", "request_rate"))
    )


def pod_counts(
    samples: DataFrame, namespaces: Sequence[str] = ENVIRONMENTS
) -> DataFrame:
    """Count active pods per namespace and minute to track autoscaling."""
    pods = samples.filter(
        (F.col("metric") == POD_INFO_METRIC) & F.col("kube_namespace").isin(*namespaces)
    )
    return count_active_series(pods, ["kube_namespace"]).withColumnRenamed(
        "count", "pods"
    )


def published_metric_trend(
    samples: DataFrame, metrics: Sequence[str] = ("PSI", "roc_auc")
) -> DataFrame:
    """Average published metrics per day and dimension: PSI by feature, with its severity band, and ROC-AUC by model."""
    band = F.when(
        F.col("metric") == "PSI", severity_band(F.round("avg_value", 9), PSI_THRESHOLDS)
    )
    return (
        samples.filter(F.col("metric").isin(*metrics) & F.col("dimension").isNotNull())
        .filter(is_finite(F.col("sample_value")))
        .distinct()
        .groupBy("metric", "dimension", utc_date(F.col("ts")).alias("point_date"))
        .agg(F.count("*").alias("points"), F.avg("sample_value").alias("avg_value"))
        .withColumn("band", band)
    )
