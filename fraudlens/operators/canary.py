"""Canary analysis: decide whether to promote or roll back based on error rate, latency and ROC-AUC."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numbers import finite_or_null
from fraudlens.operators.dashboards import MODEL_JOB_PREFIX
from fraudlens.operators.scoring import CANARY, STABLE, VARIANTS
from fraudlens.operators.traffic import request_count_aggs, deduplicate_requests

PROMOTE = "promote"
HOLD = "hold"
ROLL_BACK = "roll_back"


@dataclass(frozen=True)
class CanaryRule:
    """Regression tolerances and significance thresholds for comparing a canary with the stable model."""

    min_requests: int = 100
    standard_errors: float = 3.0
    share_margin: float = 0.01
    slow_seconds: float = 1.0
    roc_auc_margin: float = 0.005


def _is_rate_significantly_higher(events: str, trials: str, rule: CanaryRule) -> Column:
    """Return true if the canary's rate is significantly higher, false if confidently within the margin, else null.

    Rates use Laplace (add-one) smoothing, so a zero count does not produce a zero standard error.
    """
    sizes = [F.col(f"{variant}_{trials}") for variant in VARIANTS]
    stable, canary = rates = [
        (F.col(f"{name}_{events}") + 1) / (n + 2) for name, n in zip(VARIANTS, sizes)
    ]
    margin_of_error = rule.standard_errors * F.sqrt(
        sum(rate * (1 - rate) / (n + 2) for rate, n in zip(rates, sizes))
    )
    is_higher = F.when(canary - stable > margin_of_error, True).when(
        canary - stable + margin_of_error < rule.share_margin, False
    )
    return F.when(F.least(*sizes) >= rule.min_requests, is_higher)


def canary_verdict(
    requests: DataFrame,
    quality_metrics: DataFrame,
    since: datetime,
    rule: CanaryRule = CanaryRule(),
) -> DataFrame:
    """Return one row with both variants' metrics, three regression checks and the resulting ``verdict``.

    Requests before ``since`` are excluded because they went to earlier canaries. ``quality_metrics`` holds
    ``roc_auc`` per ``model_variant``. The verdict is ``roll_back`` if error rate, latency or ROC-AUC
    regressed, ``promote`` if all three checks pass conclusively, and ``hold`` otherwise.
    """
    latency = finite_or_null(F.col("duration_s"))
    variant = F.coalesce(
        *[F.when(F.col("job") == MODEL_JOB_PREFIX + name, name) for name in VARIANTS]
    )
    model_requests = requests.filter(
        F.col("job").isin([MODEL_JOB_PREFIX + name for name in VARIANTS])
    )
    metrics = (
        deduplicate_requests(
            model_requests.filter(F.col("ts") >= since), "status_code", "duration_s"
        )
        .groupBy(variant.alias("model_variant"))
        .agg(
            *request_count_aggs(),
            F.count(latency).alias("timed"),
            F.count_if(latency > rule.slow_seconds).alias("slow"),
        )
        .unionByName(
            quality_metrics.select("model_variant", "roc_auc"), allowMissingColumns=True
        )
    )
    pivot_aggs = [
        F.max(F.when(F.col("model_variant") == name, F.col(metric))).alias(
            f"{name}_{metric}"
        )
        for metric in metrics.columns[1:]
        for name in VARIANTS
    ]
    checks = {
        "fails_more": _is_rate_significantly_higher("errors", "requests", rule),
        "is_slower": _is_rate_significantly_higher("slow", "timed", rule),
        "ranks_worse": F.col(f"{CANARY}_roc_auc")
        < F.col(f"{STABLE}_roc_auc") - rule.roc_auc_margin,
    }
    has_regression = F.col("fails_more") | F.col("is_slower") | F.col("ranks_worse")
    verdict = (
        F.when(has_regression, ROLL_BACK).when(~has_regression, PROMOTE).otherwise(HOLD)
    )
    return metrics.agg(*pivot_aggs).withColumns(checks).withColumn("verdict", verdict)
