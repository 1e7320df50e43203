"""Service health metrics computed from raw request events rather than scraped counters."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numbers import finite_or_null, is_finite
from fraudlens.functions.times import (
    HOUR,
    MINUTE,
    period_index_to_timestamp,
    period_index,
    period_start,
    count_steps,
)
from fraudlens.operators.dashboards import LATENCY_QUANTILES
from fraudlens.operators.series import with_quantiles

# The upper bounds, in seconds, of the latency buckets that services expose.
LATENCY_BOUNDS = {
    "le_100ms": 0.1,
    "le_500ms": 0.5,
    "le_1s": 1.0,
    "duration_count": math.inf,
}
HEALTH_WINDOW = timedelta(minutes=5)


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests. Redeliveries are exact copies, so only the required columns need to be shuffled."""
    return requests.select("request_id", "job", "ts", *columns).distinct()


def request_count_aggs() -> list[Column]:
    """Return aggregate expressions that count ``requests`` and server (5xx) ``errors``."""
    return [
        F.count("*").alias("requests"),
        F.count_if(F.col("status_code").between(500, 599)).alias("errors"),
    ]


def _latency_bucket_aggs() -> list[Column]:
    return [
        F.count_if(finite_or_null(F.col("duration_s")) <= bound).alias(name)
        for name, bound in LATENCY_BOUNDS.items()
    ]


def request_counters(requests: DataFrame) -> DataFrame:
    """Compute cumulative request counters and latency buckets per label set at the end of each active minute.

    Requests are pre-aggregated by minute, so each running total processes one row per minute regardless of traffic.
    """
    status = F.col("status_code")
    status_class = F.concat(F.floor(status / 100).cast("string"), F.lit("xx"))
    labels = {
        "job": F.col("job"),
        "pod": F.col("pod"),
        "route": F.coalesce("route", F.lit("none")),
        "http_method": F.col("http_method"),
        "status_class": F.when(status.between(100, 599), status_class).otherwise(
            "unknown"
        ),
    }
    cumulative_window = Window.partitionBy(*labels).orderBy("minute_start")
    return (
        deduplicate_requests(
            requests, "pod", "route", "http_method", "status_code", "duration_s"
        )
        .withColumns({**labels, "minute_start": period_start(F.col("ts"), MINUTE)})
        .groupBy(*labels, "minute_start")
        .agg(
            F.count("*").alias("requests_total"),
            *_latency_bucket_aggs(),
            F.zeroifnull(F.sum(finite_or_null(F.col("duration_s")))).alias(
                "duration_sum"
            ),
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("requests_total", *LATENCY_BOUNDS, "duration_sum")
            }
        )
    )


def latency_percentiles(requests: DataFrame, rank_error: float = 2e-4) -> DataFrame:
    """Estimate p50, p95 and p99 latency per job and hour using mergeable sketches of bounded size."""
    sketch = F.percentile_approx(
        "duration_s", list(LATENCY_QUANTILES.values()), round(1 / rank_error)
    )
    percentiles = [
        F.col("percentiles")[index].alias(name)
        for index, name in enumerate(LATENCY_QUANTILES)
    ]
    return (
        deduplicate_requests(
            requests.filter(is_finite(F.col("duration_s"))), "duration_s"
        )
        .groupBy("job", period_start(F.col("ts"), HOUR).alias("hour_start"))
        .agg(F.count("*").alias("timed_requests"), sketch.alias("percentiles"))
        .select("job", "hour_start", "timed_requests", *percentiles)
    )


def tally_health(requests: DataFrame) -> DataFrame:
    """Aggregate already deduplicated requests into additive request, error and latency counts per job and minute."""
    minute = period_start(F.col("ts"), MINUTE).alias("period_start")
    return requests.groupBy("job", minute).agg(
        *request_count_aggs(), *_latency_bucket_aggs()
    )


def sliding_health(tallies: DataFrame, window: timedelta = HEALTH_WINDOW) -> DataFrame:
    """Compute request rate, error percentage and p95 latency per job over windows that slide by one minute."""
    minute = period_index(F.col("period_start"), MINUTE)
    buckets = [
        F.struct(F.lit(bound).alias("bound"), F.sum(name).alias("count"))
        for name, bound in LATENCY_BOUNDS.items()
    ]
    windows = (
        tallies.withColumn(
            "first_minute",
            F.explode(F.sequence(minute - (count_steps(window, MINUTE) - 1), minute)),
        )
        .groupBy(
            "job",
            period_index_to_timestamp(F.col("first_minute"), MINUTE).alias(
                "window_start"
            ),
        )
        .agg(
            F.sum("requests").alias("requests"),
            (F.sum("requests") / window.total_seconds()).alias("request_rate"),
            (F.sum("errors") * 100 / F.sum("requests")).alias("error_pct"),
            F.array(*buckets).alias("buckets"),
        )
    )
    return with_quantiles(windows, {"p95_s": 0.95})
