"""DuckDB reference SQL for the metric sample queries."""

from fraudlens.queries.common_sql import severity_band, parse_decimal, utc_date
from fraudlens.schemas import SERIES_LABELS

_SERIES_COLUMNS = ", ".join(SERIES_LABELS)


def _explode_eval_ticks(minutes: int) -> str:
    return f"ceil(epoch_us(ts) / 60e6)::BIGINT + unnest(range({minutes}))"


def _rate_ctes(minutes: int) -> str:
    return f"""
windowed AS (
    SELECT *, epoch_us(ts) AS micros, {_explode_eval_ticks(minutes)} AS tick
    FROM (SELECT DISTINCT * FROM metric_samples)
    WHERE metric IN ('http_requests_total', 'http_request_duration_seconds_bucket', 'model_fraud_flagged_total')
        AND isfinite(sample_value)
),
paired AS (SELECT *, lag(sample_value) OVER (PARTITION BY {_SERIES_COLUMNS}, tick ORDER BY ts) AS previous FROM windowed),
spans AS (
    SELECT {_SERIES_COLUMNS}, tick, count(*) - 1 AS steps, max(micros) - min(micros) AS span,
        sum(if(sample_value < previous, sample_value, sample_value - previous)) AS increase,
        arg_min(sample_value, ts) AS opening,
        min(micros) - (tick - {minutes}) * 60000000 AS gap_before, tick * 60000000 - max(micros) AS gap_after
    FROM paired
    GROUP BY {_SERIES_COLUMNS}, tick
    HAVING steps > 0
),
extended AS (
    SELECT *, if(10 * gap_before * steps >= 11 * span, span / steps / 2, gap_before) AS head,
        if(10 * gap_after * steps >= 11 * span, span / steps / 2, gap_after) AS tail
    FROM spans
),
rates AS (
    SELECT {_SERIES_COLUMNS}, to_timestamp(tick * 60) AS eval_time, increase,
        increase * (span + if(increase > 0 AND opening >= 0, least(head, span * opening / increase), head) + tail)
            / span / {60 * minutes} AS rate
    FROM extended
)"""


def bucket_quantiles(group_by: str) -> str:
    """Return CTEs that compute ``quantiles`` from ``buckets``, which must have a cumulative ``amount`` per ``bound``."""
    return f"""
raised AS (SELECT *, max(amount) OVER (PARTITION BY {group_by} ORDER BY bound) AS reached FROM buckets),
stepped AS (
    SELECT *, lag(bound, 1, 0) OVER rising AS lower_bound, lag(reached, 1, 0) OVER rising AS below,
        max(reached) FILTER (isinf(bound)) OVER (PARTITION BY {group_by}) AS total,
        count(*) FILTER (isfinite(bound)) OVER (PARTITION BY {group_by}) AS finite_bounds
    FROM raised
    WINDOW rising AS (PARTITION BY {group_by} ORDER BY bound)
),
estimates AS (
    SELECT *, total > 0 AND finite_bounds > 0 AND reached >= q * total * (1 - 1e-12) AS fits,
        if(isinf(bound), lower_bound, lower_bound + (bound - lower_bound) * (q * total - below) / (reached - below))
            AS estimate
    FROM stepped, (SELECT unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS q)
),
quantiles AS (
    SELECT {group_by}, arg_min(estimate, bound) FILTER (fits AND q = 0.5) AS p50_s,
        arg_min(estimate, bound) FILTER (fits AND q = 0.95) AS p95_s,
        arg_min(estimate, bound) FILTER (fits AND q = 0.99) AS p99_s
    FROM estimates
    GROUP BY {group_by}
)"""


def _latency_ctes(group_by: str) -> str:
    return f"""{_rate_ctes(5)},
buckets AS (
    SELECT {group_by}, if(le = '+Inf', 'inf'::DOUBLE, {parse_decimal("le")}) AS bound, sum(rate) AS amount
    FROM rates
    WHERE metric = 'http_request_duration_seconds_bucket' AND bound NOTNULL
    GROUP BY ALL
), {bucket_quantiles(group_by)}"""


SELECT_SERIES = """
SELECT DISTINCT * FROM metric_samples
WHERE metric = 'http_requests_total' AND regexp_full_match(status_class, '5..')
    AND regexp_full_match(kube_namespace, 'dev|staging|production')"""

COUNTER_RATES = f"WITH {_rate_ctes(5)} SELECT * FROM rates"

LATENCY_QUANTILES = (
    f"WITH {_latency_ctes('job, route, eval_time')} SELECT * FROM quantiles"
)

SERVICE_DASHBOARD = f"""
WITH {_latency_ctes("job, eval_time")},
traffic AS (
    SELECT job, eval_time, sum(rate) AS request_rate,
        100 * sum(if(status_class LIKE '5__', rate, 0)) / nullif(request_rate, 0) AS error_pct
    FROM rates
    WHERE metric = 'http_requests_total'
    GROUP BY job, eval_time
)
SELECT traffic.*, {severity_band("round(error_pct, 6)", 1, 5)} AS error_band, p95_s
FROM traffic LEFT JOIN quantiles USING (job, eval_time)"""

VARIANT_DASHBOARD = f"""
WITH {_latency_ctes("job, route, eval_time")},
traffic AS (
    SELECT job, route, eval_time, sum(rate) AS request_rate
    FROM rates
    WHERE metric = 'http_requests_total' AND route = '/predict'
    GROUP BY ALL
),
variants AS (
    SELECT model_variant, 'model-' || model_variant AS job,
        traffic_weight / nullif(sum(traffic_weight) OVER (), 0) AS configured_share
    FROM model_registry
    WHERE model_variant IN ('stable', 'canary')
)
SELECT model_variant, eval_time, request_rate,
    request_rate / nullif(sum(request_rate) OVER (PARTITION BY eval_time), 0) AS observed_share,
    configured_share, p50_s, p95_s, p99_s
FROM traffic JOIN variants USING (job) LEFT JOIN quantiles USING (job, route, eval_time)"""

FLAGGED_RATE = f"""
WITH {_rate_ctes(15)}
SELECT eval_time, sum(rate) FILTER (metric = 'http_requests_total' AND route = '/predict') AS request_rate,
    sum(rate) FILTER (metric = 'model_fraud_flagged_total') AS flagged_per_second,
    flagged_per_second / nullif(request_rate, 0) AS flagged_ratio
FROM rates
GROUP BY eval_time
HAVING request_rate NOTNULL"""

# Detect NaN by string match: Parquet statistics omit NaN, so DuckDB may constant-fold isnan() to false.
POD_COUNTS = f"""
WITH windowed AS (
    SELECT *, {_explode_eval_ticks(5)} AS tick
    FROM metric_samples
    WHERE metric = 'kube_pod_info' AND kube_namespace IN ('dev', 'staging', 'production') AND sample_value NOTNULL
),
newest AS (SELECT {_SERIES_COLUMNS}, tick, arg_max(sample_value::VARCHAR LIKE '%nan', ts) AS ended FROM windowed GROUP BY ALL)
SELECT kube_namespace, to_timestamp(tick * 60) AS eval_time, count(*) AS pods
FROM newest
WHERE NOT ended
GROUP BY ALL"""

PUBLISHED_METRIC_TREND = f"""
SELECT metric, dimension, {utc_date("ts")} AS point_date, count(*) AS points, avg(sample_value) AS avg_value,
    if(metric = 'PSI', {severity_band("round(avg_value, 9)", 0.1, 0.25)}, NULL) AS band
FROM (SELECT DISTINCT * FROM metric_samples)
WHERE metric IN ('PSI', 'roc_auc') AND dimension NOTNULL AND isfinite(sample_value)
GROUP BY metric, dimension, point_date"""
