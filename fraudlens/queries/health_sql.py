"""DuckDB reference SQL for the service health queries."""

from fraudlens.queries.common_sql import period
from fraudlens.queries.logs_sql import LOG_ENTRIES
from fraudlens.queries.metrics_sql import bucket_quantiles

_REQUESTS = """
served AS (
    SELECT DISTINCT *, if(isfinite(duration_s), duration_s, NULL) AS seconds, status_code BETWEEN 500 AND 599 AS failed
    FROM http_requests
)"""


def _fill_missing_periods(seconds: int) -> str:
    """Return SQL that gap-fills ``tallies`` from each job's first period to the latest period across all jobs."""
    return f"""(
        SELECT job, unnest(generate_series(min(period_start), (SELECT max(period_start) FROM tallies),
            INTERVAL {seconds} SECOND)) AS period_start
        FROM tallies
        GROUP BY job
    ) LEFT JOIN tallies USING (job, period_start)"""


_TIMELINE_WINDOW = "WINDOW timeline AS (PARTITION BY job ORDER BY period_start)"

_ERROR_STATES = f"""{_REQUESTS},
tallies AS (
    SELECT job, {period("ts", 300)} AS period_start, count(*) AS total, count(*) FILTER (failed) AS failures
    FROM served
    GROUP BY ALL
),
periods AS (
    SELECT job, period_start, coalesce(total, 0) AS requests, coalesce(failures, 0) AS errors,
        100 * failures / total AS error_pct, 100 * errors > requests AS breach
    FROM {_fill_missing_periods(300)}
),
alarmed AS (
    SELECT *, if(breach AND lag(breach) OVER timeline, 'ALARM', 'OK') AS alarm_state,
        count(*) FILTER (NOT breach) OVER timeline AS calm_periods
    FROM periods {_TIMELINE_WINDOW}
),
states AS (SELECT *, alarm_state <> lag(alarm_state, 1, 'OK') OVER timeline AS changed FROM alarmed {_TIMELINE_WINDOW})"""

_CPU_SIGNALS = f"""
tallies AS (
    SELECT job, {period("ts", 60)} AS period_start, count(*) AS samples, avg(sample_value) AS avg_cpu,
        round(avg_cpu, 6) AS cpu
    FROM (SELECT DISTINCT * FROM metric_samples)
    WHERE metric = 'CPUUtilization' AND isfinite(sample_value)
    GROUP BY job, period_start
),
signals AS (
    SELECT job, period_start, samples, avg_cpu,
        CASE WHEN cpu > 70 AND lag(cpu) OVER timeline > 70 THEN 1
             WHEN cpu < 20 AND lag(cpu) OVER timeline < 20 AND lag(cpu, 2) OVER timeline < 20 THEN -1
             ELSE 0 END AS scale_signal
    FROM {_fill_missing_periods(60)} {_TIMELINE_WINDOW}
)"""

REQUEST_COUNTERS = f"""
WITH {_REQUESTS},
labelled AS (
    SELECT job, pod, coalesce(route, 'none') AS route, http_method, seconds, {period("ts", 60)} AS minute_start,
        if(status_code BETWEEN 100 AND 599, (status_code // 100) || 'xx', 'unknown') AS status_class
    FROM served
)
SELECT job, pod, route, http_method, status_class, minute_start,
    count(*) OVER so_far AS requests_total,
    count(*) FILTER (seconds <= 0.1) OVER so_far AS le_100ms,
    count(*) FILTER (seconds <= 0.5) OVER so_far AS le_500ms,
    count(*) FILTER (seconds <= 1) OVER so_far AS le_1s,
    count(seconds) OVER so_far AS duration_count,
    coalesce(sum(seconds) OVER so_far, 0) AS duration_sum
FROM labelled
WINDOW so_far AS (PARTITION BY job, pod, route, http_method, status_class ORDER BY minute_start)
QUALIFY row_number() OVER so_far = rank() OVER so_far"""

ERROR_RATE_ALARM = f"""
WITH {_ERROR_STATES}
SELECT job, period_start, requests, errors, error_pct, alarm_state, changed FROM states WHERE requests > 0 OR changed"""

STREAM_ERROR_ALARM = f"""
WITH {_ERROR_STATES}
SELECT job, period_start, alarm_state AS new_state, error_pct FROM states WHERE changed"""

# The columns of ``stream_alarm_pages`` that do not depend on arrival order.
STANDING_PAGES = f"""
SELECT job, period_start, new_state, job || '-error-rate-over-1pct' AS alarm_name, 1::BIGINT AS standing_pages
FROM ({STREAM_ERROR_ALARM})"""

ALARM_INCIDENTS = f"""
WITH {_ERROR_STATES}, {LOG_ENTRIES},
incidents AS (
    SELECT job, min(period_start) AS started_at, max(period_start) + INTERVAL 5 MINUTE AS ended_at,
        sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors, max(error_pct) AS peak_error_pct
    FROM states
    WHERE breach
    GROUP BY job, calm_periods
    HAVING count(*) >= 2
)
SELECT i.*, count(e.entry_id) AS stderr_lines, count(DISTINCT e.pod) AS stderr_pods
FROM incidents i
LEFT JOIN entries e ON e.job = i.job AND e.log_stream = 'stderr' AND e.ts >= started_at AND e.ts < ended_at
GROUP BY ALL"""

CPU_ALARMS = f"WITH {_CPU_SIGNALS} SELECT * FROM signals WHERE samples NOTNULL"

STREAM_CPU_ALARMS = f"""
WITH {_CPU_SIGNALS},
states AS (SELECT *, CASE scale_signal WHEN 1 THEN 'HIGH' WHEN -1 THEN 'LOW' ELSE 'OK' END AS new_state FROM signals)
SELECT job, period_start, lag(new_state, 1, 'OK') OVER timeline AS old_state, new_state, avg_cpu
FROM states {_TIMELINE_WINDOW}
QUALIFY old_state <> new_state"""

STREAM_SERVICE_HEALTH = f"""
WITH {_REQUESTS},
windowed AS (SELECT *, {period("ts", 60)} - to_minutes(unnest(range(5))) AS window_start FROM served),
buckets AS (
    SELECT job, window_start, bound, (count(*) FILTER (seconds <= bound))::DOUBLE AS amount
    FROM windowed, (SELECT unnest([0.1, 0.5, 1, 'inf'::DOUBLE]) AS bound)
    GROUP BY ALL
), {bucket_quantiles("job, window_start")}
SELECT job, window_start, count(*) AS requests, count(*) / 300 AS request_rate,
    100 * count(*) FILTER (failed) / count(*) AS error_pct, p95_s
FROM windowed JOIN quantiles USING (job, window_start)
GROUP BY job, window_start, p95_s"""
