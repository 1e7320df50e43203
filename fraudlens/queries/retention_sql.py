"""DuckDB reference SQL for the retention queries."""

from fraudlens.queries.common_sql import utc_date
from fraudlens.queries.logs_sql import CONTAINER_LOG_INGEST
from fraudlens.queries.scoring_sql import LOG_PREDICTIONS

EXPIRE_PREDICTIONS = """
SELECT prediction_id, logged_at, expires_at, fraud_probability
FROM prediction_log
WHERE expires_at ISNULL OR expires_at >= epoch(TIMESTAMPTZ '2025-04-27 09:00:00+00')"""

EXPIRE_TELEMETRY = f"""
WITH stored AS (
    SELECT 'metrics' AS store, ts AS moment, 15 AS keep_days FROM metric_samples
    UNION ALL
    SELECT 'logs', shipped_at, 14 FROM container_logs
),
swept AS (SELECT *, moment >= TIMESTAMPTZ '2025-04-14 00:10:00+00' - to_hours(24 * keep_days) AS kept FROM stored)
SELECT store, {utc_date("moment")} AS data_date, count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS dropped_rows, min(moment) FILTER (kept) AS oldest_kept
FROM swept
GROUP BY ALL"""

LIVE_RETENTION = f"""
SELECT 'predictions' AS store, request_id AS record_id, logged_at AS record_time, fraud_probability, NULL AS message
FROM ({LOG_PREDICTIONS})
WHERE expires_at >= epoch(TIMESTAMPTZ '2025-04-29 09:00:00+00')
UNION ALL
SELECT 'logs', entry_id, ts, NULL, message
FROM ({CONTAINER_LOG_INGEST})
WHERE ts >= TIMESTAMPTZ '2025-04-14 00:10:00+00' - to_hours(14 * 24)"""
