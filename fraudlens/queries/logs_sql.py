"""DuckDB reference SQL for the container log queries."""

from fraudlens.queries.common_sql import parse_timestamp, json_fields, period

LOG_ENTRIES = f"""
lines AS (SELECT DISTINCT * FROM container_logs),
unpacked AS (
    SELECT entry_id, max(content) FILTER (field = 'log') AS logged, max(content) FILTER (field = 'stream') AS stream,
        max(content) FILTER (field = 'time') AS stamp
    FROM ({json_fields("lines", "entry_id", "raw_line")})
    WHERE kind = 'VARCHAR'
    GROUP BY entry_id
    HAVING logged NOTNULL
),
entries AS (
    SELECT entry_id, job, kube_namespace, pod, coalesce({parse_timestamp("stamp", "{1,9}")}, shipped_at) AS ts,
        stream AS log_stream, coalesce(logged, raw_line) AS message, logged NOTNULL AS parsed
    FROM lines LEFT JOIN unpacked USING (entry_id)
)"""

CONTAINER_LOG_INGEST = f"WITH {LOG_ENTRIES} SELECT * FROM entries"

SEARCH_LOGS = f"""
WITH {LOG_ENTRIES}
SELECT entry_id, job, pod, ts, log_stream, message
FROM entries
WHERE kube_namespace = 'production' AND contains(message, 'ERROR')"""

STREAM_LOG_INGEST = f"""
WITH {LOG_ENTRIES}
SELECT kube_namespace, job, {period("ts", 300)} AS period_start, count(*) AS entries,
    count(*) FILTER (log_stream = 'stderr') AS stderr_entries, count(*) FILTER (NOT parsed) AS unparsed_entries,
    coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes
FROM entries
GROUP BY ALL"""
