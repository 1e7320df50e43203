"""DuckDB SQL reference implementations of the task queries."""

from fraudlens.queries.common_sql import json_fields, json_kind, utc_date

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0D\x{FEFF}]+"

_OUTCOMES_CTE = f"""
requests AS (
    SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS step,
        coalesce(body, '') <> '' AND coalesce({json_kind("body")}, '') NOT IN ('OBJECT', 'ARRAY') AS void
    FROM (SELECT DISTINCT * FROM task_requests)
),
fields AS ({json_fields("requests", "request_id", "body")}),
checked AS (
    SELECT r.*,
        if(t.kind = 'VARCHAR', nullif(regexp_replace(t.content, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), ''), NULL)
            AS given_title,
        if(d.kind = 'BOOLEAN', d.content = 'true', NULL) AS given_done,
        t.kind NOTNULL AND given_title ISNULL AS bad_title,
        d.kind NOTNULL AND given_done ISNULL AS bad_done,
        http_method = 'POST' AND given_title NOTNULL AS creates
    FROM requests r
    LEFT JOIN fields t ON t.request_id = r.request_id AND t.field = 'title'
    LEFT JOIN fields d ON d.request_id = r.request_id AND d.field = 'done'
),
numbered AS (
    SELECT * REPLACE (
        CASE WHEN creates THEN count(*) FILTER (creates) OVER (PARTITION BY list_id ORDER BY step)
             WHEN http_method <> 'POST' THEN task_no END AS task_no)
    FROM checked
),
born AS (SELECT *, min(step) FILTER (creates) OVER (PARTITION BY list_id, task_no) AS birth FROM numbered),
lives AS (
    SELECT *, min(step) FILTER (http_method = 'DELETE' AND NOT void AND step > birth)
        OVER (PARTITION BY list_id, task_no) AS death
    FROM born
),
judged AS (
    SELECT *, coalesce(step > birth AND step <= coalesce(death, step), false) AS was_live,
        was_live AND http_method = 'PUT' AND NOT bad_title AS patches,
        CASE WHEN void THEN 400
             WHEN http_method = 'POST' THEN if(creates, 201, 400)
             WHEN http_method NOT IN ('GET', 'PUT', 'DELETE') OR NOT was_live THEN 404
             WHEN http_method = 'GET' THEN 200
             WHEN http_method = 'DELETE' THEN 204
             WHEN bad_title OR bad_done THEN 400
             ELSE 200 END AS status_code
    FROM lives
),
outcomes AS (
    SELECT *, (creates OR was_live) AND status_code <> 204 AS is_live,
        if(is_live, last_value(if(creates OR patches, given_title, NULL) IGNORE NULLS) OVER life, NULL) AS title,
        if(is_live, coalesce(last_value(if(patches, given_done, NULL) IGNORE NULLS) OVER life, false), NULL) AS done
    FROM judged
    WINDOW life AS (PARTITION BY list_id, task_no ORDER BY step)
)"""

TASK_REQUEST_OUTCOMES = f"WITH {_OUTCOMES_CTE} SELECT request_id, list_id, status_code, task_no, title, done FROM outcomes"

TASK_LISTS = f"""
WITH {_OUTCOMES_CTE}
SELECT list_id, task_no, title, done
FROM outcomes
QUALIFY step = max(step) OVER (PARTITION BY list_id, task_no) AND is_live"""

STREAM_TASK_LISTS = TASK_LISTS

TASK_DAILY_MERGE = f"""
WITH {_OUTCOMES_CTE},
effects AS (
    SELECT *, if(done, 1, 0) - if(lag(done) OVER (PARTITION BY list_id, task_no ORDER BY step), 1, 0) AS done_change
    FROM outcomes
),
days AS (
    SELECT list_id, {utc_date("received_at")} AS merge_date, count(*) FILTER (status_code = 201) AS inserted,
        count(*) FILTER (status_code = 204) AS deleted, sum(done_change) AS done_change
    FROM effects
    GROUP BY ALL
)
SELECT list_id, merge_date, inserted, deleted, (sum(inserted - deleted) OVER so_far)::BIGINT AS live_tasks,
    (sum(done_change) OVER so_far)::BIGINT AS done_tasks, (1 + sum(inserted) OVER so_far)::BIGINT AS next_task_no
FROM days
WINDOW so_far AS (PARTITION BY list_id ORDER BY merge_date)"""
