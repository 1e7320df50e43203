"""DuckDB reference SQL for the scoring queries."""

from fraudlens.queries.common_sql import (
    parse_decimal,
    json_fields,
    json_kind,
    probability,
    utc_date,
)
from fraudlens.queries.transactions_sql import FEATURE_TABLE, IS_COMPLETE
from fraudlens.schemas import FEATURES

# A row's feature values, ordered by the ``feature_columns`` of registry row ``m``.
ALIGNED_FEATURES = f"""list_transform(m.feature_columns, lambda name:
    CASE name {" ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in FEATURES)} ELSE 0 END)"""

SCORED_TRANSACTIONS = f"""{FEATURE_TABLE},
scored AS (
    SELECT transaction_id, event_time, is_fraud, merchant_category, m.model_variant,
        CASE WHEN {IS_COMPLETE} THEN {probability(ALIGNED_FEATURES)} END AS fraud_probability
    FROM features, model_registry m
    WHERE m.model_variant IN ('stable', 'canary')
)"""

SCORE_TRANSACTIONS = f"""
WITH {SCORED_TRANSACTIONS}
SELECT transaction_id, is_fraud, fraud_probability, fraud_probability >= 0.5 AS predicted_fraud
FROM scored
WHERE model_variant = 'stable'"""

_VALIDATED_REQUESTS_CTE = f"""
requests AS (SELECT DISTINCT *, coalesce({json_kind("body")} = 'OBJECT', false) AS is_object FROM score_requests),
fields AS (
    SELECT request_id, field,
        CASE WHEN kind = 'BOOLEAN' THEN if(content = 'true', 1, 0)
             WHEN kind NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN {parse_decimal("content")} END AS number
    FROM ({json_fields("requests", "request_id", "body")})
),
expected AS (SELECT unnest({list(FEATURES)}) AS field, unnest(range({len(FEATURES)})) AS place),
problems AS (
    SELECT r.request_id, r.received_at, e.field, e.place,
        CASE WHEN f.field ISNULL THEN if(starts_with(e.field, 'merchant_'), NULL, 'missing')
             WHEN f.number ISNULL THEN 'not_numeric'
             WHEN e.field NOT IN ('amount_log', 'hour_sin', 'hour_cos', 'distance_from_home_km')
                AND f.number <> floor(f.number) THEN 'not_whole' END AS problem
    FROM requests r CROSS JOIN expected e
    LEFT JOIN fields f ON f.request_id = r.request_id AND f.field = e.field
    WHERE r.route = '/predict' AND r.is_object AND problem NOTNULL
)"""

_RESPONSES_CTE = f"""{_VALIDATED_REQUESTS_CTE},
model_inputs AS (
    SELECT r.request_id, r.route, m.package_id, unnest(m.feature_columns) AS field,
        generate_subscripts(m.feature_columns, 1) AS place
    FROM requests r
    JOIN model_registry m ON m.model_variant = if(r.model_variant = 'canary', 'canary', 'stable')
    WHERE r.route IN ('/predict', '/invocations')
),
aligned AS (
    SELECT i.request_id, i.package_id,
        list(if(i.route = '/predict' AND i.field NOT IN {FEATURES}, 0, coalesce(f.number, 0)) ORDER BY i.place)
            AS feature_values,
        arg_min('invalid:' || i.field, i.place) FILTER (f.field NOTNULL AND f.number ISNULL) AS loose_reason
    FROM model_inputs i LEFT JOIN fields f ON f.request_id = i.request_id AND f.field = i.field
    GROUP BY ALL
),
first_problems AS (
    SELECT request_id, arg_min(if(problem = 'missing', 'missing:', 'invalid:') || field, place) AS typed_reason
    FROM problems
    GROUP BY request_id
),
answers AS (
    SELECT request_id, route, received_at, m.feature_columns AS feature_names, feature_values,
        CASE WHEN NOT is_object THEN 'bad_body' WHEN route = '/predict' THEN typed_reason ELSE loose_reason END
            AS reject_reason,
        CASE WHEN reject_reason ISNULL THEN {probability("feature_values")} END AS fraud_probability
    FROM requests JOIN aligned USING (request_id) JOIN model_registry m USING (package_id)
    LEFT JOIN first_problems USING (request_id)
)"""

_RESPONSE_COLUMNS = (
    "reject_reason, fraud_probability, fraud_probability >= 0.5 AS predicted_fraud"
)

SCORE_TYPED_REQUESTS = f"WITH {_RESPONSES_CTE} SELECT request_id, {_RESPONSE_COLUMNS} FROM answers WHERE route = '/predict'"

SCORE_LOOSE_REQUESTS = f"WITH {_RESPONSES_CTE} SELECT request_id, {_RESPONSE_COLUMNS} FROM answers WHERE route = '/invocations'"

STREAM_SCORE = (
    f"WITH {_RESPONSES_CTE} SELECT request_id, route, {_RESPONSE_COLUMNS} FROM answers"
)

LOG_PREDICTIONS = f"""
WITH {_RESPONSES_CTE}
SELECT request_id, 'prediction-' || request_id AS prediction_id, received_at AS logged_at,
    {utc_date("received_at")} AS log_date, floor(epoch_us(received_at) / 1e6)::BIGINT + 2592000 AS expires_at,
    round(fraud_probability, 6) AS fraud_probability, feature_names, feature_values
FROM answers
WHERE reject_reason ISNULL"""

REQUEST_FIELD_ERRORS = f"""
WITH {_VALIDATED_REQUESTS_CTE}
SELECT field AS field_name, problem, count(*) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT field, problem, received_at FROM problems
    UNION ALL
    SELECT 'body', 'bad_body', received_at FROM requests WHERE route = '/predict' AND NOT is_object
)
GROUP BY ALL"""
