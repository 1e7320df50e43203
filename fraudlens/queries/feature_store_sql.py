"""DuckDB reference SQL for the feature store queries."""

from fraudlens.queries.common_sql import utc_date
from fraudlens.queries.transactions_sql import FEATURE_TABLE
from fraudlens.schemas import NUMERIC_FEATURES

_HISTORY = f"""{FEATURE_TABLE},
history AS (
    SELECT transaction_id, event_time, {", ".join(NUMERIC_FEATURES)}
    FROM features
    WHERE event_time NOTNULL AND transaction_id <> ''
)"""

_IS_LATEST = f"""row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY event_time DESC, {", ".join(f"{name} DESC NULLS LAST" for name in NUMERIC_FEATURES)}) = 1"""

FEATURE_STORE_INGEST = (
    f"WITH {_HISTORY} SELECT *, {utc_date('event_time')} AS event_date FROM history"
)

ONLINE_FEATURES_UPSERT = f"WITH {_HISTORY} SELECT * FROM history QUALIFY {_IS_LATEST}"

FEATURES_AS_OF = f"""
WITH {_HISTORY}
SELECT *, count(DISTINCT event_time) OVER (PARTITION BY transaction_id) AS known_versions
FROM history
WHERE event_time <= TIMESTAMPTZ '2025-03-15 00:00:00+00'
QUALIFY {_IS_LATEST}"""

STREAM_FEATURE_STORE = f"""
WITH {_HISTORY}
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS history_rows FROM history QUALIFY {_IS_LATEST}"""

POINT_IN_TIME_TRAINING_SETS = f"""
WITH {_HISTORY},
moments AS (SELECT model_variant, created_at AS as_of FROM model_registry WHERE model_variant IN ('stable', 'canary')),
truths AS (
    SELECT model_variant, transaction_id, as_of, last(is_fraud ORDER BY event_time, is_fraud) AS is_fraud
    FROM features JOIN moments ON event_time <= as_of
    WHERE is_fraud IN (0, 1)
    GROUP BY ALL
),
dated AS (SELECT *, max(event_time) OVER (PARTITION BY transaction_id) AS last_time FROM history)
SELECT model_variant, transaction_id, as_of, event_time, {", ".join(NUMERIC_FEATURES)}, is_fraud,
    last_time > as_of AS revised_later
FROM truths JOIN dated USING (transaction_id)
WHERE event_time <= as_of
QUALIFY {_IS_LATEST.replace("PARTITION BY", "PARTITION BY model_variant,")}"""
