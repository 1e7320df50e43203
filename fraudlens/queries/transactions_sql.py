"""DuckDB SQL reference implementations of the transaction queries."""

from fraudlens.queries.common_sql import utc_date
from fraudlens.schemas import FEATURES, MERCHANT_CATEGORIES

FEATURE_LIST = ", ".join(FEATURES)
IS_COMPLETE = " AND ".join(f"{name} NOTNULL" for name in FEATURES)

FEATURE_TABLE = f"""
features AS (
    SELECT transaction_id,
        CASE WHEN isfinite(amount) AND amount > -1 THEN ln(1 + amount) END AS amount_log,
        round(sin(2 * pi() * hour_of_day / 24), 9) + 0 AS hour_sin,
        round(cos(2 * pi() * hour_of_day / 24), 9) + 0 AS hour_cos,
        if(hour_of_day < 6 OR hour_of_day >= 22, 1, 0) AS is_night,
        txn_count_last_hour,
        if(txn_count_last_hour >= 3, 1, 0) AS high_velocity,
        if(isfinite(t.distance_from_home_km), t.distance_from_home_km, NULL) AS distance_from_home_km,
        if(isfinite(t.distance_from_home_km) AND t.distance_from_home_km > 100, 1, 0) AS far_from_home,
        card_age_days,
        if(card_age_days < 30, 1, 0) AS new_card,
        {", ".join(f"if(merchant_category = '{name}', 1, 0) AS merchant_{name}" for name in MERCHANT_CATEGORIES)},
        is_fraud,
        event_time,
        if(merchant_category IN {MERCHANT_CATEGORIES}, merchant_category, 'unknown') AS merchant_category
    FROM card_transactions t
)"""

BUILD_FEATURES = f"WITH {FEATURE_TABLE} SELECT transaction_id, {FEATURE_LIST}, is_fraud FROM features"

TRANSACTIONS_CSV_EXCHANGE = """
SELECT * REPLACE (
    nullif(transaction_id, '') AS transaction_id,
    nullif(merchant_category, '') AS merchant_category,
    if(isnan(amount), NULL, amount) AS amount,
    if(isnan(distance_from_home_km), NULL, distance_from_home_km) AS distance_from_home_km)
FROM card_transactions"""

FRAUD_RATE_BY_MERCHANT = f"""
WITH {FEATURE_TABLE}
SELECT merchant_category, count(*) AS total_transactions, sum(is_fraud)::BIGINT AS fraud_count,
    sign(fraud_count) * ((20000 * abs(fraud_count) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS fraud_rate_pct
FROM features
GROUP BY merchant_category
ORDER BY fraud_rate_pct DESC NULLS LAST"""

WEEKLY_RISK_FLAGS = f"""
WITH {FEATURE_TABLE}
SELECT date_trunc('week', {utc_date("event_time")})::DATE AS week_start,
    count(*) AS total_transactions,
    count(*) FILTER (high_velocity = 1) AS high_velocity_count,
    count(*) FILTER (is_night = 1) AS night_count,
    count(*) FILTER (far_from_home = 1) AS far_from_home_count,
    count(*) FILTER (new_card = 1) AS new_card_count,
    count(*) FILTER (high_velocity = 1 AND is_fraud = 1) AS high_velocity_frauds
FROM features
WHERE event_time NOTNULL
GROUP BY week_start"""

LABEL_SUMMARY = """
WITH labels AS (
    SELECT is_fraud, count(*) AS row_count, if(is_fraud IN (0, 1), count(*), NULL) AS labelled
    FROM card_transactions
    GROUP BY is_fraud
)
SELECT is_fraud, row_count,
    row_count / sum(row_count) OVER () AS row_share,
    labelled / sum(labelled) OVER () AS labelled_share,
    sum(labelled) OVER () / (2 * labelled) AS balanced_weight,
    (CASE is_fraud WHEN 1 THEN 45 WHEN 0 THEN 1 END)::DOUBLE AS fixed_weight
FROM labels"""

MERCHANT_ONE_HOT = """
WITH vocabulary AS (
    SELECT coalesce(list_sort(list(DISTINCT merchant_category)), []) AS levels
    FROM card_transactions
    WHERE merchant_category NOTNULL
)
SELECT transaction_id, 'merchant_' || merchant_category AS hot_column,
    list_transform(levels, lambda level: if(level = merchant_category, 1, 0)) AS dummies
FROM card_transactions, vocabulary"""

_SCALER_STATS = ", ".join(
    f"avg({name}) AS mean_{name}, if(min({name}) = max({name}), 1, stddev_pop({name})) AS scale_{name}"
    for name in FEATURES
)

STANDARD_SCALE = f"""
WITH {FEATURE_TABLE},
complete AS (
    SELECT *, coalesce(event_time < TIMESTAMPTZ '2025-03-21 00:00:00+00', false) AS in_training
    FROM features
    WHERE {IS_COMPLETE}
),
moments AS (SELECT {_SCALER_STATS} FROM complete WHERE in_training HAVING count(*) > 0)
SELECT transaction_id, in_training,
    {", ".join(f"({name} - mean_{name}) / scale_{name} AS {name}" for name in FEATURES)}
FROM complete, moments"""
