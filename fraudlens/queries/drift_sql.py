"""DuckDB reference SQL for the prediction log and drift queries."""

from fraudlens.queries.common_sql import (
    severity_band,
    parse_decimal,
    parse_timestamp,
    period,
    probability,
    utc_date,
)
from fraudlens.queries.scoring_sql import ALIGNED_FEATURES, SCORED_TRANSACTIONS
from fraudlens.queries.transactions_sql import FEATURE_TABLE, IS_COMPLETE
from fraudlens.schemas import FEATURES, NUMERIC_FEATURES

_PREDICTIONS = f"""
predictions AS (
    SELECT *, {utc_date("logged_time")} AS log_date, {period("logged_time", 21600)} AS window_start
    FROM (
        SELECT prediction_id, {parse_timestamp("logged_at")} AS logged_time,
            {", ".join(f"{parse_decimal(f'l.{name}')} AS {name}" for name in ("fraud_probability", *FEATURES))}
        FROM prediction_log l)
    WHERE logged_time NOTNULL
)"""

_LAST_WINDOW = "TIMESTAMPTZ '2025-03-31 18:00:00+00'"

_UNPIVOT_FEATURES = f"""unnest({list(NUMERIC_FEATURES)}) AS feature, unnest(range(6))::INT AS ordinal,
    unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS x"""

_BASELINE = f"""{FEATURE_TABLE},
training_values AS (SELECT * FROM (SELECT {_UNPIVOT_FEATURES} FROM features) WHERE x NOTNULL),
deciles AS (
    SELECT feature, ordinal, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM training_values
    GROUP BY ALL
),
bins AS (
    SELECT feature, ordinal, bin::INT AS bin,
        if(bin = 0, '-inf'::DOUBLE, round(edges[bin], 9)) AS lower_edge,
        if(bin = 9, 'inf'::DOUBLE, round(edges[bin + 1], 9)) AS upper_edge
    FROM deciles, range(10) numbers(bin)
),
baseline AS (
    SELECT b.*, count(x) / sum(count(x)) OVER (PARTITION BY b.feature) AS baseline_share
    FROM bins b
    LEFT JOIN training_values v ON v.feature = b.feature AND round(x, 9) >= lower_edge AND round(x, 9) < upper_edge
    GROUP BY b.feature, b.ordinal, bin, lower_edge, upper_edge
)"""


def _psi(actual: str, expected: str) -> str:
    live_share = f"greatest({actual}, 1e-4)"
    baseline_share = f"greatest({expected}, 1e-4)"
    return (
        f"sum(({live_share} - {baseline_share}) * ln({live_share} / {baseline_share}))"
    )


def _psi_ctes(group_col: str, expected: str = "0.1") -> str:
    return f"""{_PREDICTIONS}, {_BASELINE},
sizes AS (SELECT {group_col}, count(*) AS sample_size FROM predictions GROUP BY ALL),
live_values AS (SELECT * FROM (SELECT {group_col}, {_UNPIVOT_FEATURES} FROM predictions) WHERE x NOTNULL),
shares AS (
    SELECT {group_col}, feature, ordinal, bin, baseline_share,
        count(*) FILTER (round(x, 9) >= lower_edge AND round(x, 9) < upper_edge) AS value_count,
        value_count / count(*) AS bin_share
    FROM live_values JOIN baseline USING (feature, ordinal)
    GROUP BY {group_col}, feature, ordinal, bin, baseline_share
),
scores AS (
    SELECT {group_col}, feature, ordinal, sum(value_count)::BIGINT AS value_count, {_psi("bin_share", expected)} AS psi
    FROM shares JOIN sizes USING ({group_col})
    WHERE sample_size >= 30
    GROUP BY ALL
)"""


_MAX_DRIFT = f"""{_psi_ctes("window_start")},
worst AS (
    SELECT window_start, first(feature ORDER BY round(psi, 9) DESC, ordinal) AS max_drift_feature, max(psi) AS max_psi,
        {", ".join(f"max(psi) FILTER (feature = '{name}') AS psi_{name}" for name in NUMERIC_FEATURES)}
    FROM scores
    GROUP BY window_start
)"""

_STATUS = """
    CASE WHEN max_psi ISNULL THEN 'skipped' WHEN max_psi > 0.25 THEN 'drift_detected' ELSE 'ok' END AS status,
    CASE WHEN coalesce(sizes.sample_size, 0) < 30 THEN 'insufficient_data' WHEN max_psi ISNULL THEN 'no_features' END
        AS skip_reason,
    coalesce(sizes.sample_size, 0) AS sample_size"""

RECENT_PREDICTIONS = f"""
WITH {_PREDICTIONS}
SELECT prediction_id, logged_time, fraud_probability, {", ".join(NUMERIC_FEATURES)}
FROM predictions
WHERE window_start = {_LAST_WINDOW}"""

SCORE_HISTOGRAM = f"""
WITH {_PREDICTIONS},
bounds AS (SELECT unnest(['0.0', '0.1', '0.2', '0.3', '0.4', '0.5', '0.6', '0.7', '0.8', '0.9', '1.0', '+Inf']) AS le)
SELECT log_date, le, count(*) FILTER (fraud_probability <= le::DOUBLE) AS cumulative_count,
    count(*) AS score_count, sum(fraud_probability) AS score_sum
FROM predictions, bounds
WHERE fraud_probability NOTNULL
GROUP BY ALL"""

FLAGGED_PREDICTIONS = f"""
WITH {_PREDICTIONS},
hours AS (
    SELECT {period("logged_time", 3600)} AS hour_start, count(*) AS predictions,
        count(*) FILTER (fraud_probability >= 0.5) AS flagged
    FROM predictions
    WHERE fraud_probability NOTNULL
    GROUP BY ALL
)
SELECT *, flagged / predictions AS flagged_share, (sum(flagged) OVER (ORDER BY hour_start))::BIGINT AS flagged_total
FROM hours"""

CANARY_SHADOW_TEST = f"""
WITH {_PREDICTIONS},
rescored AS (
    SELECT log_date, fraud_probability AS logged, {probability(ALIGNED_FEATURES)} AS canary
    FROM predictions, model_registry m
    WHERE m.model_variant = 'canary' AND fraud_probability NOTNULL AND {IS_COMPLETE}
)
SELECT log_date, count(*) AS predictions,
    count(*) FILTER (logged >= 0.5 AND canary >= 0.5) AS both_flagged,
    count(*) FILTER (logged >= 0.5 AND canary < 0.5) AS only_logged_flagged,
    count(*) FILTER (logged < 0.5 AND canary >= 0.5) AS only_canary_flagged,
    avg(abs(logged - canary)) AS mean_abs_difference
FROM rescored
GROUP BY log_date"""

DRIFT_BASELINE = f"WITH {_BASELINE} SELECT * FROM baseline"

DRIFT_BIN_SHARES = f"WITH {_psi_ctes('log_date')} SELECT log_date, feature, bin, value_count, bin_share FROM shares"

DAILY_DRIFT_EMPIRICAL = f"""
WITH {_psi_ctes("log_date", expected="baseline_share")}
SELECT log_date, feature, value_count, psi, psi > 0.25 AS drifted FROM scores"""

PSI_HISTORY = f"""
WITH {_psi_ctes("window_start")}
SELECT window_start, feature, value_count, psi, {severity_band("psi", 0.1, 0.25)} AS band FROM scores"""

DRIFT_CHECK = f"""
WITH {_MAX_DRIFT}
SELECT {_STATUS}, {", ".join(f"psi_{name}" for name in NUMERIC_FEATURES)}, max_drift_feature, max_psi
FROM (SELECT {_LAST_WINDOW} AS window_start)
LEFT JOIN sizes USING (window_start)
LEFT JOIN worst USING (window_start)"""

STREAM_DRIFT = f"""
WITH {_MAX_DRIFT}
SELECT window_start, {_STATUS}, max_drift_feature, max_psi FROM sizes LEFT JOIN worst USING (window_start)"""

DRIFT_ALERTS = f"""
WITH {_MAX_DRIFT}
SELECT window_start, sample_size, max_drift_feature, max_psi,
    printf('Drift detected: %s (PSI=%.3f)', max_drift_feature, max_psi) AS subject,
    printf('drift:%s:psi=%.3f', max_drift_feature, max_psi) AS trigger_reason
FROM worst JOIN sizes USING (window_start)
WHERE max_psi > 0.25"""

DRIFT_SANITY_CHECK = f"""
WITH {_MAX_DRIFT},
flags AS (
    SELECT window_start, count(fraud_probability) AS scored, count(*) FILTER (fraud_probability >= 0.5) AS flagged,
        flagged / nullif(scored, 0) AS share
    FROM predictions
    GROUP BY window_start
)
SELECT w.window_start, max_drift_feature, max_psi, f.scored, f.flagged, f.share AS flagged_share,
    p.share AS previous_share,
    if(f.scored = 0 OR f.share < 0.001 OR f.share > 0.9, 'suspect_input', 'plausible') AS verdict
FROM worst w
JOIN flags f ON f.window_start = w.window_start
LEFT JOIN flags p ON p.window_start = w.window_start - INTERVAL 6 HOUR
WHERE max_psi > 0.25"""

SCORE_DRIFT = f"""
WITH {_PREDICTIONS}, {SCORED_TRANSACTIONS},
tenths AS (
    SELECT bin, if(bin = 0, '-inf'::DOUBLE, bin / 10) AS above, if(bin = 9, 'inf'::DOUBLE, (bin + 1) / 10) AS up_to
    FROM range(10) numbers(bin)
),
expected AS (
    SELECT bin, avg(if(round(fraud_probability, 6) > above AND round(fraud_probability, 6) <= up_to, 1, 0)) AS share
    FROM scored, tenths
    WHERE model_variant = 'stable' AND fraud_probability NOTNULL
    GROUP BY bin
),
live AS (
    SELECT log_date, bin, count(*) AS scores, avg(fraud_probability) AS mean_score,
        avg(if(fraud_probability > above AND fraud_probability <= up_to, 1, 0)) AS share
    FROM predictions, tenths
    WHERE fraud_probability NOTNULL
    GROUP BY ALL
)
SELECT log_date, max(scores) AS predictions, max(mean_score) AS mean_score,
    {_psi("live.share", "expected.share")} AS psi, {severity_band("psi", 0.1, 0.25)} AS band
FROM live JOIN expected USING (bin)
WHERE scores >= 30
GROUP BY log_date"""

BASELINE_RENEWAL = f"""
WITH {_PREDICTIONS}, {FEATURE_TABLE},
trainings AS (SELECT model_version, created_at FROM model_registry WHERE model_group = 'card-fraud'),
deciles AS (
    SELECT model_version, feature, count(*) AS training_values,
        list_transform(quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), lambda e: round(e, 9))
            AS inner_edges
    FROM (SELECT event_time, {_UNPIVOT_FEATURES} FROM features) JOIN trainings ON event_time <= created_at
    WHERE x NOTNULL
    GROUP BY model_version, feature
),
owners AS (
    SELECT window_start, last(model_version ORDER BY created_at, model_version) AS model_version
    FROM (SELECT window_start FROM predictions GROUP BY ALL HAVING count(*) >= 30)
    JOIN trainings ON created_at <= window_start + to_hours(6)
    GROUP BY ALL
),
placed AS (
    SELECT window_start, model_version, feature, len(list_filter(inner_edges, lambda e: e <= round(x, 9))) AS own_bin
    FROM (SELECT window_start, {_UNPIVOT_FEATURES} FROM predictions)
    JOIN owners USING (window_start) JOIN deciles USING (model_version, feature)
    WHERE x NOTNULL
),
scores AS (
    SELECT model_version, feature, {_psi("bin_share", "0.1")} AS psi
    FROM (
        SELECT window_start, model_version, feature, bin, count(*) FILTER (own_bin = bin) / count(*) AS bin_share
        FROM placed, range(10) numbers(bin)
        GROUP BY window_start, model_version, feature, bin)
    GROUP BY window_start, model_version, feature
)
SELECT model_version, feature, training_values, inner_edges, count(psi) AS checks,
    count(*) FILTER (psi > 0.25) AS drifted_checks, max(psi) AS max_psi
FROM deciles LEFT JOIN scores USING (model_version, feature)
GROUP BY ALL"""
