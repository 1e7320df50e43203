"""DuckDB SQL reference implementations of the model selection queries."""

from fraudlens.queries.common_sql import parse_decimal

_CANDIDATES_CTE = """
runs AS (
    SELECT *, run_params['model_type'] AS model_type,
        if(isfinite(run_metrics['roc_auc']), run_metrics['roc_auc'], NULL) AS roc_auc,
        if(isfinite(run_metrics['f1']), run_metrics['f1'], NULL) AS f1,
        (row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id))::INT AS recency
    FROM training_runs
),
newest AS (
    SELECT * FROM runs
    WHERE recency <= 20 AND model_type <> ''
    QUALIFY row_number() OVER (PARTITION BY experiment, model_type ORDER BY recency) = 1
),
candidates AS (
    SELECT *, (row_number() OVER (PARTITION BY experiment ORDER BY coalesce(roc_auc, 0) DESC, recency))::INT
        AS candidate_rank
    FROM newest
)"""

_CHAMPIONS_CTE = f"""
champions AS (
    SELECT *, coalesce({parse_decimal("roc_auc")}, 0) AS bar
    FROM model_registry
    WHERE approval_status = 'Approved'
    QUALIFY row_number() OVER (PARTITION BY model_group ORDER BY created_at DESC, model_version DESC) = 1
)"""

_WINNERS_CTE = f"""{_CANDIDATES_CTE}, {_CHAMPIONS_CTE},
winners AS (
    SELECT w.*, coalesce(bar, 0) AS champion_roc_auc, coalesce(w.roc_auc > champion_roc_auc, false) AS improved
    FROM candidates w LEFT JOIN champions ON model_group = experiment
    WHERE candidate_rank = 1
)"""

CANDIDATE_RUNS = f"""
WITH {_CANDIDATES_CTE}
SELECT experiment, model_type, run_id, start_time, recency, roc_auc, f1, candidate_rank FROM candidates"""

CHAMPION_MODELS = f"""
WITH {_CHAMPIONS_CTE}
SELECT model_group, c.model_version AS champion_version, c.model_type, coalesce(bar, 0) AS champion_roc_auc,
    count(*) FILTER (r.approval_status = 'PendingManualApproval'
        AND (c.model_version ISNULL OR (r.created_at, r.model_version) > (c.created_at, c.model_version)))
        AS pending_versions
FROM model_registry r LEFT JOIN champions c USING (model_group)
GROUP BY ALL"""

EVALUATE_RUNS = f"""
WITH {_WINNERS_CTE}
SELECT experiment,
    (SELECT list(c.run_id ORDER BY c.recency) FROM candidates c WHERE c.experiment = w.experiment) AS candidate_run_ids,
    model_type, run_id, roc_auc, champion_roc_auc, improved
FROM winners w"""

REGISTER_WINNERS = f"""
WITH {_WINNERS_CTE}
SELECT experiment AS model_group,
    (SELECT coalesce(max(r.model_version), 0) + 1 FROM model_registry r WHERE r.model_group = experiment)
        AS model_version,
    'PendingManualApproval' AS approval_status, model_type, run_id, artifact_path, roc_auc, f1
FROM winners w
WHERE improved AND artifact_path <> ''
    AND NOT EXISTS (FROM model_registry r WHERE r.model_group = w.experiment AND r.run_id = w.run_id)"""

PUBLISH_WINNER_METRICS = f"""
WITH {_CANDIDATES_CTE}
SELECT experiment, 'ModelQuality' AS metric_namespace, entry.key AS metric, 'ModelType' AS dimension_name,
    model_type AS dimension_value, entry.value AS metric_value
FROM (SELECT *, unnest(map_entries(run_metrics)) AS entry FROM candidates WHERE candidate_rank = 1)
WHERE isfinite(entry.value)"""

RETRAIN_QUALITY_TREND = f"""
WITH {_CANDIDATES_CTE},
compared AS (
    SELECT run_id, experiment, model_type, start_time, roc_auc,
        lag(roc_auc) OVER retrains AS previous_roc_auc, max(roc_auc) OVER retrains AS best_so_far
    FROM runs
    WHERE model_type <> '' AND roc_auc NOTNULL
    WINDOW retrains AS (PARTITION BY experiment, model_type ORDER BY start_time, run_id)
),
streaks AS (
    SELECT *, sum(if(roc_auc < previous_roc_auc, 0, 1))
        OVER (PARTITION BY experiment, model_type ORDER BY start_time, run_id) AS streak
    FROM compared
)
SELECT * EXCLUDE (streak),
    row_number() OVER (PARTITION BY experiment, model_type, streak ORDER BY start_time, run_id) - 1 AS decline_streak
FROM streaks"""
