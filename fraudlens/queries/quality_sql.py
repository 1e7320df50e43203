"""DuckDB reference SQL for the model quality queries."""

from fraudlens.queries.common_sql import utc_date
from fraudlens.queries.scoring_sql import SCORED_TRANSACTIONS

_EXAMPLES_CTE = f"""{SCORED_TRANSACTIONS},
examples AS (
    SELECT model_variant, merchant_category, is_fraud = 1 AS fraud, fraud_probability AS score, score >= 0.5 AS flag
    FROM scored
    WHERE is_fraud IN (0, 1) AND fraud_probability NOTNULL
)"""


def _mean_rank_sql(group_by: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score) + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2
            AS mean_rank
        FROM examples)"""


# The normalised Mann-Whitney U statistic, computed from the ranks of the positive (fraud) examples.
_ROC_AUC_EXPR = """(sum(mean_rank) FILTER (fraud) - countif(fraud) * (countif(fraud) + 1) / 2)
    / nullif(countif(fraud) * countif(NOT fraud), 0)"""

CLASSIFICATION_METRICS = f"""
WITH {_EXAMPLES_CTE}
SELECT model_variant,
    count(*) FILTER (flag AND fraud) AS tp, count(*) FILTER (flag AND NOT fraud) AS fp,
    count(*) FILTER (NOT flag AND fraud) AS fn, count(*) FILTER (NOT flag AND NOT fraud) AS tn,
    (tp + tn) / count(*) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
    if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM examples
GROUP BY model_variant"""

ROC_AUC = f"""
WITH {_EXAMPLES_CTE}
SELECT model_variant, count(*) FILTER (fraud) AS positives, count(*) FILTER (NOT fraud) AS negatives,
    {_ROC_AUC_EXPR} AS roc_auc
FROM {_mean_rank_sql("model_variant")}
GROUP BY model_variant"""

MODEL_QUALITY_BY_MERCHANT = f"""
WITH {_EXAMPLES_CTE}
SELECT model_variant, merchant_category, count(*) AS total_transactions,
    count(*) FILTER (fraud) AS fraud_count, count(*) FILTER (flag) AS flagged,
    count(*) FILTER (flag AND fraud) / greatest(flagged, 1) AS precision_score,
    count(*) FILTER (flag AND fraud) / greatest(fraud_count, 1) AS recall,
    {_ROC_AUC_EXPR} AS roc_auc
FROM {_mean_rank_sql("model_variant, merchant_category")}
GROUP BY model_variant, merchant_category"""

THRESHOLD_TUNING = f"""
WITH {_EXAMPLES_CTE},
curve AS (
    SELECT DISTINCT model_variant, round(score, 6) AS score,
        count(*) FILTER (fraud) OVER downwards AS caught, count(*) FILTER (NOT fraud) OVER downwards AS mistaken
    FROM examples e
    WINDOW downwards AS (PARTITION BY model_variant ORDER BY round(e.score, 6) DESC)
),
budgets AS (
    SELECT model_variant, max(caught) AS frauds, max(mistaken) AS legitimate, unnest([1, 10, 50]) AS budget_per_mille
    FROM curve
    GROUP BY model_variant
    HAVING frauds > 0 AND legitimate > 0
)
SELECT b.model_variant, budget_per_mille, min(score) AS threshold,
    coalesce(arg_min(caught, score), 0) AS tp, coalesce(arg_min(mistaken, score), 0) AS fp,
    tp / frauds AS recall, fp / legitimate AS false_positive_rate
FROM budgets b
LEFT JOIN curve c ON c.model_variant = b.model_variant AND 1000 * mistaken <= budget_per_mille * legitimate
GROUP BY b.model_variant, budget_per_mille, frauds, legitimate"""


def _significantly_higher_sql(events: str, trials: str) -> str:
    stable_rate, canary_rate = (
        f"(({alias}.{events} + 1) / ({alias}.{trials} + 2))" for alias in "sc"
    )
    margin_of_error = f"3 * sqrt({stable_rate} * (1 - {stable_rate}) / (s.{trials} + 2) + {canary_rate} * (1 - {canary_rate}) / (c.{trials} + 2))"
    return f"""CASE WHEN s.{trials} < 100 OR c.{trials} < 100 THEN NULL WHEN {canary_rate} - {stable_rate} - {margin_of_error} > 0 THEN true
        WHEN {canary_rate} - {stable_rate} + {margin_of_error} < 0.01 THEN false END"""


_CANARY_METRICS = ("requests", "errors", "timed", "slow", "roc_auc")

CANARY_VERDICT = f"""
WITH served AS (
    SELECT job, count(*) AS requests, count(*) FILTER (status_code BETWEEN 500 AND 599) AS errors,
        count(*) FILTER (isfinite(duration_s)) AS timed,
        count(*) FILTER (isfinite(duration_s) AND duration_s > 1) AS slow
    FROM (SELECT DISTINCT * FROM http_requests)
    WHERE ts >= (SELECT created_at FROM model_registry WHERE model_variant = 'canary')
    GROUP BY job
),
variants AS (
    SELECT * FROM (SELECT unnest(['stable', 'canary']) AS model_variant)
    LEFT JOIN ({ROC_AUC}) USING (model_variant)
    LEFT JOIN served ON job = 'model-' || model_variant
)
SELECT {", ".join(f"s.{name} AS stable_{name}, c.{name} AS canary_{name}" for name in _CANARY_METRICS)},
    {_significantly_higher_sql("errors", "requests")} AS fails_more,
    {_significantly_higher_sql("slow", "timed")} AS is_slower,
    c.roc_auc < s.roc_auc - 0.005 AS ranks_worse,
    CASE (fails_more OR is_slower OR ranks_worse) WHEN true THEN 'roll_back' WHEN false THEN 'promote' ELSE 'hold' END
        AS verdict
FROM variants s, variants c
WHERE s.model_variant = 'stable' AND c.model_variant = 'canary'"""

STREAM_LABEL_FEEDBACK = f"""
WITH {SCORED_TRANSACTIONS},
decided AS (
    SELECT transaction_id, model_variant, event_time, fraud_probability >= 0.5 AS flag
    FROM scored
    WHERE event_time NOTNULL AND fraud_probability NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, model_variant ORDER BY event_time, fraud_probability DESC) = 1
),
truths AS (
    SELECT transaction_id, last(is_fraud ORDER BY event_time, is_fraud) = 1 AS fraud, min(event_time) AS known_since
    FROM features
    WHERE event_time NOTNULL AND is_fraud IN (0, 1)
    GROUP BY ALL
)
SELECT model_variant, {utc_date("event_time")} AS decision_date, count(*) AS decisions,
    count(*) FILTER (fraud ISNULL) AS awaiting_label, count(*) FILTER (known_since > event_time) AS labelled_later,
    count(*) FILTER (flag AND fraud) AS tp, count(*) FILTER (flag AND NOT fraud) AS fp,
    count(*) FILTER (NOT flag AND fraud) AS fn, count(*) FILTER (NOT flag AND NOT fraud) AS tn,
    if(tp = 0, 0, tp / (tp + fp)) AS precision_score, if(tp = 0, 0, tp / (tp + fn)) AS recall
FROM decided LEFT JOIN truths USING (transaction_id)
GROUP BY model_variant, decision_date"""
