"""Every query expressible in SQL matches its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fraudlens.queries import (
    drift,
    drift_sql,
    feature_store,
    feature_store_sql,
    health,
    health_sql,
    logs,
    logs_sql,
    metrics,
    metrics_sql,
    orders,
    orders_sql,
    quality,
    quality_sql,
    retention,
    retention_sql,
    scoring,
    scoring_sql,
    selection,
    selection_sql,
    tasks,
    tasks_sql,
    transactions,
    transactions_sql,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import odd_rows, write_table

FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

SQL_BY_QUERY = {
    transactions.transactions_csv_exchange: transactions_sql.TRANSACTIONS_CSV_EXCHANGE,
    transactions.build_features: transactions_sql.BUILD_FEATURES,
    transactions.fraud_rate_by_merchant: transactions_sql.FRAUD_RATE_BY_MERCHANT,
    transactions.weekly_risk_flags: transactions_sql.WEEKLY_RISK_FLAGS,
    transactions.label_summary: transactions_sql.LABEL_SUMMARY,
    transactions.merchant_one_hot: transactions_sql.MERCHANT_ONE_HOT,
    transactions.standard_scale: transactions_sql.STANDARD_SCALE,
    feature_store.feature_store_ingest: feature_store_sql.FEATURE_STORE_INGEST,
    feature_store.online_features_upsert: feature_store_sql.ONLINE_FEATURES_UPSERT,
    feature_store.features_as_of: feature_store_sql.FEATURES_AS_OF,
    feature_store.point_in_time_training_sets: feature_store_sql.POINT_IN_TIME_TRAINING_SETS,
    feature_store.stream_feature_store: feature_store_sql.STREAM_FEATURE_STORE,
    scoring.score_transactions: scoring_sql.SCORE_TRANSACTIONS,
    scoring.score_typed_requests: scoring_sql.SCORE_TYPED_REQUESTS,
    scoring.score_loose_requests: scoring_sql.SCORE_LOOSE_REQUESTS,
    scoring.log_predictions: scoring_sql.LOG_PREDICTIONS,
    scoring.request_field_errors: scoring_sql.REQUEST_FIELD_ERRORS,
    scoring.stream_score: scoring_sql.STREAM_SCORE,
    quality.classification_metrics: quality_sql.CLASSIFICATION_METRICS,
    quality.roc_auc: quality_sql.ROC_AUC,
    quality.threshold_tuning: quality_sql.THRESHOLD_TUNING,
    quality.model_quality_by_merchant: quality_sql.MODEL_QUALITY_BY_MERCHANT,
    quality.canary_verdict: quality_sql.CANARY_VERDICT,
    quality.stream_label_feedback: quality_sql.STREAM_LABEL_FEEDBACK,
    selection.candidate_runs: selection_sql.CANDIDATE_RUNS,
    selection.champion_models: selection_sql.CHAMPION_MODELS,
    selection.evaluate_runs: selection_sql.EVALUATE_RUNS,
    selection.register_winners: selection_sql.REGISTER_WINNERS,
    selection.publish_winner_metrics: selection_sql.PUBLISH_WINNER_METRICS,
    selection.retrain_quality_trend: selection_sql.RETRAIN_QUALITY_TREND,
    drift.recent_predictions: drift_sql.RECENT_PREDICTIONS,
    drift.score_histogram: drift_sql.SCORE_HISTOGRAM,
    drift.flagged_predictions: drift_sql.FLAGGED_PREDICTIONS,
    drift.canary_shadow_test: drift_sql.CANARY_SHADOW_TEST,
    drift.drift_baseline: drift_sql.DRIFT_BASELINE,
    drift.drift_check: drift_sql.DRIFT_CHECK,
    drift.drift_bin_shares: drift_sql.DRIFT_BIN_SHARES,
    drift.psi_history: drift_sql.PSI_HISTORY,
    drift.drift_alerts: drift_sql.DRIFT_ALERTS,
    drift.baseline_renewal: drift_sql.BASELINE_RENEWAL,
    drift.daily_drift_empirical: drift_sql.DAILY_DRIFT_EMPIRICAL,
    drift.score_drift: drift_sql.SCORE_DRIFT,
    drift.drift_sanity_check: drift_sql.DRIFT_SANITY_CHECK,
    drift.stream_drift: drift_sql.STREAM_DRIFT,
    metrics.select_series: metrics_sql.SELECT_SERIES,
    metrics.counter_rates: metrics_sql.COUNTER_RATES,
    metrics.service_dashboard: metrics_sql.SERVICE_DASHBOARD,
    metrics.latency_quantiles: metrics_sql.LATENCY_QUANTILES,
    metrics.variant_dashboard: metrics_sql.VARIANT_DASHBOARD,
    metrics.flagged_rate: metrics_sql.FLAGGED_RATE,
    metrics.pod_counts: metrics_sql.POD_COUNTS,
    metrics.published_metric_trend: metrics_sql.PUBLISHED_METRIC_TREND,
    health.request_counters: health_sql.REQUEST_COUNTERS,
    health.error_rate_alarm: health_sql.ERROR_RATE_ALARM,
    health.cpu_alarms: health_sql.CPU_ALARMS,
    health.alarm_incidents: health_sql.ALARM_INCIDENTS,
    health.stream_service_health: health_sql.STREAM_SERVICE_HEALTH,
    health.stream_error_alarm: health_sql.STREAM_ERROR_ALARM,
    health.stream_cpu_alarms: health_sql.STREAM_CPU_ALARMS,
    logs.container_log_ingest: logs_sql.CONTAINER_LOG_INGEST,
    logs.search_logs: logs_sql.SEARCH_LOGS,
    logs.stream_log_ingest: logs_sql.STREAM_LOG_INGEST,
    retention.expire_predictions: retention_sql.EXPIRE_PREDICTIONS,
    retention.expire_telemetry: retention_sql.EXPIRE_TELEMETRY,
    retention.live_retention: retention_sql.LIVE_RETENTION,
    orders.order_outcomes: orders_sql.ORDER_OUTCOMES,
    orders.order_intake: orders_sql.ORDER_INTAKE,
    orders.lookup_users_and_products: orders_sql.LOOKUP_USERS_AND_PRODUCTS,
    tasks.task_lists: tasks_sql.TASK_LISTS,
    tasks.task_request_outcomes: tasks_sql.TASK_REQUEST_OUTCOMES,
    tasks.task_daily_merge: tasks_sql.TASK_DAILY_MERGE,
    tasks.stream_task_lists: tasks_sql.STREAM_TASK_LISTS,
}


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory):
    """Write tables that are empty except for the two deployed models in the registry."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, rows in odd_rows().items():
        deployed_models = [
            row for row in rows if name == "model_registry" and row[1] == "card-fraud"
        ]
        write_table(data_dir / f"{name}.parquet", name, deployed_models, parts=1)
    return str(data_dir)


@pytest.fixture(scope="module", params=["small_data", "odd_data", "empty_data"])
def results(request, spark):
    """Run the selected queries concurrently, since on tables this small they spend most of their time waiting."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, request.param != "odd_data")

    def run_query(query):
        result_df = query(spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            query: pool.submit(run_query, query)
            for query in dict.fromkeys(selected_queries)
        }
        pool.shutdown(cancel_futures=True)
    spark.conf.unset(coalesce_conf_key)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, query):
    data_dir, futures = results
    rows, plan = futures[query].result()
    assert_same_rows(rows, run_sql(SQL_BY_QUERY[query], data_dir))
    assert not [node for node in FORBIDDEN_PLAN_OPERATORS if node in plan]
