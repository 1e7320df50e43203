"""Test reports on small inputs with hand-calculated expected results."""

import math

from fraudlens.operators import alarms, dashboards, drift, selection
from fraudlens.schemas import TABLES
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.odd_tables import timestamp_at

SCORE_SCHEMA = "logged_time timestamp, fraud_probability double"


def make_counter_samples(
    metric, rate_per_second, job="model-stable", route="/predict", le=None
):
    """Generate 15 minutes of samples for a counter increasing at a constant rate from a large initial value."""
    labels = metric, job, "production", "pod", route, None, None, le, None
    return [
        (*labels, timestamp_at(second), 1e6 + rate_per_second * second)
        for second in range(0, 901, 30)
    ]


def rows_at_minute_15(df):
    return [row for row in to_sorted_rows(df) if timestamp_at(900) in row]


def test_flagged_rate_counts_only_prediction_requests(table):
    samples = make_counter_samples(
        dashboards.FLAGGED_METRIC, 0.5, route=None
    ) + make_counter_samples(dashboards.REQUESTS_METRIC, 8)
    samples += make_counter_samples(
        dashboards.REQUESTS_METRIC, 2, job="model-canary"
    ) + make_counter_samples(dashboards.REQUESTS_METRIC, 99, route="/health")
    result = dashboards.flagged_rate(table(TABLES["metric_samples"], samples))
    assert_same_rows(rows_at_minute_15(result), [(timestamp_at(900), 10, 0.5, 0.05)])


def test_variant_dashboard_reports_traffic_share_and_latency(table):
    samples = make_counter_samples(
        dashboards.REQUESTS_METRIC, 6
    ) + make_counter_samples(dashboards.REQUESTS_METRIC, 2, job="model-canary")
    for upper_bound, rate in {"0.1": 4, "0.5": 5.9, "+Inf": 6}.items():
        samples += make_counter_samples(
            dashboards.LATENCY_BUCKETS_METRIC, rate, le=upper_bound
        )
    result = dashboards.variant_dashboard(
        table(TABLES["metric_samples"], samples), {"stable": 80, "canary": 20}
    )
    expected_stable = (
        "stable",
        timestamp_at(900),
        6,
        0.75,
        0.8,
        0.1 * 3 / 4,
        0.1 + 0.4 * 1.7 / 1.9,
        0.5,
    )
    assert_same_rows(
        rows_at_minute_15(result),
        [
            expected_stable,
            ("canary", timestamp_at(900), 2, 0.25, 0.2, None, None, None),
        ],
    )


def test_incident_merges_consecutive_breaches_and_counts_only_logs_in_window(table):
    error_counts = [5, 0, 2, 10, 4, 1]
    period_counts = [
        ("shop", timestamp_at(300 * period), 100, count)
        for period, count in enumerate(error_counts)
    ]
    error_logs = [
        ("shop", "a", 599),
        ("shop", "a", 600),
        ("shop", "b", 1499),
        ("shop", "c", 1500),
        ("other", "d", 700),
    ]
    incidents = alarms.error_incidents(
        table(
            "job string, period_start timestamp, requests bigint, errors bigint",
            period_counts,
        ),
        table(
            "job string, pod string, ts timestamp",
            [(job, pod, timestamp_at(second)) for job, pod, second in error_logs],
        ),
    )
    assert_same_rows(
        incidents,
        [("shop", timestamp_at(600), timestamp_at(1500), 300, 16, 10.0, 2, 2)],
    )


def test_score_drift_computes_binned_psi_against_training_scores(table):
    training_scores = table("fraud_probability double", [(0.1,), (0.95,)])
    live_scores = table(
        SCORE_SCHEMA,
        [(timestamp_at(0), 0.05)] * 30
        + [(timestamp_at(0), 1.0)] * 10
        + [(timestamp_at(-1), 0.5)] * 29,
    )
    psi = 0.25 * math.log(0.75 / 0.5) - 0.25 * math.log(0.25 / 0.5)
    assert_same_rows(
        drift.score_drift(live_scores, training_scores),
        [(timestamp_at(0).date(), 40, 0.2875, psi, "red")],
    )


def test_alert_is_suspect_when_all_predictions_are_flagged(table):
    alert_rows = [(timestamp_at(0), "a", 1.0), (timestamp_at(21600), "b", 2.0)]
    alerts = table(
        "window_start timestamp, max_drift_feature string, max_psi double", alert_rows
    )
    live_scores = table(
        SCORE_SCHEMA,
        [
            (timestamp_at(5), 0.5),
            *[(timestamp_at(5), 0.49)] * 3,
            *[(timestamp_at(21600), 0.9)] * 2,
        ],
    )
    assert_same_rows(
        drift.sanity_check_alerts(alerts, live_scores),
        [
            (timestamp_at(0), "a", 1.0, 4, 1, 0.25, None, "plausible"),
            (timestamp_at(21600), "b", 2.0, 2, 2, 1.0, 0.25, "suspect_input"),
        ],
    )


def test_decline_streak_resets_when_auc_does_not_decrease(table):
    auc_scores = [0.9, 0.8, 0.7, 0.7, 0.95, 0.6]
    runs = [
        (
            f"run{n}",
            "fraud",
            timestamp_at(n),
            None,
            {"model_type": "net"},
            {"roc_auc": auc},
        )
        for n, auc in enumerate(auc_scores)
    ]
    trend = selection.quality_trend(table(TABLES["training_runs"], runs))
    assert [row[-3:] for row in to_sorted_rows(trend)] == [
        (None, 0.9, 0),
        (0.9, 0.9, 1),
        (0.8, 0.9, 2),
        (0.7, 0.9, 0),
        (0.7, 0.95, 0),
        (0.95, 0.95, 1),
    ]
