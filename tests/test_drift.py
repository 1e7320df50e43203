import json
import math
import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from fraudlens.operators.baseline import (
    FeatureBins,
    approximate_baseline,
    count_bins,
    exact_baseline,
)
from fraudlens.operators.baseline_history import baselines_as_of
from fraudlens.operators.drift import (
    DriftRule,
    drift_reports,
    feature_psi,
    count_bins_in_sliding_windows,
)
from fraudlens.plans.monitoring import DriftMonitor, backfill_drift, check_drift
from fraudlens.plans.publishing import published_metrics_table
from fraudlens.queries.drift import CHECK_TIME, drift_baseline_approx, store_baseline
from fraudlens.queries.drift_sql import DRIFT_ALERTS, PSI_HISTORY
from fraudlens.queries.transactions_sql import BUILD_FEATURES
from fraudlens.session import stage_as_parquet
from fraudlens.sources.artifacts import load_baseline, save_baseline
from fraudlens.sources.tables import table_path
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.odd_tables import timestamp_at

DECILES = tuple(i / 10 for i in range(1, 10))


def test_exact_deciles_and_bin_counts_match_numpy(table, many_tasks):
    rng = random.Random(1)
    rows = [
        (rng.gauss(0, 1), rng.choice([0, 0, 0, 1, 5]), None) for _ in range(1237)
    ] + [(math.nan, None, None)]
    baseline = exact_baseline(
        table("amount_log double, txn_count_last_hour bigint, hour_sin double", rows)
    )
    assert [(bins.feature, bins.ordinal) for bins in baseline] == [
        ("amount_log", 0),
        ("txn_count_last_hour", 3),
    ]
    for bins, values in zip(baseline, zip(*rows[:-1])):
        np.testing.assert_allclose(
            bins.inner_edges, np.quantile(values, DECILES), atol=1e-9
        )
        assert (
            list(bins.counts)
            == np.histogram(np.round(values, 9), bins.edges)[0].tolist()
        )


@pytest.mark.parametrize(
    ("values", "edges"), [(range(11), range(1, 10)), ([4], [4] * 9), ([0, 1], DECILES)]
)
def test_deciles_of_small_samples(table, values, edges):
    (bins,) = exact_baseline(
        table("card_age_days bigint", [(value,) for value in values])
    )
    assert bins.edges == (-math.inf, *edges, math.inf)


def test_baseline_is_empty_without_monitored_values(table):
    for compute_baseline in (exact_baseline, approximate_baseline):
        assert compute_baseline(table("other int", [(1,)])) == []
        assert compute_baseline(table("hour_sin double", [(None,)])) == []


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approximate_deciles_are_within_tolerance_with_exact_proportions(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    features_pdf = run_sql(BUILD_FEATURES, data_dir).to_pandas()
    edges = drift_baseline_approx(spark, data_dir).collect()
    assert len(edges) == 54
    for feature, decile, count, edge, proportion_below in edges:
        values = features_pdf[feature].dropna().round(9)
        assert count == len(values)
        assert (values == edge).any()
        assert proportion_below == (values < edge).mean()
        assert (values < edge).sum() <= (decile / 10 + 0.001) * count + 1
        assert (values <= edge).sum() >= (decile / 10 - 0.001) * count - 1


def test_baseline_files_preserve_infinite_edges_and_allow_missing_counts(spark, folder):
    baseline = [FeatureBins("hour_cos", 2, DECILES, tuple(range(10)))]
    save_baseline(spark, baseline, f"{folder}/own.json")
    assert load_baseline(spark, f"{folder}/own.json") == baseline
    edges = json.loads(Path(folder, "own.json").read_text())["hour_cos"]["bin_edges"]
    assert (edges[0], edges[-1]) == (-math.inf, math.inf)

    Path(folder, "plain.json").write_text(
        json.dumps({"hour_cos": {"bin_edges": edges}})
    )
    (bins,) = load_baseline(spark, f"{folder}/plain.json")
    assert (bins.inner_edges, bins.shares) == (baseline[0].inner_edges, [0.1] * 10)


def test_unchanged_data_drifts_only_against_uniform_proportions(table):
    df = table("txn_count_last_hour double", [(0.0,)] * 75 + [(1.0,)] * 25)
    baseline = approximate_baseline(df)
    assert feature_psi(df, baseline).first().psi > 6
    assert feature_psi(df, baseline, rule=DriftRule(empirical=True)).first().psi == 0


def test_reports_require_thirty_rows_and_break_ties_by_feature_order(table):
    rows = (
        [("few", 0.0, 0.0)] * 29
        + [("enough", 1.0, 0.0)] * 30
        + [("blank", None, None)] * 30
    )
    baseline = [
        FeatureBins("hour_sin", 0, DECILES),
        FeatureBins("hour_cos", 1, DECILES),
    ]
    psi_df = feature_psi(
        table("window string, hour_sin double, hour_cos double", rows),
        baseline,
        ["window"],
    )
    reports_df = drift_reports(psi_df, ["window"])
    assert to_sorted_rows(
        reports_df.select("window", "status", "skip_reason", "max_drift_feature")
    ) == [
        ("blank", "skipped", "no_features", None),
        ("enough", "drift_detected", None, "hour_sin"),
        ("few", "skipped", "insufficient_data", None),
    ]


def test_historical_baselines_are_point_in_time_correct(table):
    rng = random.Random(2)
    rows = [
        (timestamp_at(rng.randrange(50)), rng.gauss(0, 1), rng.choice([0, 0, 0, 1, 5]))
        for _ in range(3000)
    ]
    df = table(
        "event_time timestamp, amount_log double, card_age_days bigint",
        [*rows, (None, 9.0, 9)],
    )
    baselines = baselines_as_of(
        df,
        [timestamp_at(second) for second in range(-7, 70, 7)],
        ["amount_log", "card_age_days"],
    )
    assert baselines.pop(timestamp_at(-7)) == []
    for as_of, baseline in baselines.items():
        for bins, values in zip(
            baseline, zip(*(row[1:] for row in rows if row[0] <= as_of)), strict=True
        ):
            np.testing.assert_allclose(
                bins.inner_edges, np.quantile(values, DECILES), atol=1e-9
            )
            assert (
                list(bins.counts)
                == np.histogram(np.round(values, 9), bins.edges)[0].tolist()
            )


def test_late_predictions_update_report_and_published_metrics(spark, odd_data, folder):
    log_path = table_path(odd_data, "prediction_log")
    common_args = (store_baseline(spark, odd_data, folder), "raw/path", folder)
    initial_report = check_drift(
        spark, f"{log_path}/part-0.parquet", *common_args, CHECK_TIME
    ).first()
    final_report = check_drift(spark, log_path, *common_args, CHECK_TIME).first()
    monitor = DriftMonitor(spark, folder, "raw/path")
    assert (
        [row.psi_scores for row in monitor.reports.read().collect()]
        == [final_report.psi_scores]
        != [initial_report.psi_scores]
    )
    metrics_df = (
        published_metrics_table(spark, folder)
        .read()
        .select("dimension_value", "metric_value")
    )
    assert_same_rows(metrics_df, list(final_report.psi_scores.items()))
    assert monitor.alerts.read().count() == 1


def test_backfill_after_check_does_not_duplicate_alerts_or_metrics(
    spark, odd_data, folder
):
    job_args = (
        table_path(odd_data, "prediction_log"),
        store_baseline(spark, odd_data, folder),
        "raw/path",
        folder,
    )
    check_drift(spark, *job_args, CHECK_TIME)
    monitor = DriftMonitor(spark, folder, "raw/path")
    assert monitor.alerts.read().count() == 1

    backfill_drift(spark, *job_args)
    expected_alerts = to_sorted_rows(run_sql(DRIFT_ALERTS, odd_data))
    assert_same_rows(monitor.alerts.read().drop("window_end"), expected_alerts)
    requests_df = monitor.retrain_requests.read().drop("window_end")
    assert_same_rows(
        requests_df, [(alert[0], alert[-1], "raw/path") for alert in expected_alerts]
    )
    metrics_df = (
        published_metrics_table(spark, folder)
        .read()
        .select("measured_at", "dimension_value", "metric_value")
    )
    psi_history = to_sorted_rows(run_sql(PSI_HISTORY, odd_data))
    assert_same_rows(
        metrics_df,
        [
            (start + timedelta(hours=6), feature, psi)
            for start, feature, _, psi, _ in psi_history
        ],
    )


@pytest.mark.parametrize("lookback_minutes", [60, 270, 360])
def test_counts_bins_per_sliding_window_with_one_scan_per_log(
    table, capsys, lookback_minutes
):
    schema = (
        "logged_time timestamp, amount_log double, hour_sin double, hour_cos double"
    )
    rng = random.Random(5)
    baseline = [
        FeatureBins(name, ordinal, DECILES)
        for ordinal, name in enumerate(["amount_log", "hour_sin"])
    ]
    step = timedelta(hours=2)
    lookback = timedelta(minutes=lookback_minutes)
    window_ends = [timestamp_at(hours * 3600) for hours in (2, 4, 8, 10, 12, 40)]
    dense_log = [
        (timestamp_at(n * 600), rng.choice([None, 0.15, 0.95]), rng.random(), 0.0)
        for n in range(-20, 80)
    ]
    sparse_log = [
        (
            timestamp_at(n * 1800),
            rng.random(),
            None if n % 12 < 2 else rng.random(),
            None,
        )
        for n in range(24)
    ] * 2

    windowed_rows = []
    for end in window_ends:
        for log in (dense_log, sparse_log):
            rows = [row for row in log if end - lookback <= row[0] < end]
            covers_all_hours = (
                len({ts.hour for ts, _, hour_sin, _ in rows if hour_sin is not None})
                >= lookback_minutes // 60
            )
            windowed_rows += [
                (end, amount, hour_sin if covers_all_hours else None)
                for _, amount, hour_sin, _ in rows
            ]
    windowed_df = table(
        "window_end timestamp, amount_log double, hour_sin double", windowed_rows
    )

    log_dfs = [
        stage_as_parquet(table(schema, log), "log") for log in (dense_log, sparse_log)
    ]
    actual_df = count_bins_in_sliding_windows(
        log_dfs, baseline, window_ends, step, lookback
    )
    actual_df.explain()
    assert capsys.readouterr().out.count("FileScan") == len(log_dfs)
    expected_df = count_bins(windowed_df, baseline, ["window_end"]).select(
        actual_df.columns
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
