"""Drift jobs: snapshot a baseline, check predictions against it, publish the scores and raise alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.statistics import PSI_THRESHOLDS, severity_band
from fraudlens.functions.times import shift_timestamp
from fraudlens.operators.baseline import (
    Baseline,
    approximate_baseline,
    bins_table,
    exact_baseline,
)
from fraudlens.operators.baseline_history import (
    baselines_as_of,
    summarize_drift_by_baseline,
)
from fraudlens.operators.drift import (
    DRIFT_THRESHOLD,
    DriftRule,
    drift_alerts,
    drift_reports,
    feature_psi,
    psi_from_counts,
    windowed_psi,
)
from fraudlens.operators.features import engineer_features
from fraudlens.operators.predictions import LOOKBACK
from fraudlens.operators.publishing import drift_points
from fraudlens.plans.publishing import publish_metrics
from fraudlens.session import checkpoint_dataframe, run_concurrently
from fraudlens.sources.artifacts import load_baseline, save_baseline
from fraudlens.sources.baselines import BaselineStore, BaselineRecord
from fraudlens.sources.exchange import read_features, read_transactions
from fraudlens.sources.prediction_logs import read_predictions, read_recent_predictions
from fraudlens.sources.registry import read_registry
from fraudlens.sources.snapshots import KeyedTable
from fraudlens.sources.tables import AppendTable

WINDOW_KEY = ["window_start", "window_end"]
_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"
REPORT_SCHEMA = f"""
    {_WINDOW_SCHEMA}, status string, skip_reason string, sample_size bigint, psi_scores map<string, double>,
    max_drift_feature string, max_psi double, threshold double"""
ALERT_SCHEMA = f"""
    {_WINDOW_SCHEMA}, sample_size bigint, max_drift_feature string, max_psi double, subject string, trigger_reason string"""
RETRAIN_REQUEST_SCHEMA = (
    f"{_WINDOW_SCHEMA}, trigger_reason string, raw_data_path string"
)


class DriftMonitor:
    """Drift report, alert and retrain request tables in one directory, each with at most one row per window.

    Reprocessing a window upserts its report and published metrics. An alert is raised only once per window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw_path: str,
        rule: DriftRule = DriftRule(),
    ):
        self.spark = spark
        self.folder = folder
        self.raw_path = raw_path
        self.rule = rule
        self.reports = KeyedTable(
            spark, f"{folder}/drift_reports", REPORT_SCHEMA, WINDOW_KEY
        )
        self.alerts = AppendTable(spark, f"{folder}/drift_alerts", ALERT_SCHEMA)
        self.retrain_requests = AppendTable(
            spark, f"{folder}/retrain_requests", RETRAIN_REQUEST_SCHEMA
        )

    def _record(self, reports: DataFrame) -> None:
        scores = reports.select(
            "window_end", F.explode("psi_scores").alias("feature", "psi")
        )
        alerts = drift_alerts(reports).withColumn("raw_data_path", F.lit(self.raw_path))
        run_concurrently(
            self.spark,
            lambda: publish_metrics(
                drift_points(scores, F.col("window_end")), self.folder
            ),
            lambda: self.reports.upsert(reports),
            lambda: self.alerts.add_new(alerts, WINDOW_KEY),
            lambda: self.retrain_requests.add_new(alerts, WINDOW_KEY),
        )

    def check(
        self, predictions: DataFrame, baseline: Baseline, check_time: datetime
    ) -> DataFrame:
        """Compute, save and return the drift report for typed predictions in the window ending at ``check_time``."""
        scores = feature_psi(predictions, baseline, rule=self.rule)
        window_bounds = {
            "window_start": F.lit(check_time - self.rule.lookback),
            "window_end": F.lit(check_time),
        }
        report = checkpoint_dataframe(
            drift_reports(scores, rule=self.rule).withColumns(window_bounds)
        )
        self._record(report)
        return report

    def check_windows(self, bin_counts: DataFrame, baseline: Baseline) -> DataFrame:
        """Compute, save and return drift reports from the output of ``count_bins_in_sliding_windows``."""
        scores = psi_from_counts(bin_counts, baseline, self.rule)
        window_start = shift_timestamp(F.col("window_end"), -self.rule.lookback)
        reports = checkpoint_dataframe(
            drift_reports(scores, ["window_end"], self.rule).withColumn(
                "window_start", window_start
            )
        )
        self._record(reports)
        return reports

    def backfill(self, predictions: DataFrame, baseline: Baseline) -> DataFrame:
        """Backfill reports for all windows of the typed predictions in one pass; return PSI by window and feature."""
        scores = checkpoint_dataframe(windowed_psi(predictions, baseline, self.rule))
        window_end = shift_timestamp(F.col("window_start"), self.rule.lookback)
        reports = drift_reports(scores, ["window_start"], self.rule).withColumn(
            "window_end", window_end
        )
        self._record(checkpoint_dataframe(reports))
        return scores


def snapshot_baseline(
    spark: SparkSession,
    features_path: str,
    baseline_path: str,
    approximate: bool = False,
) -> DataFrame:
    """Save the deciles of a feature table (Parquet or CSV) as JSON, then reload and return them."""
    compute_baseline = approximate_baseline if approximate else exact_baseline
    save_baseline(
        spark, compute_baseline(read_features(spark, features_path)), baseline_path
    )
    return bins_table(spark, load_baseline(spark, baseline_path))


def check_drift(
    spark: SparkSession,
    log_path: str,
    baseline_path: str,
    raw_path: str,
    folder: str,
    check_time: datetime,
    lookback: timedelta = LOOKBACK,
    threshold: float = DRIFT_THRESHOLD,
    empirical: bool = False,
) -> DataFrame:
    """Compare the predictions before ``check_time`` with the baseline, and return the one-row report.

    An active baseline from a training run in ``folder`` takes precedence over ``baseline_path``.
    Publishes the scores and, if drift is detected, writes an alert and a request to retrain on ``raw_path``.
    """
    monitor = DriftMonitor(
        spark, folder, raw_path, DriftRule(lookback, threshold, empirical=empirical)
    )
    predictions = read_recent_predictions(spark, log_path, check_time, lookback)
    active_baseline = BaselineStore(spark, folder).in_force(check_time)
    return monitor.check(
        predictions,
        (
            active_baseline.features
            if active_baseline
            else load_baseline(spark, baseline_path)
        ),
        check_time,
    )


def backfill_drift(
    spark: SparkSession,
    log_path: str,
    baseline_path: str,
    raw_path: str,
    folder: str,
    window: timedelta = LOOKBACK,
    threshold: float = DRIFT_THRESHOLD,
    empirical: bool = False,
) -> DataFrame:
    """Run the drift check for every tumbling window of the log, and return PSI and severity band per feature."""
    monitor = DriftMonitor(
        spark, folder, raw_path, DriftRule(window, threshold, empirical=empirical)
    )
    predictions = read_predictions(spark, log_path)
    scores = monitor.backfill(predictions, load_baseline(spark, baseline_path)).filter(
        F.col("psi").isNotNull()
    )
    band = severity_band(F.col("psi"), PSI_THRESHOLDS).alias("band")
    return scores.select("window_start", "feature", "value_count", "psi", band)


def renew_baselines(
    spark: SparkSession,
    raw_path: str,
    registry_path: str,
    log_path: str,
    folder: str,
    model_group: str,
) -> DataFrame:
    """Backfill missing baselines for a group's versions, and check the log against those active at the time.

    A version's baseline covers transactions up to its creation time. Returns, per version and feature,
    the bin edges, the number of windows checked, the number that drifted, and the maximum PSI.
    """
    store = BaselineStore(spark, folder)
    versions = read_registry(spark, registry_path).filter(
        F.col("model_group") == model_group
    )
    versions_without_baseline = versions.join(
        store.table.read(), "model_version", "left_anti"
    ).select("model_version", "created_at")
    creation_times = dict(
        zip(*versions_without_baseline.toArrow().to_pydict().values())
    )
    features = engineer_features(
        read_transactions(spark, raw_path), keep=["event_time"]
    )
    baselines = baselines_as_of(features, list(creation_times.values()))
    store.add(
        [
            BaselineRecord(
                f"version-{version}", created_at, version, baselines[created_at]
            )
            for version, created_at in creation_times.items()
        ]
    )
    return summarize_drift_by_baseline(
        read_predictions(spark, log_path), store.table.read()
    ).drop("name")
