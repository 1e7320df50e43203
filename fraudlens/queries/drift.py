"""Queries on the prediction log: model score monitoring and feature drift detection."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import drift, predictions
from fraudlens.operators.baseline import (
    approximate_baseline,
    edges_table,
    exact_baseline,
)
from fraudlens.operators.features import engineer_features
from fraudlens.operators.scoring import CANARY, STABLE, Model, score_features
from fraudlens.plans.features import build_feature_table
from fraudlens.plans.monitoring import (
    DriftMonitor,
    backfill_drift,
    check_drift,
    renew_baselines,
    snapshot_baseline,
)
from fraudlens.plans.training import EXPERIMENT
from fraudlens.schemas import NUMERIC_FEATURES
from fraudlens.session import clone_session, new_temp_path
from fraudlens.sources.artifacts import save_baseline
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.registry import Deployment
from fraudlens.sources.tables import read_table, table_path
from fraudlens.streaming.drift import (
    STATE_PARTITION_CONF,
    open_report_table,
    start_drift_reports,
)

LOG = "prediction_log"
TRANSACTIONS = "card_transactions"
CHECK_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineer_features(read_table(spark, data_dir, TRANSACTIONS))


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.parse_predictions(read_table(spark, data_dir, LOG))


def _load_model(spark: SparkSession, data_dir: str, variant: str) -> Model:
    return Deployment.of(read_table(spark, data_dir, "model_registry")).model(variant)


def store_baseline(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Save the exact baseline of all transactions in ``folder``, and return its path."""
    path = f"{folder}/baseline.json"
    save_baseline(spark, exact_baseline(_load_features(spark, data_dir)), path)
    return path


def _run_backfill(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    baseline_path = store_baseline(spark, data_dir, folder)
    return backfill_drift(
        spark,
        table_path(data_dir, LOG),
        baseline_path,
        table_path(data_dir, TRANSACTIONS),
        folder,
    )


def recent_predictions(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Return the last six hours of the prediction log, parsed from strings into typed columns."""
    return predictions.recent_predictions(read_table(spark, data_dir, LOG), as_of)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily cumulative histogram of the logged scores."""
    return predictions.score_histogram(_load_predictions(spark, data_dir))


def flagged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts and a running total of predictions at or above the fraud threshold."""
    return predictions.hourly_flags(_load_predictions(spark, data_dir))


def canary_shadow_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the logged decisions that the canary model would have changed."""
    return predictions.run_shadow_test(
        read_table(spark, data_dir, LOG), _load_model(spark, data_dir, CANARY)
    )


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact decile bins of the six monitored features, reloaded from the baseline JSON file."""
    folder = new_temp_path(spark, "baseline")
    build_feature_table(spark, table_path(data_dir, TRANSACTIONS), f"{folder}/features")
    return snapshot_baseline(spark, f"{folder}/features", f"{folder}/baseline.json")


def drift_baseline_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decile edges from a quantile sketch, each with the exact fraction of values below it."""
    return edges_table(spark, approximate_baseline(_load_features(spark, data_dir)))


def drift_check(
    spark: SparkSession, data_dir: str, check_time: datetime = CHECK_TIME
) -> DataFrame:
    """Run the scheduled check on the last six hours, and return a one-row report with a PSI column per feature."""
    folder = new_temp_path(spark, "drift")
    log_path = table_path(data_dir, LOG)
    raw_path = table_path(data_dir, TRANSACTIONS)
    report = check_drift(
        spark,
        log_path,
        store_baseline(spark, data_dir, folder),
        raw_path,
        folder,
        check_time,
    )
    psi_cols = [
        report["psi_scores"][feature].alias(f"psi_{feature}")
        for feature in NUMERIC_FEATURES
    ]
    return report.select(
        "status",
        "skip_reason",
        "sample_size",
        *psi_cols,
        "max_drift_feature",
        "max_psi",
    )


def drift_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily distribution of live traffic across each feature's baseline bins."""
    return drift.daily_bin_shares(
        _load_predictions(spark, data_dir),
        exact_baseline(_load_features(spark, data_dir)),
    )


def psi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, publish and return each feature's PSI and severity band for every six-hour window of the log."""
    return _run_backfill(spark, data_dir, new_temp_path(spark, "drift"))


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alert for each six-hour window in which a feature drifted."""
    folder = new_temp_path(spark, "drift")
    _run_backfill(spark, data_dir, folder)
    return (
        DriftMonitor(spark, folder, table_path(data_dir, TRANSACTIONS))
        .alerts.read()
        .drop("window_end")
    )


def baseline_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fraud model version's baseline, with drift results for the windows in which it was active."""
    paths = [
        table_path(data_dir, name) for name in (TRANSACTIONS, "model_registry", LOG)
    ]
    return renew_baselines(spark, *paths, new_temp_path(spark, "baselines"), EXPERIMENT)


def daily_drift_empirical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily drift against empirical baseline shares, avoiding false alarms for features with many ties."""
    return drift.daily_drift(
        _load_predictions(spark, data_dir),
        exact_baseline(_load_features(spark, data_dir)),
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily score drift relative to the stable model's scores on its training data."""
    training_scores = score_features(
        _load_features(spark, data_dir), _load_model(spark, data_dir, STABLE)
    )
    return drift.score_drift(_load_predictions(spark, data_dir), training_scores)


def drift_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drift alert with a verdict on whether its flagged share suggests bad input data instead of drift."""
    predictions_df = _load_predictions(spark, data_dir)
    psi_df = drift.windowed_psi(
        predictions_df, exact_baseline(_load_features(spark, data_dir))
    )
    return drift.sanity_check_alerts(
        drift.drift_alerts(drift.drift_reports(psi_df, ["window_start"])),
        predictions_df,
    )


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full prediction log, and return the drift report for every six-hour window."""
    folder = new_temp_path(spark, "drift")
    baseline = exact_baseline(_load_features(spark, data_dir))
    stream = predictions.parse_predictions(
        read_as_stream(clone_session(spark, STATE_PARTITION_CONF), data_dir, LOG)
    )
    start_drift_reports(stream, baseline, folder).awaitTermination()
    return (
        open_report_table(spark, folder)
        .read()
        .drop("window_end", "psi_scores", "threshold")
    )
