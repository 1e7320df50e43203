"""Continuous retraining: score, log, detect drift, retrain, refresh the baseline, and deploy approved models as canaries."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.frames import create_empty_df
from fraudlens.functions.json_values import ALLOW_DUPLICATE_KEYS
from fraudlens.functions.times import DAY, EPOCH, period_index
from fraudlens.operators.baseline import approximate_baseline
from fraudlens.operators.canary import CanaryRule
from fraudlens.operators.drift import (
    DriftRule,
    drift_alerts,
    count_bins_in_sliding_windows,
)
from fraudlens.operators.features import engineer_features
from fraudlens.operators.sampling import variant_by_weight
from fraudlens.operators.scoring import CANARY, STABLE
from fraudlens.operators.selection import get_champions
from fraudlens.operators.training import TRAINERS, Trainer
from fraudlens.plans.monitoring import DriftMonitor
from fraudlens.plans.retraining import NOT_TRIGGERED, SUCCEEDED, RetrainResult, retrain
from fraudlens.plans.rollout import judge_canary
from fraudlens.plans.serving import ScoringService
from fraudlens.plans.training import EXPERIMENT
from fraudlens.session import with_isolated_session
from fraudlens.sources.baselines import BaselineStore, BaselineRecord
from fraudlens.sources.commits import CommitLog, WriterBatch
from fraudlens.sources.exchange import read_transactions
from fraudlens.sources.prediction_logs import read_predictions_before
from fraudlens.sources.registry import Deployment, ModelRegistry
from fraudlens.streaming.runner import start_foreach_batch

logger = logging.getLogger(__name__)

COOLING_DOWN = "cooling_down"
JOURNAL_SCHEMA = """
    cycle bigint, requests bigint, stable_version bigint, canary_version bigint, canary_verdict string,
    checks bigint, drifted_checks bigint, max_drift_feature string, max_psi double, retrain_outcome string,
    model_type string, roc_auc double, registered_version bigint, baseline string"""

# Journal fields carried over from one cycle to the next. Timestamps are in epoch seconds.
_STATE_FIELDS = (
    "baseline",
    "retrained_at",
    "newest_tried",
    "on_trial",
    "on_trial_since",
)
JournalEntry = dict[str, Any]


@dataclass(frozen=True)
class RetrainingLoop:
    """A streaming retraining loop, configured with its input paths, output directory and rules.

    Requests are routed to the stable and canary models by weight. Drift is checked at the end of every
    ``check_every`` interval that has requests, and rechecked when late requests arrive. Checks also include
    other servers' predictions at ``shared_log_path``. The default rule compares a full day with the baseline's
    empirical distribution, because a shorter window or a uniform reference reports drift on unchanged data.
    Within ``cooldown`` of a successful retraining, drift only raises alerts, giving new labels time to arrive.

    New versions need approval through ``ModelRegistry.review`` or the ``approve`` callback before they become
    the canary. If ``traffic_path`` points to the servers' request events, the loop promotes or rolls back the canary.
    """

    folder: str
    raw_path: str
    registry_path: str
    shared_log_path: str | None = None
    traffic_path: str | None = None
    model_group: str = EXPERIMENT
    rule: DriftRule = DriftRule(lookback=DAY, empirical=True)
    canary_rule: CanaryRule = CanaryRule()
    check_every: timedelta = timedelta(hours=6)
    cooldown: timedelta = timedelta(days=7)
    approve: Callable[[RetrainResult], bool] | None = None
    trainers: Mapping[str, Trainer] = field(default_factory=lambda: TRAINERS)

    def start(
        self, requests_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Run one cycle per micro-batch of scoring requests."""
        return start_foreach_batch(
            requests_df, self._run_cycle, self.folder, trigger_interval
        )

    def registry(self, spark: SparkSession) -> ModelRegistry:
        """Return the loop's copy of the model registry, where versions are approved, promoted and rolled back."""
        return ModelRegistry.copy_of(spark, self.registry_path, self.folder)

    def monitor(self, spark: SparkSession) -> DriftMonitor:
        """Return the monitor that holds the loop's drift reports and alerts."""
        return DriftMonitor(spark, self.folder, self.raw_path, self.rule)

    def journal(self, spark: SparkSession) -> DataFrame:
        """Return one row per cycle with the deployed versions, canary verdict, drift checks and retraining outcome."""
        cycle_log = self._cycles(spark)
        if not cycle_log.versions():
            return create_empty_df(spark, JOURNAL_SCHEMA)
        return spark.read.json(cycle_log.folder, JOURNAL_SCHEMA, multiLine=True)

    def _cycles(self, spark: SparkSession) -> CommitLog:
        return CommitLog(spark, f"{self.folder}/journal")

    def _first_baseline(self, spark: SparkSession) -> JournalEntry:
        features = approximate_baseline(
            engineer_features(read_transactions(spark, self.raw_path))
        )
        BaselineStore(spark, self.folder).add(
            [BaselineRecord("initial", EPOCH, None, features)]
        )
        return {"baseline": "initial"}

    def _roll_out(
        self, spark: SparkSession, last_deployed_version: int
    ) -> JournalEntry:
        """Deploy the latest approved version as the canary, unless it or a newer version was already deployed."""
        registry = self.registry(spark)
        deployed_rows = Deployment.of(registry.versions()).rows.values()
        max_deployed_version = max(
            [
                last_deployed_version,
                *(
                    row.model_version
                    for row in deployed_rows
                    if row.model_group == self.model_group
                ),
            ]
        )
        champion_row = get_champions(
            registry.versions().filter(F.col("model_group") == self.model_group)
        ).first()
        if champion_row and (champion_row.champion_version or 0) > max_deployed_version:
            try:
                registry.deploy_canary(self.model_group, champion_row.champion_version)
                max_deployed_version = champion_row.champion_version
            except FileNotFoundError as error:
                logger.warning("The canary stays as it is: %s", error)
        return {"newest_tried": max_deployed_version}

    def _serve(self, batch_df: DataFrame) -> JournalEntry:
        deployment = Deployment.of(self.registry(batch_df.sparkSession).versions())
        # Without this setting, every request body would be scanned for duplicate keys before parsing.
        requests_df = with_isolated_session(batch_df, {ALLOW_DUPLICATE_KEYS: "true"})
        routed_df = requests_df.withColumn(
            "model_variant", variant_by_weight(deployment.weights)
        )
        ScoringService(routed_df.sparkSession, self.folder).serve(
            routed_df, deployment.models()
        )
        canary_version = (
            deployment.row(CANARY).model_version if deployment.weights[CANARY] else None
        )
        return {
            "stable_version": deployment.row(STABLE).model_version,
            "canary_version": canary_version,
        }

    def _judge_canary(self, batch_df: DataFrame, entry: JournalEntry) -> JournalEntry:
        """Evaluate the canary starting from the median timestamp of its first batch, which is robust to outliers."""
        canary_state = {
            "on_trial": entry["canary_version"],
            "on_trial_since": entry.get("on_trial_since"),
        }
        if entry.get("on_trial") != entry["canary_version"]:
            canary_state["on_trial_since"] = batch_df.agg(
                F.percentile_approx(F.unix_seconds("received_at"), 0.5)
            ).first()[0]
        start_time = datetime.fromtimestamp(
            canary_state["on_trial_since"], timezone.utc
        )
        verdict_df = judge_canary(
            batch_df.sparkSession,
            self.folder,
            self.traffic_path,
            start_time,
            self.canary_rule,
        )
        return canary_state | {"canary_verdict": verdict_df.first().verdict}

    def _check_times(
        self, batch_df: DataFrame, monitor: DriftMonitor
    ) -> list[datetime]:
        """Return the end times of the batch's periods and of previous checks whose windows overlap those periods."""
        batch_periods_df = batch_df.select(
            period_index(F.col("received_at"), self.check_every) + 1
        ).distinct()
        checked_periods_df = monitor.reports.read().select(
            period_index(F.col("window_end"), self.check_every)
        )
        due_periods, lookback_periods = {
            row[0] for row in batch_periods_df.collect()
        }, -(-self.rule.lookback // self.check_every)
        due_periods |= {row[0] for row in checked_periods_df.collect()} & {
            period + offset
            for period in due_periods
            for offset in range(lookback_periods)
        }
        return [EPOCH + period * self.check_every for period in sorted(due_periods)]

    def _check_drift(self, batch_df: DataFrame, entry: JournalEntry) -> JournalEntry:
        spark = batch_df.sparkSession
        monitor = self.monitor(batch_df.sparkSession)
        check_times = self._check_times(batch_df, monitor)
        log_paths = [
            ScoringService(spark, self.folder).log.path,
            *filter(None, [self.shared_log_path]),
        ]
        sources = [
            read_predictions_before(spark, path, check_times, self.rule.lookback)
            for path in log_paths
        ]
        baseline = BaselineStore(spark, self.folder).named(entry["baseline"]).features
        bin_counts = count_bins_in_sliding_windows(
            sources, baseline, check_times, self.check_every, self.rule.lookback
        )
        reports_df = monitor.check_windows(bin_counts, baseline)

        alerts = (
            drift_alerts(reports_df)
            .withColumn("second", F.unix_seconds("window_end"))
            .orderBy("second")
            .collect()
        )
        summary = {
            "checks": reports_df.count(),
            "drifted_checks": len(alerts),
            "retrain_outcome": NOT_TRIGGERED,
        }
        if not alerts:
            return summary
        max_psi_alert = max(alerts, key=lambda alert: alert.max_psi)
        summary |= {
            "max_drift_feature": max_psi_alert.max_drift_feature,
            "max_psi": max_psi_alert.max_psi,
        }
        retrained_at = entry.get("retrained_at")
        cooldown_seconds = self.cooldown.total_seconds()
        if actionable_alerts := [
            alert
            for alert in alerts
            if retrained_at is None
            or abs(alert.second - retrained_at) >= cooldown_seconds
        ]:
            return summary | self._retrain(
                spark, actionable_alerts[-1], f"cycle-{entry['cycle']}"
            )
        return summary | {"retrain_outcome": COOLING_DOWN}

    def _retrain(self, spark: SparkSession, alert: Row, run_name: str) -> JournalEntry:
        result = retrain(
            spark,
            alert.trigger_reason,
            self.raw_path,
            self.folder,
            run_name,
            self.model_group,
            self.trainers,
        )
        updates = {
            "retrain_outcome": result.outcome,
            "model_type": result.model_type,
            "roc_auc": result.roc_auc,
            "registered_version": result.registered_version,
        }
        if result.outcome == SUCCEEDED:
            updates |= {
                "retrained_at": alert.second,
                "baseline": BaselineStore(spark, self.folder).in_force().name,
            }
        if result.registered_version and self.approve and self.approve(result):
            self.registry(spark).review(
                self.model_group, result.registered_version, approve=True
            )
        return updates

    def _run_cycle(self, batch_df: DataFrame, writer_batch: WriterBatch) -> None:
        spark = batch_df.sparkSession
        cycle_log = self._cycles(batch_df.sparkSession)
        if cycle_log.latest().get("delivery") == list(writer_batch) or not (
            request_count := batch_df.count()
        ):
            return
        previous_entry = cycle_log.latest() or self._first_baseline(spark)
        entry = {
            name: previous_entry[name]
            for name in _STATE_FIELDS
            if name in previous_entry
        }
        entry |= {
            "cycle": cycle_log.next_version(),
            "delivery": writer_batch,
            "requests": request_count,
        }
        entry |= self._roll_out(spark, entry.get("newest_tried", 0))
        entry |= self._serve(batch_df)
        if self.traffic_path and entry["canary_version"]:
            entry |= self._judge_canary(batch_df, entry)
        cycle_log.add(entry | self._check_drift(batch_df, entry))
