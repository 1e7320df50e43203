"""Automatic retraining: check for drift, retrain if it is detected, and write a notification of the result."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.frames import create_small_df
from fraudlens.functions.times import SECOND
from fraudlens.operators.drift import DRIFT_THRESHOLD, drift_alerts
from fraudlens.operators.predictions import LOOKBACK
from fraudlens.operators.selection import get_champions
from fraudlens.operators.training import TRAINERS, Trainer
from fraudlens.plans.monitoring import check_drift
from fraudlens.plans.training import EXPERIMENT, train_and_select
from fraudlens.sources import files
from fraudlens.sources.registry import ModelRegistry

logger = logging.getLogger(__name__)

NOT_TRIGGERED = "not_triggered"
SUCCEEDED = "succeeded"
FAILED = "failed"
OUTCOME_SCHEMA = """
    drift_status string, trigger_reason string, outcome string, champion_roc_auc double, model_type string,
    roc_auc double, registered boolean"""


@dataclass(frozen=True)
class RetrainResult:
    """Outcome of a retraining run."""

    trigger_reason: str
    outcome: str
    cause: str | None = None
    model_type: str | None = None
    roc_auc: float | None = None
    registered_version: int | None = None


def retrain(
    spark: SparkSession,
    trigger_reason: str,
    raw_path: str,
    folder: str,
    training_name: str,
    experiment: str = EXPERIMENT,
    trainers: Mapping[str, Trainer] = TRAINERS,
    baseline_from: datetime | None = None,
) -> RetrainResult:
    """Run the training workflow and write a success or failure notification. Training errors are not re-raised.

    An improved model is registered as pending and requires manual approval.
    """
    try:
        options = {
            "experiment": experiment,
            "trainers": trainers,
            "baseline_from": baseline_from,
        }
        models = train_and_select(
            spark, raw_path, folder, training_name=training_name, **options
        )
        if best := models.filter("selected").first():
            result = RetrainResult(
                trigger_reason,
                SUCCEEDED,
                None,
                best.model_type,
                best.roc_auc,
                best.registered_version,
            )
        else:
            result = RetrainResult(
                trigger_reason,
                FAILED,
                "The training rows lack frauds or legitimate transactions",
            )
    except Exception as error:
        logger.exception("Retraining for %s failed", trigger_reason)
        result = RetrainResult(
            trigger_reason, FAILED, f"{type(error).__name__}: {error}"
        )
    files.write_json(spark, f"{folder}/notices/{training_name}.json", asdict(result))
    return result


def retrain_on_drift(
    spark: SparkSession,
    log_path: str,
    baseline_path: str,
    raw_path: str,
    folder: str,
    check_time: datetime,
    registry_path: str | None = None,
    lookback: timedelta = LOOKBACK,
    threshold: float = DRIFT_THRESHOLD,
    empirical: bool = False,
    experiment: str = EXPERIMENT,
    trainers: Mapping[str, Trainer] = TRAINERS,
) -> DataFrame:
    """Run the drift check, retrain on the raw transactions if it finds drift, and return the outcome as one row.

    After a successful run, all later checks in ``folder`` use that run's baseline.
    """
    report = check_drift(
        spark,
        log_path,
        baseline_path,
        raw_path,
        folder,
        check_time,
        lookback,
        threshold,
        empirical,
    )
    outcome = {"drift_status": report.first().status, "outcome": NOT_TRIGGERED}
    if alert := drift_alerts(report).first():
        versions = ModelRegistry.copy_of(spark, registry_path, folder).versions()
        champion = get_champions(
            versions.filter(F.col("model_group") == experiment)
        ).first()
        training_name = f"drift-{check_time.astimezone(timezone.utc):%Y%m%dT%H%M%SZ}"
        result = retrain(
            spark,
            alert.trigger_reason,
            raw_path,
            folder,
            training_name,
            experiment,
            trainers,
            check_time + SECOND,
        )
        outcome |= asdict(result)
        outcome["champion_roc_auc"] = champion.champion_roc_auc if champion else 0.0
        outcome["registered"] = result.registered_version is not None
    return create_small_df(spark, OUTCOME_SCHEMA, [outcome])
