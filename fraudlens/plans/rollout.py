"""Model rollout jobs: individual operations on a job directory's registry, and action log replay across sites."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.frames import create_small_df
from fraudlens.functions.numbers import parse_decimal
from fraudlens.operators import rollout
from fraudlens.operators.canary import (
    HOLD,
    PROMOTE,
    ROLL_BACK,
    CanaryRule,
    canary_verdict,
)
from fraudlens.operators.scoring import CANARY_PERCENT, VARIANTS
from fraudlens.plans.training import EXPERIMENT
from fraudlens.schemas import TABLES
from fraudlens.session import run_concurrently
from fraudlens.sources import files
from fraudlens.sources.registry import ModelRegistry, read_registry
from fraudlens.sources.tables import AppendTable, read_input, replace_table

_DISPLAY_COLUMNS = (
    "model_group",
    "model_version",
    "model_type",
    "roc_auc",
    "approval_status",
    "model_variant",
    "traffic_weight",
)


def _get_deployed_versions(registry: ModelRegistry) -> DataFrame:
    return (
        registry.versions()
        .filter(F.col("model_variant").isin(*VARIANTS))
        .select(*_DISPLAY_COLUMNS)
    )


def review_version(
    spark: SparkSession,
    folder: str,
    model_version: int,
    model_group: str = EXPERIMENT,
    reject: bool = False,
) -> DataFrame:
    """Approve or reject a version, and return the group's versions, newest first."""
    registry = ModelRegistry(spark, folder)
    registry.review(model_group, model_version, approve=not reject)
    group_versions = registry.versions().filter(F.col("model_group") == model_group)
    return group_versions.select(*_DISPLAY_COLUMNS).orderBy(F.desc("model_version"))


def deploy_canary(
    spark: SparkSession,
    folder: str,
    model_version: int,
    model_group: str = EXPERIMENT,
    percent: int = CANARY_PERCENT,
) -> DataFrame:
    """Route a percentage of traffic to an approved version, and return the deployed versions."""
    registry = ModelRegistry(spark, folder)
    registry.deploy_canary(model_group, model_version, percent)
    return _get_deployed_versions(registry)


def promote_canary(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the canary to stable, and return the deployed versions."""
    registry = ModelRegistry(spark, folder)
    registry.promote_canary()
    return _get_deployed_versions(registry)


def roll_back_canary(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the canary, and return the deployed versions."""
    registry = ModelRegistry(spark, folder)
    registry.roll_back_canary()
    return _get_deployed_versions(registry)


def judge_canary(
    spark: SparkSession,
    folder: str,
    traffic_path: str,
    since: datetime,
    rule: CanaryRule = CanaryRule(),
) -> DataFrame:
    """Promote, hold or roll back the canary, and return the verdict with its supporting metrics.

    The analysis uses request events from ``since`` onwards and the ROC-AUC recorded in the registry.
    """
    registry = ModelRegistry(spark, folder)
    auc_by_variant = _get_deployed_versions(registry).select(
        "model_variant", parse_decimal(F.col("roc_auc")).alias("roc_auc")
    )
    analysis_df = canary_verdict(
        read_input(spark, traffic_path, "http_requests"), auc_by_variant, since, rule
    )
    result = analysis_df.first()
    if result.verdict == PROMOTE:
        registry.promote_canary()
    elif result.verdict == ROLL_BACK:
        registry.roll_back_canary()
    return create_small_df(spark, analysis_df.schema, [result])


def _action_log_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/actions", TABLES["registry_actions"])


def audit_path(folder: str) -> str:
    """Return the path of the audit trail written by ``apply_registry_actions``."""
    return f"{folder}/audit_trail"


def history_path(folder: str) -> str:
    """Return the path of the serving history written by ``apply_registry_actions``."""
    return f"{folder}/serving_history"


def read_history(
    spark: SparkSession, path: str, site_id: int, model_group: str
) -> DataFrame:
    """Read the serving periods for one site and model group."""
    files.complete_pending_replace(spark, path)
    return spark.read.parquet(path).filter(
        (F.col("site_id") == site_id) & (F.col("model_group") == model_group)
    )


def apply_registry_actions(
    spark: SparkSession, actions_path: str, registry_path: str, folder: str
) -> DataFrame:
    """Append new actions to the log in ``folder``, replay the full log per site, and return the serving history.

    Writes an ``audit_trail`` with rejection reasons, the resulting ``approvals`` and ``deployments``,
    and the ``serving_history``. Late or duplicate actions give the same result as a single run over all actions.
    """
    action_log = _action_log_table(spark, folder)
    registry = read_registry(spark, registry_path)
    action_log.add_new(
        read_input(spark, actions_path, "registry_actions").distinct(), ["action_id"]
    )
    audit_trail = replace_table(
        rollout.audit_actions(action_log.read(), registry), audit_path(folder)
    )

    def write_history() -> DataFrame:
        periods = replace_table(
            rollout.serving_periods(audit_trail), history_path(folder)
        )
        replace_table(
            rollout.deployed_versions(periods, registry), f"{folder}/deployments"
        )
        return periods

    def write_approvals() -> None:
        replace_table(rollout.approval_statuses(audit_trail), f"{folder}/approvals")

    return run_concurrently(spark, write_history, write_approvals)[0]


def record_verdict(
    spark: SparkSession,
    folder: str,
    verdict: str,
    site_id: int,
    model_version: int,
    acted_at: datetime,
    model_group: str = EXPERIMENT,
) -> DataFrame:
    """Idempotently append a canary verdict to the action log, and return the action. A hold appends nothing.

    The action ID is negative to avoid collisions with manual actions. The action takes effect on the next run.
    """
    if verdict not in (PROMOTE, HOLD, ROLL_BACK):
        raise ValueError(
            f"A verdict is {PROMOTE}, {HOLD} or {ROLL_BACK}, not {verdict}"
        )
    rows = (
        []
        if verdict == HOLD
        else [(0, acted_at, site_id, model_group, model_version, verdict)]
    )
    action_id = F.xxhash64("*").bitwiseOR(-(2**63))
    action = create_small_df(spark, TABLES["registry_actions"], rows).withColumn(
        "action_id", action_id
    )
    _action_log_table(spark, folder).add_new(action, ["action_id"])
    return action
