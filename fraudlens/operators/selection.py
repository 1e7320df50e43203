"""Model selection: pick the best training run and compare it with the champion in the model registry."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numbers import is_finite, parse_decimal
from fraudlens.operators.ordered import (
    assign_slices,
    highest,
    latest,
    running_sum,
    with_running_aggregates,
)

APPROVED = "Approved"
PENDING = "PendingManualApproval"
REJECTED = "Rejected"
NOT_DEPLOYED = "none"
RECENT_RUNS = 20

_CANDIDATE_FIELDS = (
    "model_type",
    "run_id",
    "start_time",
    "artifact_path",
    "roc_auc",
    "f1",
    "metrics",
)


def _flatten_runs(runs: DataFrame) -> DataFrame:
    """Extract the model type and finite metrics from the map columns, and drop runs without a model type."""
    metrics = F.map_filter("run_metrics", lambda _, value: is_finite(value))
    return (
        runs.withColumns(
            {"model_type": F.col("run_params")["model_type"], "metrics": metrics}
        )
        .withColumns(
            {"roc_auc": F.col("metrics")["roc_auc"], "f1": F.col("metrics")["f1"]}
        )
        .filter(F.col("model_type") != "")
    )


def rank_candidate_runs(
    runs: DataFrame, max_runs: int = RECENT_RUNS, metric: str = "roc_auc"
) -> DataFrame:
    """Rank the latest run of each model type by ``metric``, among each experiment's last ``max_runs`` runs.

    Older runs are excluded, a missing metric counts as 0, and ties go to the newer run. Spark also applies
    the limit before the shuffle, so a large experiment shuffles only ``max_runs`` rows per task.
    """
    experiment_window = Window.partitionBy("experiment")
    recency = F.row_number().over(
        experiment_window.orderBy(F.desc("start_time"), "run_id")
    )
    score = F.zeroifnull(F.col("metrics")[metric])
    return (
        _flatten_runs(
            runs.withColumn("recency", recency).filter(F.col("recency") <= max_runs)
        )
        .withColumn(
            "newest_of_type",
            F.min("recency").over(Window.partitionBy("experiment", "model_type")),
        )
        .filter(F.col("recency") == F.col("newest_of_type"))
        .withColumn(
            "candidate_rank",
            F.row_number().over(experiment_window.orderBy(score.desc(), "recency")),
        )
        .select("experiment", *_CANDIDATE_FIELDS, "recency", "candidate_rank")
    )


def select_best_runs(runs: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """Return the top-ranked candidate run for each experiment."""
    return rank_candidate_runs(runs, metric=metric).filter(F.col("candidate_rank") == 1)


def _version_sort_key() -> Column:
    return F.struct("created_at", "model_version")


def get_champions(registry: DataFrame) -> DataFrame:
    """Return each group's latest approved version and its ROC-AUC, which defaults to 0 so any model beats it."""
    version = F.struct(_version_sort_key().alias("seniority"), "model_type", "roc_auc")
    return (
        registry.groupBy("model_group")
        .agg(
            F.max(F.when(F.col("approval_status") == APPROVED, version)).alias(
                "champion"
            )
        )
        .select(
            "model_group",
            F.col("champion.seniority.model_version").alias("champion_version"),
            "champion.model_type",
            F.zeroifnull(parse_decimal(F.col("champion.roc_auc"))).alias(
                "champion_roc_auc"
            ),
            "champion.seniority",
        )
    )


def get_champions_with_pending(registry: DataFrame) -> DataFrame:
    """Return each group's champion with the number of newer versions pending approval."""
    pending = registry.filter(F.col("approval_status") == PENDING).select(
        "model_group", _version_sort_key().alias("pending")
    )
    is_newer = F.coalesce(
        F.col("pending") > F.col("seniority"), F.col("pending").isNotNull()
    )
    return (
        get_champions(registry)
        .join(pending, "model_group", "left")
        .groupBy("model_group", "champion_version", "model_type", "champion_roc_auc")
        .agg(F.count_if(is_newer).alias("pending_versions"))
    )


def evaluation_report(
    runs: DataFrame, registry: DataFrame, min_gain: float = 0.0
) -> DataFrame:
    """Report each experiment's candidates (newest first), the selected run, and whether it beats the champion.

    ``improved`` requires a ROC-AUC strictly greater than the champion's plus ``min_gain``.
    """
    candidate = F.struct(*_CANDIDATE_FIELDS, "recency")
    newest_first = F.array_sort(
        F.collect_list(candidate),
        lambda left, right: left["recency"] - right["recency"],
    )
    baselines = get_champions(registry).select(
        F.col("model_group").alias("experiment"), "champion_roc_auc"
    )
    beats_champion = F.col("selected.roc_auc") > F.col("champion_roc_auc") + min_gain
    return (
        rank_candidate_runs(runs)
        .groupBy("experiment")
        .agg(
            newest_first.alias("candidates"),
            F.min_by(candidate, "candidate_rank").alias("selected"),
        )
        .join(baselines, "experiment", "left")
        .fillna({"champion_roc_auc": 0.0})
        .withColumn("improved", F.coalesce(beats_champion, F.lit(False)))
    )


def build_pending_versions(
    report: DataFrame, registry: DataFrame, created_at: datetime
) -> DataFrame:
    """Build pending registry rows for selected runs that improved, have an artifact and are not yet registered."""
    max_versions = registry.groupBy("model_group").agg(
        F.max("model_version").alias("highest_version")
    )
    return (
        report.filter(F.col("improved") & (F.col("selected.artifact_path") != ""))
        .select(F.col("experiment").alias("model_group"), "selected.*")
        .join(
            registry.select("model_group", "run_id").distinct(),
            ["model_group", "run_id"],
            "left_anti",
        )
        .join(max_versions, "model_group", "left")
        .withColumn("model_version", F.zeroifnull("highest_version") + 1)
        .select(
            F.shiftrightunsigned(F.xxhash64("model_group", "model_version"), 1).alias(
                "package_id"
            ),
            "model_group",
            "model_version",
            F.lit(created_at).alias("created_at"),
            F.lit(PENDING).alias("approval_status"),
            "artifact_path",
            "model_type",
            "run_id",
            F.col("roc_auc").cast("string"),
            F.col("f1").cast("string"),
            F.lit(NOT_DEPLOYED).alias("model_variant"),
            F.lit(0).cast("bigint").alias("traffic_weight"),
            F.array().cast("array<string>").alias("feature_columns"),
            *[
                F.array().cast("array<double>").alias(name)
                for name in ("means", "scales", "coefficients")
            ],
            F.lit(0.0).alias("intercept"),
        )
    )


def quality_trend(runs: DataFrame) -> DataFrame:
    """Return each run's ROC-AUC with the previous value, the running maximum and the count of consecutive declines."""
    partition_cols = ["experiment", "model_type"]
    order_cols = ["start_time", "run_id"]
    roc_auc = F.col("roc_auc")
    position = F.col("position")
    scored = (
        _flatten_runs(runs)
        .filter(roc_auc.isNotNull())
        .select("run_id", *partition_cols, "start_time", roc_auc)
    )
    trend = with_running_aggregates(
        assign_slices(scored, partition_cols, order_cols),
        partition_cols,
        order_cols,
        position=running_sum(F.lit(1)),
        previous_roc_auc=latest(roc_auc).before_row(),
        best_so_far=highest(roc_auc),
    )
    reset_position = F.when(roc_auc < F.col("previous_roc_auc"), None).otherwise(
        position
    )
    return with_running_aggregates(
        trend, partition_cols, order_cols, last_held_at=highest(reset_position)
    ).select(
        *scored.columns,
        "previous_roc_auc",
        "best_so_far",
        (position - F.col("last_held_at")).alias("decline_streak"),
    )
