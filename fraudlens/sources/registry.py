"""Model registry that tracks each model group's versions, approval status and traffic allocation."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.times import EPOCH, MICROSECOND
from fraudlens.operators.scaling import Scaler
from fraudlens.operators.scoring import (
    CANARY,
    CANARY_PERCENT,
    STABLE,
    VARIANTS,
    LinearModel,
    Model,
)
from fraudlens.operators.selection import (
    APPROVED,
    NOT_DEPLOYED,
    REJECTED,
    build_pending_versions,
)
from fraudlens.schemas import TABLES
from fraudlens.sources.artifacts import has_bundle, load_bundle
from fraudlens.sources.snapshots import SnapshotTable
from fraudlens.sources.tables import read_input


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read all model versions from a registry stored as plain Parquet or as a job folder's snapshot table."""
    table = SnapshotTable(spark, path, TABLES["model_registry"])
    return (
        table.read()
        if table.commits.versions()
        else read_input(spark, path, "model_registry")
    )


@dataclass(frozen=True)
class Deployment:
    """Registry rows for the stable model and the optional canary."""

    spark: SparkSession
    rows: Mapping[str, Row]

    @classmethod
    def of(cls, versions_df: DataFrame) -> "Deployment":
        """Find the deployed versions in a registry table."""
        deployed_df = versions_df.filter(F.col("model_variant").isin(*VARIANTS))
        deployed_rows = deployed_df.withColumn(
            "created_micros", F.unix_micros("created_at")
        ).take(len(VARIANTS) + 1)
        rows_by_variant = {row.model_variant: row for row in deployed_rows}
        if STABLE not in rows_by_variant or len(rows_by_variant) < len(deployed_rows):
            raise ValueError(
                "The registry must hold exactly one stable model, and at most one canary"
            )
        return cls(versions_df.sparkSession, rows_by_variant)

    @property
    def weights(self) -> dict[str, int]:
        """The configured traffic weight of each variant."""
        return {
            variant: self.rows[variant].traffic_weight if variant in self.rows else 0
            for variant in VARIANTS
        }

    def row(self, variant: str) -> Row:
        """Return a variant's registry row, falling back to the stable model if no canary is deployed."""
        return (
            self.rows.get(variant, self.rows[STABLE])
            if variant == CANARY
            else self.rows[variant]
        )

    def created_at(self, variant: str) -> datetime:
        """Return the creation time of a variant's model version."""
        return EPOCH + self.row(variant).created_micros * MICROSECOND

    def model(self, variant: str) -> Model:
        """Build a variant's model from its registry coefficients if present, otherwise load its artifact bundle."""
        row = self.row(variant)
        if not row.coefficients:
            return load_bundle(self.spark, row.artifact_path)
        scaler = Scaler(tuple(row.feature_columns), tuple(row.means), tuple(row.scales))
        return LinearModel(scaler, tuple(row.coefficients), row.intercept)

    def models(self) -> dict[str, Model]:
        """Return the stable and canary models, keyed by variant."""
        return {variant: self.model(variant) for variant in VARIANTS}

    def models_by_version(self, model_group: str) -> dict[int, Model]:
        """Return a model group's deployed models, keyed by version."""
        group_rows = (
            row for row in self.rows.values() if row.model_group == model_group
        )
        return {row.model_version: self.model(row.model_variant) for row in group_rows}


def _is_variant(variant: str) -> Column:
    return F.col("model_variant") == variant


class ModelRegistry:
    """A job folder's model registry. Jobs register versions, and users approve and deploy them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SnapshotTable(
            spark, f"{folder}/registry", TABLES["model_registry"]
        )

    @classmethod
    def copy_of(
        cls, spark: SparkSession, source_path: str | None, folder: str
    ) -> "ModelRegistry":
        """Open a job folder's registry. A new one is seeded from ``source_path`` if given, or starts empty."""
        registry = cls(spark, folder)
        if source_path and not registry.table.commits.versions():
            registry.table.commit(read_registry(spark, source_path))
        return registry

    def versions(self) -> DataFrame:
        """Read all model versions from the latest snapshot."""
        return self.table.read()

    def register(self, report_df: DataFrame) -> DataFrame:
        """Register an evaluation report's improved winners as pending, and return the new registry rows."""
        existing_df = self.versions()
        self.table.commit(
            existing_df.unionByName(
                build_pending_versions(
                    report_df, existing_df, datetime.now(timezone.utc)
                )
            )
        )
        return self.versions().join(
            existing_df, ["model_group", "model_version"], "left_anti"
        )

    def _locate(self, model_group: str, model_version: int) -> tuple[Column, Row]:
        is_target = (F.col("model_group") == model_group) & (
            F.col("model_version") == model_version
        )
        if (row := self.versions().filter(is_target).first()) is None:
            raise KeyError(f"{model_group} has no version {model_version}")
        return is_target, row

    def _has(self, variant: str) -> bool:
        return not self.versions().filter(_is_variant(variant)).isEmpty()

    def _deploy(
        self,
        is_stable: Column,
        is_canary: Column,
        canary_percent: int,
        **updates: Column,
    ) -> None:
        variant = (
            F.when(is_stable, STABLE).when(is_canary, CANARY).otherwise(NOT_DEPLOYED)
        )
        weight = (
            F.when(is_stable, 100 - canary_percent)
            .when(is_canary, canary_percent)
            .otherwise(0)
            .cast("bigint")
        )
        self.table.commit(
            self.versions().withColumns(
                {"model_variant": variant, "traffic_weight": weight, **updates}
            )
        )

    def review(self, model_group: str, model_version: int, approve: bool) -> None:
        """Approve or reject a version. Rejecting a deployed one undeploys it and routes all traffic to the other."""
        is_target, row = self._locate(model_group, model_version)
        status = F.when(is_target, APPROVED if approve else REJECTED).otherwise(
            F.col("approval_status")
        )
        if approve or row.model_variant not in VARIANTS:
            self.table.commit(self.versions().withColumn("approval_status", status))
        else:
            self._deploy(
                F.col("model_variant").isin(*VARIANTS) & ~is_target,
                F.lit(False),
                0,
                approval_status=status,
            )

    def deploy_canary(
        self, model_group: str, model_version: int, percent: int = CANARY_PERCENT
    ) -> None:
        """Deploy an approved version as the canary, or directly as stable if there is no stable model."""
        is_target, row = self._locate(model_group, model_version)
        if row.approval_status != APPROVED or row.model_variant == STABLE:
            raise ValueError(
                "Only an approved version other than the stable one can become the canary"
            )
        if not 0 <= percent <= 100:
            raise ValueError(f"{percent} is not a percentage")
        if not row.coefficients and not has_bundle(self.table.spark, row.artifact_path):
            raise FileNotFoundError(f"There is no model bundle at {row.artifact_path}")
        if self._has(STABLE):
            self._deploy(_is_variant(STABLE), is_target, percent)
        else:
            self._deploy(is_target, F.lit(False), 0)

    def promote_canary(self) -> None:
        """Promote the canary to stable and route all traffic to it.

        The previous stable model becomes a canary with no traffic, so promoting again reverts the swap.
        """
        if not self._has(CANARY):
            raise ValueError("There is no canary to promote")
        self._deploy(_is_variant(CANARY), _is_variant(STABLE), 0)

    def roll_back_canary(self) -> None:
        """Undeploy the canary and route all traffic to the stable model."""
        if not self._has(CANARY):
            raise ValueError("There is no canary to roll back")
        self._deploy(_is_variant(STABLE), F.lit(False), 0)
