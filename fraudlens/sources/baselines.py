"""History of drift baselines and their effective timestamps."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fraudlens.frames import create_small_df
from fraudlens.operators.baseline import Baseline, FeatureBins
from fraudlens.sources.tables import AppendTable

BASELINE_SCHEMA = """
    name string, created_at timestamp, model_version bigint,
    features array<struct<feature: string, ordinal: int, inner_edges: array<double>, counts: array<bigint>>>"""


@dataclass(frozen=True)
class BaselineRecord:
    """A uniquely named baseline, with its model version if the model was registered."""

    name: str
    created_at: datetime
    model_version: int | None
    features: Baseline


class BaselineStore:
    """A job's baseline table, one row per baseline. It is append-only, so a failure cannot corrupt earlier rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = AppendTable(spark, f"{folder}/baselines", BASELINE_SCHEMA)

    def add(self, baselines: Sequence[BaselineRecord]) -> None:
        """Append baselines, skipping names that already exist."""
        self.table.add_new(
            create_small_df(
                self.spark, BASELINE_SCHEMA, map(asdict, baselines)
            ).coalesce(1),
            ["name"],
        )

    def _newest(self, condition: Column) -> BaselineRecord | None:
        sort_order = [F.desc(name) for name in ("created_at", "model_version", "name")]
        for row in (
            self.table.read()
            .filter(condition)
            .orderBy(*sort_order)
            .limit(1)
            .toArrow()
            .to_pylist()
        ):
            features = [
                FeatureBins(
                    bins["feature"],
                    bins["ordinal"],
                    tuple(bins["inner_edges"]),
                    tuple(bins["counts"]),
                )
                for bins in row["features"]
            ]
            return BaselineRecord(**row | {"features": features})
        return None

    def in_force(self, as_of: datetime | None = None) -> BaselineRecord | None:
        """Return the latest baseline created at or before ``as_of``, or the latest overall if it is omitted."""
        return self._newest(
            F.lit(True) if as_of is None else F.col("created_at") <= as_of
        )

    def named(self, name: str) -> BaselineRecord | None:
        """Look up a baseline by name."""
        return self._newest(F.col("name") == name)
