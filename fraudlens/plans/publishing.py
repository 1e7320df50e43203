"""Published metrics table shared by the drift and evaluation jobs."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.publishing import POINT_KEY, POINT_SCHEMA
from fraudlens.sources.snapshots import KeyedTable


def published_metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the published metrics table in a job directory."""
    return KeyedTable(spark, f"{folder}/published_metrics", POINT_SCHEMA, POINT_KEY)


def publish_metrics(data_points: DataFrame, folder: str) -> None:
    """Upsert metric data points, overwriting previously published values with the same key."""
    published_metrics_table(data_points.sparkSession, folder).upsert(data_points)
