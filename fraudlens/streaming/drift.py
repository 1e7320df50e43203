"""Streaming aggregation that maintains a drift report for each time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.times import shift_timestamp
from fraudlens.operators.baseline import Baseline
from fraudlens.operators.drift import DriftRule, drift_reports, windowed_psi
from fraudlens.operators.publishing import POINT_SCHEMA, drift_points
from fraudlens.plans.monitoring import REPORT_SCHEMA, WINDOW_KEY
from fraudlens.session import persisted, run_concurrently
from fraudlens.sources.commits import WriterBatch
from fraudlens.sources.snapshots import SnapshotTable
from fraudlens.streaming.runner import start_foreach_batch

# Use few partitions in the stream's session: the state is tiny, and each state store writes files every micro-batch.
STATE_PARTITION_CONF = {"spark.sql.shuffle.partitions": "4"}


def open_report_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Open the table of per-window drift reports, current as of the latest micro-batch."""
    return SnapshotTable(spark, f"{folder}/drift_reports", REPORT_SCHEMA)


def open_psi_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Open the table of PSI data points per measured window and feature. Late predictions update existing points."""
    return SnapshotTable(spark, f"{folder}/drift_points", POINT_SCHEMA)


def start_drift_reports(
    predictions_df: DataFrame,
    baseline: Baseline,
    folder: str,
    rule: DriftRule = DriftRule(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates drift reports and PSI data points from a stream of typed predictions.

    The state is one row of bin counts per window and feature, regardless of traffic: under ten thousand
    rows a year. That is small enough to retain indefinitely, so late predictions are never dropped.
    """

    def process_batch(psi_df: DataFrame, _: WriterBatch) -> None:
        spark = psi_df.sparkSession
        with persisted(
            psi_df.withColumn(
                "window_end", shift_timestamp(F.col("window_start"), rule.lookback)
            )
        ) as windows_df:
            run_concurrently(
                spark,
                lambda: open_report_table(spark, folder).commit(
                    drift_reports(windows_df, WINDOW_KEY, rule)
                ),
                lambda: open_psi_table(spark, folder).commit(
                    drift_points(windows_df, F.col("window_end"))
                ),
            )

    return start_foreach_batch(
        windowed_psi(predictions_df, baseline, rule),
        process_batch,
        folder,
        trigger_interval,
        output_mode="complete",
    )
