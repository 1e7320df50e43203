"""Data retention jobs. Each commits atomically, so an interrupted run leaves its table readable."""

import math
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.frames import create_small_df
from fraudlens.functions.times import utc_date
from fraudlens.operators.requests import PREDICTION_LIFETIME
from fraudlens.plans.telemetry import log_table
from fraudlens.schemas import TABLES
from fraudlens.session import run_concurrently
from fraudlens.sources.prediction_logs import is_scoring_log, read_log, open_scoring_log
from fraudlens.sources.snapshots import SnapshotTable
from fraudlens.sources.tables import EventTable, read_input


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention period for a telemetry store and the timestamp column it applies to."""

    store: str
    layout: str
    time_column: str
    keep: timedelta

    def table(self, spark: SparkSession, folder: str) -> SnapshotTable:
        """Return the store's table in ``folder``, partitioned by UTC date. Telemetry arrives roughly in time order."""
        schema = f"{TABLES[self.layout]}, data_date date"
        return SnapshotTable(
            spark, f"{folder}/{self.store}", schema, "data_date", gather=False
        )


METRICS_RETENTION = RetentionPolicy(
    "metrics", "metric_samples", "ts", timedelta(days=15)
)
LOGS_RETENTION = RetentionPolicy(
    "logs", "container_logs", "shipped_at", timedelta(days=14)
)


def _expire_live_partitions(table: EventTable, cutoff: datetime) -> DataFrame:
    return create_small_df(
        table.spark,
        "expired_folder string",
        [(folder,) for folder in table.expire(cutoff)],
    )


def sweep_prediction_log(
    spark: SparkSession, table_path: str, sweep_time: datetime
) -> DataFrame:
    """Expire old predictions from the live scoring log, and return the directories that can be deleted."""
    expiry_cutoff = datetime.fromtimestamp(
        math.ceil(sweep_time.timestamp()), timezone.utc
    )
    return _expire_live_partitions(
        open_scoring_log(spark, table_path), expiry_cutoff - PREDICTION_LIFETIME
    )


def sweep_log_table(
    spark: SparkSession,
    table_path: str,
    sweep_time: datetime,
    keep: timedelta = LOGS_RETENTION.keep,
) -> DataFrame:
    """Expire old entries from the live log ingestion table, and return the directories that can be deleted."""
    return _expire_live_partitions(
        log_table(spark, table_path), sweep_time.astimezone(timezone.utc) - keep
    )


def expire_predictions(
    spark: SparkSession,
    table_path: str,
    sweep_time: datetime,
    source_path: str | None = None,
) -> DataFrame:
    """Drop predictions that expired before ``sweep_time`` and return the rest, including those with no expiry.

    The table is updated in place, or overwritten from the prediction log at ``source_path`` if given.
    """
    if source_path is None and is_scoring_log(spark, table_path):
        sweep_prediction_log(spark, table_path, sweep_time)
    else:
        log_df = (
            read_log(spark, source_path)
            if source_path
            else SnapshotTable.open(spark, table_path).read()
        )
        is_retained = F.col("expires_at").isNull() | (
            F.col("expires_at") >= math.ceil(sweep_time.timestamp())
        )
        SnapshotTable(spark, table_path, log_df.schema).commit(
            log_df.filter(is_retained)
        )
    return read_log(spark, table_path)


def _apply_retention_policy(
    spark: SparkSession,
    retention: RetentionPolicy,
    folder: str,
    sweep_time: datetime,
    source_path: str | None,
) -> DataFrame:
    table = retention.table(spark, folder)
    timestamp = F.col(retention.time_column)
    cutoff = sweep_time.astimezone(timezone.utc) - retention.keep
    if source_path:
        source_df = read_input(spark, source_path, retention.layout).withColumn(
            "data_date", utc_date(timestamp)
        )
        table.commit(source_df.filter(timestamp >= cutoff))
    else:
        source_df = table.read()
        affected_partitions = [
            day
            for day in map(date.fromisoformat, table.partitions())
            if day <= cutoff.date()
        ]
        table.commit(
            table.read([cutoff.date()]).filter(timestamp >= cutoff),
            replacing=affected_partitions,
        )
    retained_stats = (
        table.read()
        .groupBy("data_date")
        .agg(F.count("*").alias("kept_rows"), F.min(timestamp).alias("oldest_kept"))
    )
    return (
        source_df.groupBy("data_date")
        .count()
        .join(retained_stats, "data_date", "left")
        .fillna({"kept_rows": 0})
        .select(
            F.lit(retention.store).alias("store"),
            "data_date",
            "kept_rows",
            (F.col("count") - F.col("kept_rows")).alias("dropped_rows"),
            "oldest_kept",
        )
    )


def expire_telemetry(
    spark: SparkSession,
    folder: str,
    sweep_time: datetime,
    metrics_path: str | None = None,
    logs_path: str | None = None,
) -> DataFrame:
    """Retain 15 days of metrics and 14 days of logs; return retained and dropped row counts per store and date.

    If a store's source path is given, it is overwritten from that plain table. Otherwise it is updated
    in place, rewriting only the partition that contains the cutoff.
    """
    metrics_summary, logs_summary = run_concurrently(
        spark,
        partial(
            _apply_retention_policy,
            spark,
            METRICS_RETENTION,
            folder,
            sweep_time,
            metrics_path,
        ),
        partial(
            _apply_retention_policy,
            spark,
            LOGS_RETENTION,
            folder,
            sweep_time,
            logs_path,
        ),
    )
    return metrics_summary.unionByName(logs_summary)
