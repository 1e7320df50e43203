"""Queries that delete data past its retention period."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.times import HOUR
from fraudlens.plans import retention
from fraudlens.plans.serving import ScoringService
from fraudlens.plans.telemetry import log_table
from fraudlens.session import new_temp_path, run_concurrently
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.registry import Deployment
from fraudlens.sources.tables import read_table, table_path
from fraudlens.streaming.ingest import start_log_ingest, start_scoring

PREDICTION_CLEANUP_TIME = datetime(2025, 4, 27, 9, tzinfo=timezone.utc)
LIVE_LOG_CLEANUP_TIME = datetime(2025, 4, 29, 9, tzinfo=timezone.utc)
TELEMETRY_CLEANUP_TIME = datetime(2025, 4, 14, 0, 10, tzinfo=timezone.utc)


def expire_predictions(
    spark: SparkSession, data_dir: str, sweep_time: datetime = PREDICTION_CLEANUP_TIME
) -> DataFrame:
    """Return the logged predictions that remain after retention cleanup at ``sweep_time``."""
    source_path = table_path(data_dir, "prediction_log")
    retained = retention.expire_predictions(
        spark, new_temp_path(spark, "predictions"), sweep_time, source_path
    )
    return retained.select(
        "prediction_id", "logged_at", "expires_at", "fraud_probability"
    )


def expire_telemetry(
    spark: SparkSession, data_dir: str, sweep_time: datetime = TELEMETRY_CLEANUP_TIME
) -> DataFrame:
    """Count the metric samples and log lines retained and deleted by retention cleanup, per date."""
    metrics_path = table_path(data_dir, "metric_samples")
    logs_path = table_path(data_dir, "container_logs")
    return retention.expire_telemetry(
        spark, new_temp_path(spark, "telemetry"), sweep_time, metrics_path, logs_path
    )


def live_retention(
    spark: SparkSession,
    data_dir: str,
    prediction_sweep: datetime = LIVE_LOG_CLEANUP_TIME,
    log_sweep: datetime = TELEMETRY_CLEANUP_TIME,
) -> DataFrame:
    """Return the predictions and log entries retained after cleanup runs during streaming and again an hour later."""

    def ingest_and_expire_predictions() -> DataFrame:
        output_dir = new_temp_path(spark, "scoring")
        deployment = Deployment.of(read_table(spark, data_dir, "model_registry"))
        requests = read_as_stream(spark, data_dir, "score_requests")
        prediction_log = ScoringService(spark, output_dir).log
        start_scoring(
            requests,
            deployment.models(),
            output_dir,
            sweep_clock=lambda: prediction_sweep - HOUR,
        ).awaitTermination()
        retention.sweep_prediction_log(spark, prediction_log.path, prediction_sweep)
        record_columns = F.col("request_id").alias("record_id"), F.col(
            "logged_at"
        ).alias("record_time")
        return prediction_log.read().select(
            F.lit("predictions").alias("store"), *record_columns, "fraud_probability"
        )

    def ingest_and_expire_logs() -> DataFrame:
        output_dir = new_temp_path(spark, "logs")
        lines = read_as_stream(spark, data_dir, "container_logs")
        table = log_table(spark, f"{output_dir}/entries")
        start_log_ingest(
            lines, table.path, output_dir, sweep_clock=lambda: log_sweep - HOUR
        ).awaitTermination()
        retention.sweep_log_table(spark, table.path, log_sweep)
        record_columns = F.col("entry_id").alias("record_id"), F.col("ts").alias(
            "record_time"
        )
        return table.read().select(
            F.lit("logs").alias("store"), *record_columns, "message"
        )

    retained_predictions, retained_logs = run_concurrently(
        spark, ingest_and_expire_predictions, ingest_and_expire_logs
    )
    return retained_predictions.unionByName(retained_logs, allowMissingColumns=True)
