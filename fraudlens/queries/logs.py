"""Queries on container logs."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import logs
from fraudlens.plans.telemetry import ingest_logs, log_table
from fraudlens.session import new_temp_path
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.tables import read_table, table_path
from fraudlens.streaming.ingest import start_log_ingest

LINES = "container_logs"


def container_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw lines into the log table and return it. Malformed lines are kept and flagged."""
    return ingest_logs(
        spark, table_path(data_dir, LINES), new_temp_path(spark, "logs")
    ).drop("log_date")


def search_logs(
    spark: SparkSession,
    data_dir: str,
    text: str = "ERROR",
    namespace: str = "production",
) -> DataFrame:
    """Return the log entries in ``namespace`` whose message contains ``text``."""
    matches = logs.search_logs(
        read_table(spark, data_dir, LINES), text, equals={"kube_namespace": namespace}
    )
    return matches.select("entry_id", "job", "pod", "ts", "log_stream", "message")


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines into the log table and return log volume per service and five-minute period."""
    output_dir = new_temp_path(spark, "logs")
    start_log_ingest(
        read_as_stream(spark, data_dir, LINES), f"{output_dir}/entries", output_dir
    ).awaitTermination()
    return logs.log_volume(log_table(spark, f"{output_dir}/entries").read())
