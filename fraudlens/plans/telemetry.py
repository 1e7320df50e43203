"""Telemetry jobs that write the log table and the error alarm notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.alarms import (
    ErrorRule,
    error_state_changes,
    evaluate_error_alarms,
    tally_errors,
)
from fraudlens.operators.logs import parse_log_lines
from fraudlens.operators.series import label_filter
from fraudlens.operators.traffic import deduplicate_requests
from fraudlens.session import checkpoint_dataframe, persisted
from fraudlens.sources.tables import AppendTable, EventTable, read_input

ENTRY_SCHEMA = """
    entry_id bigint, job string, kube_namespace string, pod string, ts timestamp, log_stream string, message string,
    parsed boolean, log_date date"""
NOTIFICATION_SCHEMA = "job string, period_start timestamp, new_state string, error_pct double, subject string"


def log_table(spark: SparkSession, path: str) -> EventTable:
    """Return the table of parsed log entries, partitioned by UTC date."""
    return EventTable(spark, path, ENTRY_SCHEMA, "ts")


def ingest_log_lines(lines: DataFrame, table_path: str) -> None:
    """Parse raw container log lines and append the entries that are not already in the log table."""
    with persisted(parse_log_lines(lines)) as entries:
        log_table(lines.sparkSession, table_path).add_new(entries, ["entry_id"])


def ingest_logs(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Ingest container logs from ``input_path`` into the log table, and return the updated table."""
    ingest_log_lines(read_input(spark, input_path, "container_logs"), table_path)
    return log_table(spark, table_path).read()


def search_log_table(
    spark: SparkSession,
    table_path: str,
    text: str,
    namespace: str | None = None,
    service: str | None = None,
) -> DataFrame:
    """Return the unexpired log entries that contain ``text``, optionally filtered by namespace or service."""
    labels = {
        label: value
        for label, value in {"kube_namespace": namespace, "job": service}.items()
        if value
    }
    return (
        log_table(spark, table_path)
        .read()
        .filter(label_filter(labels) & F.col("message").contains(text))
    )


def notifications_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the notifications table, which has one row per alarm and per recovery."""
    return AppendTable(spark, path, NOTIFICATION_SCHEMA)


def watch_error_rate(
    spark: SparkSession,
    requests_path: str,
    notifications_path: str,
    rule: ErrorRule = ErrorRule(),
) -> DataFrame:
    """Evaluate each service's error rate per period, and write one notification per alarm and per recovery."""
    requests = deduplicate_requests(
        read_input(spark, requests_path, "http_requests"), "status_code"
    )
    states = checkpoint_dataframe(
        evaluate_error_alarms(tally_errors(requests, rule), rule)
    )
    subject = F.format_string("%s: server error rate of %s", "new_state", "job")
    changes = error_state_changes(states).withColumn("subject", subject)
    notifications_table(spark, notifications_path).add_new(
        changes, ["job", "period_start"]
    )
    return states
