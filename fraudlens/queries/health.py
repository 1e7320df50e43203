"""Queries on service health: counters and percentiles from raw requests, alarms, and incidents."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import alarms, traffic
from fraudlens.operators.logs import filter_stderr
from fraudlens.plans.telemetry import watch_error_rate
from fraudlens.session import new_temp_path
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.tables import read_table, table_path
from fraudlens.streaming.paging import (
    CPU_PAGER,
    ERROR_PAGER,
    PagerConfig,
    get_active_pages,
)
from fraudlens.streaming.rollups import (
    CPU_ALARMS,
    ERROR_ALARM,
    SERVICE_HEALTH,
    Rollup,
    start_rollup,
)

REQUESTS = "http_requests"


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw request events into cumulative request counters and latency buckets."""
    return traffic.request_counters(read_table(spark, data_dir, REQUESTS))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly latency percentiles per service, at a finer resolution than the histogram buckets allow."""
    return traffic.latency_percentiles(read_table(spark, data_dir, REQUESTS))


def error_rate_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's five-minute alarm states. An alarm fires after two consecutive periods above 1% errors."""
    return watch_error_rate(
        spark, table_path(data_dir, REQUESTS), new_temp_path(spark, "notifications")
    )


def cpu_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's mean CPU usage per minute, with its scale-out or scale-in signal."""
    samples = alarms.cpu_samples(
        read_table(spark, data_dir, "metric_samples")
    ).distinct()
    return alarms.evaluate_cpu_scaling(alarms.tally_cpu(samples))


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error alarms into incidents, each with its failed requests and the stderr output logged during it."""
    error_counts = alarms.tally_errors(
        traffic.deduplicate_requests(
            read_table(spark, data_dir, REQUESTS), "status_code"
        )
    )
    return alarms.error_incidents(
        error_counts, filter_stderr(read_table(spark, data_dir, "container_logs"))
    )


def _run_rollup_stream(
    spark: SparkSession, data_dir: str, table: str, rollup: Rollup
) -> DataFrame:
    folder = new_temp_path(spark, "rollup")
    start_rollup(
        rollup, read_as_stream(spark, data_dir, table), folder
    ).awaitTermination()
    return rollup.read(spark, folder)


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests, and return request rate, error percentage and p95 latency per sliding five-minute window."""
    return _run_rollup_stream(spark, data_dir, REQUESTS, SERVICE_HEALTH)


def stream_error_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests, and return every error alarm transition (raised or cleared)."""
    return _run_rollup_stream(spark, data_dir, REQUESTS, ERROR_ALARM)


def stream_cpu_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all metric samples, and return each service's CPU state transitions."""
    return _run_rollup_stream(spark, data_dir, "metric_samples", CPU_ALARMS)


def _run_pager_stream(
    spark: SparkSession, data_dir: str, table: str, pager: PagerConfig
) -> DataFrame:
    folder = new_temp_path(spark, "paging")
    pager.start(read_as_stream(spark, data_dir, table), folder).awaitTermination()
    pager.flush(spark, folder)
    return get_active_pages(pager.messages(spark, folder))


def stream_alarm_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests, and return the active pages: one per error alarm transition (raised or cleared)."""
    return _run_pager_stream(spark, data_dir, REQUESTS, ERROR_PAGER)


def stream_cpu_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all metric samples, and return the active pages: one per CPU state transition of each service."""
    return _run_pager_stream(spark, data_dir, "metric_samples", CPU_PAGER)
