"""Queries on the task service's request log."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.tasks import (
    assign_task_numbers,
    parse_requests,
    request_outcomes,
    build_changelog,
)
from fraudlens.plans.tasks import TaskStore, apply_task_requests, merge_days
from fraudlens.session import new_temp_path
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.tables import read_table, table_path
from fraudlens.streaming.ingest import start_task_lists

REQUESTS_TABLE = "task_requests"


def task_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks that remain after applying all inserts, updates and deletes in order."""
    return apply_task_requests(
        spark, table_path(data_dir, REQUESTS_TABLE), new_temp_path(spark, "tasks")
    )


def task_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with each request's status code and the resulting task state."""
    return request_outcomes(
        build_changelog(
            assign_task_numbers(
                parse_requests(read_table(spark, data_dir, REQUESTS_TABLE))
            )
        )
    )


def task_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge requests into the task table by day and return merge statistics for each list with requests that day."""
    return merge_days(
        spark, table_path(data_dir, REQUESTS_TABLE), new_temp_path(spark, "tasks")
    )


def stream_task_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task table after streaming all requests, including late and duplicate ones."""
    store_dir = new_temp_path(spark, "tasks")
    start_task_lists(
        read_as_stream(spark, data_dir, REQUESTS_TABLE), store_dir
    ).awaitTermination()
    return TaskStore(spark, store_dir).tasks()
