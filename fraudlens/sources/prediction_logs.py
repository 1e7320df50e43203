"""Readers for prediction logs in the string-valued model server schema or the typed scoring job schema."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fraudlens.functions.times import epoch_micros
from fraudlens.operators.predictions import (
    filter_by_time_range,
    recent_predictions,
    parse_predictions,
    flatten_log_entries,
)
from fraudlens.sources import files
from fraudlens.sources.ranges import Ranges
from fraudlens.sources.snapshots import SnapshotTable, is_versioned_table
from fraudlens.sources.tables import EventTable, read_input

LOG_ENTRY_SCHEMA = """
    request_id bigint, prediction_id string, logged_at timestamp, log_date date, expires_at bigint,
    fraud_probability double, feature_names array<string>, feature_values array<double>"""


def open_scoring_log(spark: SparkSession, path: str) -> EventTable:
    """Open the typed, date-partitioned log written by the scoring jobs."""
    return EventTable(spark, path, LOG_ENTRY_SCHEMA, "logged_at")


def is_scoring_log(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a scoring job log, identified by its ``log_date`` partitions."""
    return any(name.startswith("log_date=") for name in files.list_names(spark, path))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction log in its stored schema, excluding rows removed by a retention sweep."""
    if is_scoring_log(spark, path):
        return open_scoring_log(spark, path).read()
    if is_versioned_table(spark, path):
        return SnapshotTable.open(spark, path).read()
    return read_input(spark, path, "prediction_log")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read all predictions in a log as typed rows."""
    log_df = read_log(spark, path)
    return (
        flatten_log_entries(log_df)
        if "feature_values" in log_df.columns
        else parse_predictions(log_df)
    )


def read_recent_predictions(
    spark: SparkSession, path: str, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Read typed predictions in the ``lookback`` window before ``as_of``, without scanning the full log."""
    if is_scoring_log(spark, path):
        time_ranges = Ranges(
            ((epoch_micros(as_of - lookback), epoch_micros(as_of) - 1),), are_times=True
        )
        return flatten_log_entries(
            open_scoring_log(spark, path).read_times(time_ranges)
        )
    log_df = read_log(spark, path)
    if "feature_values" in log_df.columns:
        return filter_by_time_range(
            flatten_log_entries(log_df), as_of - lookback, as_of
        )
    return recent_predictions(log_df, as_of, lookback)


def read_predictions_before(
    spark: SparkSession, path: str, end_times: Sequence[datetime], lookback: timedelta
) -> DataFrame:
    """Read typed predictions within ``lookback`` before any of ``end_times``, which must be in ascending order.

    Overlapping intervals are merged so that each prediction is read only once.
    """
    intervals = [[end_times[0] - lookback, end_times[0]]]
    for end in end_times[1:]:
        if end - lookback <= intervals[-1][1]:
            intervals[-1][1] = end
        else:
            intervals.append([end - lookback, end])
    interval_dfs = [
        read_recent_predictions(spark, path, end, end - start)
        for start, end in intervals
    ]
    return reduce(DataFrame.unionByName, interval_dfs)
