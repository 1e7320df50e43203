"""Streaming ingestion jobs. Each micro-batch runs the same idempotent step as the corresponding batch job.

Redelivered rows are deduplicated against the stored tables, within the batch's time ranges. The queries
keep no executor state, so they need no watermark that would drop late rows.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.feature_group import to_records
from fraudlens.operators.scoring import Model
from fraudlens.operators.tasks import parse_requests
from fraudlens.plans.feature_store import FeatureStore
from fraudlens.plans.feedback import DecisionLedger
from fraudlens.plans.orders import OrderStore
from fraudlens.plans.retention import sweep_log_table, sweep_prediction_log
from fraudlens.plans.rollout import read_history
from fraudlens.plans.serving import RolloutScoringService, ScoringService
from fraudlens.plans.tasks import TaskStore
from fraudlens.plans.telemetry import ingest_log_lines
from fraudlens.sources.commits import WriterBatch
from fraudlens.sources.registry import Deployment, read_registry
from fraudlens.streaming.runner import start_foreach_batch

# When given a clock, a stream runs a retention sweep on its table after each micro-batch.
Clock = Callable[[], datetime]


def start_scoring(
    requests_df: DataFrame,
    models: Mapping[str, Model],
    folder: str,
    trigger_interval: str | None = None,
    sweep_clock: Clock | None = None,
) -> StreamingQuery:
    """Validate, score and log requests using the ``ScoringService`` in ``folder``."""

    def process_batch(batch_df: DataFrame, _: WriterBatch) -> None:
        service = ScoringService(batch_df.sparkSession, folder)
        service.serve(batch_df, models)
        if sweep_clock:
            sweep_prediction_log(batch_df.sparkSession, service.log.path, sweep_clock())

    return start_foreach_batch(requests_df, process_batch, folder, trigger_interval)


def start_rollout_serving(
    requests_df: DataFrame,
    history_path: str,
    registry_path: str,
    site_id: int,
    model_group: str,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score typed requests using the ``RolloutScoringService`` in ``folder``, reloading serving history per batch."""

    def process_batch(batch_df: DataFrame, _: WriterBatch) -> None:
        spark = batch_df.sparkSession
        models = Deployment.of(read_registry(spark, registry_path)).models_by_version(
            model_group
        )
        periods = read_history(spark, history_path, site_id, model_group)
        RolloutScoringService(spark, folder).serve_by_history(batch_df, periods, models)

    return start_foreach_batch(requests_df, process_batch, folder, trigger_interval)


def start_label_feedback(
    transactions_df: DataFrame,
    models: Mapping[str, Model],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Record decisions for incoming transactions in the ``DecisionLedger``, and evaluate them as labels arrive."""

    def process_batch(batch_df: DataFrame, writer_batch: WriterBatch) -> None:
        DecisionLedger(batch_df.sparkSession, folder).take(
            batch_df, models, writer_batch
        )

    return start_foreach_batch(transactions_df, process_batch, folder, trigger_interval)


def start_feature_store(
    transactions_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Compute features from raw transactions and write them to both tables of the ``FeatureStore`` in ``folder``."""

    def process_batch(batch_df: DataFrame, writer_batch: WriterBatch) -> None:
        FeatureStore(batch_df.sparkSession, folder).ingest(batch_df, writer_batch)

    return start_foreach_batch(
        to_records(transactions_df), process_batch, folder, trigger_interval
    )


def start_orders(
    requests_df: DataFrame,
    users_df: DataFrame,
    products_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Validate and price order requests, assign order numbers, and write to the ``OrderStore`` in ``folder``."""

    def process_batch(batch_df: DataFrame, writer_batch: WriterBatch) -> None:
        OrderStore(batch_df.sparkSession, folder).take(
            batch_df, users_df, products_df, writer_batch
        )

    return start_foreach_batch(requests_df, process_batch, folder, trigger_interval)


def start_task_lists(
    requests_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge requests into the ``TaskStore`` in ``folder``, handling late arrivals and duplicates."""

    def process_batch(batch_df: DataFrame, writer_batch: WriterBatch) -> None:
        TaskStore(batch_df.sparkSession, folder).merge(
            parse_requests(batch_df), writer_batch
        )

    return start_foreach_batch(requests_df, process_batch, folder, trigger_interval)


def start_log_ingest(
    lines_df: DataFrame,
    table_path: str,
    folder: str,
    trigger_interval: str | None = None,
    sweep_clock: Clock | None = None,
) -> StreamingQuery:
    """Ingest raw container log lines into the log table at ``table_path``."""

    def process_batch(batch_df: DataFrame, _: WriterBatch) -> None:
        ingest_log_lines(batch_df, table_path)
        if sweep_clock:
            sweep_log_table(batch_df.sparkSession, table_path, sweep_clock())

    return start_foreach_batch(lines_df, process_batch, folder, trigger_interval)
