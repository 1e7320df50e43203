"""Scoring jobs for transaction batches and for model server requests, with request logging and quarantine."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.features import engineer_features
from fraudlens.operators.requests import (
    ROUTES,
    TYPED_ROUTE,
    score_requests,
    to_log_entries,
)
from fraudlens.operators.rollout import route_requests
from fraudlens.operators.scoring import SCORE, STABLE, Model, score_features
from fraudlens.schemas import FEATURES
from fraudlens.session import persisted, run_concurrently
from fraudlens.sources.exchange import read_transactions
from fraudlens.sources.prediction_logs import LOG_ENTRY_SCHEMA
from fraudlens.sources.ranges import Ranges
from fraudlens.sources.registry import Deployment, read_registry
from fraudlens.sources.tables import EventTable, read_input, replace_table

logger = logging.getLogger(__name__)

RESPONSE_SCHEMA = """
    request_id bigint, route string, reject_reason string, fraud_probability double, predicted_fraud boolean,
    received_at timestamp, log_date date"""
REJECTED_SCHEMA = """
    request_id bigint, received_at timestamp, route string, model_variant string, body string, reject_reason string,
    log_date date"""


class LogWriteError(RuntimeError):
    """Responses were saved, but the prediction log write failed. Retry the same requests to log them."""


class ScoringService:
    """Response, rejected request and prediction log tables in one directory, each deduplicated by request ID."""

    # Extra columns for all three tables, mapped to their data types.
    labels: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        extra_fields = "".join(
            f", {name} {data_type}" for name, data_type in self.labels.items()
        )
        self._answers = EventTable(
            spark, f"{folder}/answers", RESPONSE_SCHEMA + extra_fields, "received_at"
        )
        self.rejected = EventTable(
            spark,
            f"{folder}/rejected_requests",
            REJECTED_SCHEMA + extra_fields,
            "received_at",
            True,
        )
        self.log = EventTable(
            spark,
            f"{folder}/prediction_log",
            LOG_ENTRY_SCHEMA + extra_fields,
            "logged_at",
        )

    def answers(self) -> DataFrame:
        """Return the score or rejection reason for each request."""
        return self._answers.read().drop("received_at", "log_date")

    def _write_log(self, responses: DataFrame, time_ranges: Ranges) -> None:
        try:
            self.log.add_new(
                to_log_entries(responses, list(self.labels)),
                ["request_id"],
                time_ranges,
            )
        except Exception as error:
            raise LogWriteError(f"Could not append to {self.log.path}") from error

    def _record(self, responses: DataFrame) -> None:
        """Write all three tables. Writes can fail independently, so each deduplicates over the batch's time ranges."""
        with persisted(responses):
            time_ranges = Ranges.of(responses, "received_at")
            unscored = responses.filter(F.col(SCORE).isNull()).fillna(
                {"reject_reason": "no_model"}
            )
            run_concurrently(
                self.spark,
                lambda: self._answers.add_new(responses, ["request_id"], time_ranges),
                lambda: self.rejected.add_new(unscored, ["request_id"], time_ranges),
                lambda: self._write_log(responses, time_ranges),
            )

    def serve(self, requests: DataFrame, models: Mapping[str, Model]) -> None:
        """Score each request with its ``model_variant``, and write the responses, rejections and prediction log."""
        self._record(score_requests(requests, models))


class RolloutScoringService(ScoringService):
    """Scoring service that routes by a site's serving history and records the deployed and served versions."""

    labels = {
        "stable_version": "bigint",
        "canary_version": "bigint",
        "served_variant": "string",
        "served_version": "bigint",
    }

    def serve_by_history(
        self, requests: DataFrame, periods: DataFrame, models: Mapping[int, Model]
    ) -> None:
        """Score typed requests as of request time. Those routed to a version missing from ``models`` stay unscored."""
        routed_requests = route_requests(
            requests.filter(F.col("route") == TYPED_ROUTE), periods
        )
        responses = score_requests(
            routed_requests, models, F.col("served_version"), list(self.labels)
        )
        has_no_deployment = F.col("served_version").isNull()
        reject_reason = F.when(has_no_deployment, "no_deployment").otherwise(
            F.col("reject_reason")
        )
        self._record(responses.withColumn("reject_reason", reject_reason))


def serve_requests(
    spark: SparkSession,
    requests_path: str,
    registry_path: str,
    folder: str,
    routes: Sequence[str] = ROUTES,
) -> DataFrame:
    """Score stored requests with the deployed models. Prediction log write errors are logged, not raised."""
    service = ScoringService(spark, folder)
    requests = read_input(spark, requests_path, "score_requests").filter(
        F.col("route").isin(*routes)
    )
    try:
        service.serve(
            requests, Deployment.of(read_registry(spark, registry_path)).models()
        )
    except LogWriteError:
        logger.exception(
            "Requests were answered but not logged; run the job again to log them"
        )
    return service.answers()


def score_transactions(
    spark: SparkSession,
    input_path: str,
    registry_path: str,
    output_path: str,
    variant: str = STABLE,
) -> DataFrame:
    """Score all raw transactions with one deployed model and overwrite the output table."""
    model = Deployment.of(read_registry(spark, registry_path)).model(variant)
    scored = score_features(
        engineer_features(read_transactions(spark, input_path)), model
    )
    return replace_table(scored.drop(*FEATURES), output_path)
