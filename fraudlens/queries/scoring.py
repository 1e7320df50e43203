"""Queries that use the deployed models to batch-score raw transactions and serve scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import sampling
from fraudlens.operators.requests import LOOSE_ROUTE, TYPED_ROUTE, count_field_errors
from fraudlens.plans import rollout, serving
from fraudlens.plans.training import EXPERIMENT
from fraudlens.session import new_temp_path
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.registry import Deployment
from fraudlens.sources.tables import read_table, table_path
from fraudlens.streaming.ingest import start_rollout_serving, start_scoring

# The site that received the scoring requests.
SCORING_SITE_ID = 1


def _load_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    return Deployment.of(read_table(spark, data_dir, "model_registry"))


def _serve_route(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    requests_path = table_path(data_dir, "score_requests")
    registry_path = table_path(data_dir, "model_registry")
    responses = serving.serve_requests(
        spark, requests_path, registry_path, new_temp_path(spark, "scoring"), [route]
    )
    return responses.drop("route")


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw transaction with the stable model. The score is null if a feature is missing."""
    raw_path = table_path(data_dir, "card_transactions")
    registry_path = table_path(data_dir, "model_registry")
    return serving.score_transactions(
        spark, raw_path, registry_path, new_temp_path(spark, "scores")
    )


def score_typed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each request on the typed route: a score, or the first field that fails validation."""
    return _serve_route(spark, data_dir, TYPED_ROUTE)


def score_loose_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each request on the untyped route, aligning its body with the model's feature columns."""
    return _serve_route(spark, data_dir, LOOSE_ROUTE)


def log_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction log for both routes, with each scored request's features, score and expiry time."""
    service = serving.ScoringService(spark, new_temp_path(spark, "scoring"))
    service.serve(
        read_table(spark, data_dir, "score_requests"),
        _load_deployment(spark, data_dir).models(),
    )
    return service.log.read()


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed request validation errors by field, with first and last seen times, to identify broken clients."""
    return count_field_errors(read_table(spark, data_dir, "score_requests"))


def assign_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to a model variant using the configured traffic weights."""
    return sampling.assign_variant(
        read_table(spark, data_dir, "score_requests"),
        _load_deployment(spark, data_dir).weights,
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scoring requests and return one response per deduplicated request."""
    output_dir = new_temp_path(spark, "scoring")
    models = _load_deployment(spark, data_dir).models()
    start_scoring(
        read_as_stream(spark, data_dir, "score_requests"), models, output_dir
    ).awaitTermination()
    return serving.ScoringService(spark, output_dir).answers()


def stream_rollout_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all typed requests and return the responses, routing by the traffic weights in effect at request time."""
    output_dir = new_temp_path(spark, "rollout")
    registry_path = table_path(data_dir, "model_registry")
    rollout.apply_registry_actions(
        spark, table_path(data_dir, "registry_actions"), registry_path, output_dir
    )
    requests = read_as_stream(spark, data_dir, "score_requests")
    history_path = rollout.history_path(output_dir)
    start_rollout_serving(
        requests, history_path, registry_path, SCORING_SITE_ID, EXPERIMENT, output_dir
    ).awaitTermination()
    service = serving.RolloutScoringService(spark, output_dir)
    return service.answers().select(
        "request_id", *service.labels, "reject_reason", "fraud_probability"
    )
