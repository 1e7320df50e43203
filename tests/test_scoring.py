import json
import math
import random
from pathlib import Path

from fraudlens.operators import quality
from fraudlens.operators.requests import score_requests
from fraudlens.operators.scaling import Scaler
from fraudlens.operators.scoring import LinearModel
from fraudlens.plans.serving import ScoringService, serve_requests
from fraudlens.queries.quality import roc_auc_approx
from fraudlens.queries.quality_sql import ROC_AUC
from fraudlens.queries.scoring_sql import LOG_PREDICTIONS, STREAM_SCORE
from fraudlens.schemas import FEATURES, TABLES
from fraudlens.sources.tables import table_path
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.odd_tables import timestamp_at

SCORED_SCHEMA = "model_variant string, is_fraud bigint, fraud_probability double"
MODELS = {
    "stable": LinearModel(
        Scaler(("amount_log", "hour_sin"), (1.0, 1.0), (0.01, 0.01)), (0.5, -0.25), 0.0
    ),
    "canary": LinearModel(
        Scaler(("merchant_pharmacy", "is_night"), (0.0, 0.0), (1.0, 2.0)),
        (1.0, 2.0),
        -1.0,
    ),
}


def make_request_body(*omitted_fields, **overrides):
    return json.dumps(
        {name: 1 for name in FEATURES[:10] if name not in omitted_fields} | overrides
    )


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def test_requests_are_validated_by_route_and_scored_by_variant(table):
    cases = [
        ("/predict", "stable", make_request_body(), None, 0.5),
        (
            "/predict",
            "stable",
            make_request_body(amount_log=" 1.02", is_night=True, new_card=3.0),
            None,
            sigmoid(1),
        ),
        (
            "/predict",
            "stable",
            make_request_body("is_night", new_card="x"),
            "missing:is_night",
            None,
        ),
        (
            "/predict",
            "stable",
            make_request_body("new_card", is_night=0.5),
            "invalid:is_night",
            None,
        ),
        (
            "/predict",
            "stable",
            make_request_body(merchant_gas=None),
            "invalid:merchant_gas",
            None,
        ),
        ("/predict", "stable", f"[{make_request_body()}]", "bad_body", None),
        (
            "/predict",
            "stable",
            make_request_body(amount_log=1e308, hour_sin=1e308),
            None,
            1.0,
        ),
        (
            "/predict",
            "stable",
            make_request_body(amount_log=1e307, hour_sin=1e308),
            None,
            0.0,
        ),
        ("/predict", "canary", make_request_body(merchant_pharmacy="junk"), None, 0.5),
        (
            "/invocations",
            "canary",
            '{"merchant_pharmacy": 2, "is_night": 0.5, "hour_sin": null}',
            None,
            sigmoid(1.5),
        ),
        ("/invocations", "canary", "{}", None, sigmoid(-1)),
        (
            "/invocations",
            "canary",
            '{"is_night": null, "merchant_pharmacy": []}',
            "invalid:merchant_pharmacy",
            None,
        ),
    ]
    requests_df = table(
        TABLES["score_requests"],
        [
            (request_id, timestamp_at(0), *case[:3])
            for request_id, case in enumerate(cases)
        ],
    )
    responses_df = score_requests(requests_df, MODELS).select(
        "request_id", "reject_reason", "fraud_probability"
    )
    assert_same_rows(
        responses_df, [(request_id, *case[3:]) for request_id, case in enumerate(cases)]
    )


def test_serving_tolerates_log_write_failure_and_rerun_backfills_log(
    spark, odd_data, folder
):
    input_paths = table_path(odd_data, "score_requests"), table_path(
        odd_data, "model_registry"
    )
    blocking_file = Path(folder, "prediction_log")
    blocking_file.write_text("A file in the way of the log's folder")
    expected = to_sorted_rows(run_sql(STREAM_SCORE, odd_data))
    assert_same_rows(serve_requests(spark, *input_paths, folder), expected)

    blocking_file.unlink()
    assert_same_rows(serve_requests(spark, *input_paths, folder), expected)
    service = ScoringService(spark, folder)
    assert_same_rows(service.log.read(), run_sql(LOG_PREDICTIONS, odd_data))
    expected_rejections = [
        (request_id, reason) for request_id, _, reason, *_ in expected if reason
    ]
    assert_same_rows(
        service.rejected.read().select("request_id", "reject_reason"),
        expected_rejections,
    )


def pairwise_auc(rows):
    positive_scores, negative_scores = (
        [score for _, label, score in rows if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / len(positive_scores) / len(negative_scores)


def make_edge_case_scores():
    rng = random.Random(3)
    samplers = {
        "spread": lambda label: rng.random() ** (2 - label),
        "narrow": lambda label: 0.5 + 1e-13 * (rng.random() + label / 2),
        "few": lambda label: rng.choice([0.0, 0.5, 0.5, 1.0, float(label)]),
        "constant": lambda label: 0.25,
    }
    return {
        name: [(name, label, sampler(label)) for label in [0, 1] * 900]
        for name, sampler in samplers.items()
    }


def test_exact_auc_matches_pairwise_reference(table, many_tasks):
    groups = make_edge_case_scores() | {
        "small": [("small", *row) for row in [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]]
    }
    scored_df = table(
        SCORED_SCHEMA,
        [("lonely", 1, 0.5), *(row for rows in groups.values() for row in rows)],
    )
    auc_df = quality.model_quality(scored_df, ["model_variant"]).select(
        "model_variant", "roc_auc"
    )
    assert pairwise_auc(groups["small"]) == 0.875
    assert_same_rows(
        auc_df,
        [
            ("lonely", None),
            *((name, pairwise_auc(rows)) for name, rows in groups.items()),
        ],
    )


def assert_auc_within_bounds(estimate, exact_auc):
    assert estimate.auc_low - 1e-9 <= exact_auc <= estimate.auc_high + 1e-9
    assert 0 <= estimate.auc_low <= estimate.auc_estimate <= estimate.auc_high <= 1
    assert estimate.auc_high - estimate.auc_low <= 0.004


def test_approximate_auc_has_tight_bounds_for_any_distribution(table):
    groups = make_edge_case_scores()
    scored_df = table(
        SCORED_SCHEMA,
        [("lonely", 0, 0.5), *(row for rows in groups.values() for row in rows)],
    )
    estimates = {
        row.model_variant: row
        for row in quality.approximate_roc_auc(scored_df).collect()
    }
    assert estimates["lonely"] == ("lonely", 0, 1, None, None, None)
    for name, rows in groups.items():
        assert_auc_within_bounds(estimates[name], pairwise_auc(rows))


def test_approximate_auc_bounds_contain_exact_auc_for_deployed_models(spark, odd_data):
    exact_by_variant = {
        variant: metrics
        for variant, *metrics in to_sorted_rows(run_sql(ROC_AUC, odd_data))
    }
    for estimate in roc_auc_approx(spark, odd_data).collect():
        positives, negatives, roc_auc = exact_by_variant.pop(estimate.model_variant)
        assert (estimate.positives, estimate.negatives) == (positives, negatives)
        assert_auc_within_bounds(estimate, roc_auc)
    assert not exact_by_variant


def test_precision_recall_and_f1_are_zero_without_positive_predictions(table):
    metrics_df = quality.classification_metrics(
        table(SCORED_SCHEMA, [("m", 1, 0.4999), ("m", 0, 0.1)])
    )
    assert metrics_df.first() == (0, 0, 1, 1, 0.5, 0.0, 0.0, 0.0)


def test_threshold_is_null_when_top_score_is_a_false_positive_over_budget(table):
    scored_df = table(
        SCORED_SCHEMA, [("m", 0, 0.9), ("m", 1, 0.8), ("m", 0, 0.1), ("lonely", 1, 0.5)]
    )
    thresholds_df = quality.tune_thresholds(
        scored_df, ["model_variant"], budgets_per_mille=[1, 500]
    )
    assert_same_rows(
        thresholds_df, [("m", 1, None, 0, 0, 0.0, 0.0), ("m", 500, 0.8, 1, 1, 1.0, 0.5)]
    )
