import json

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.json_values import ALLOW_DUPLICATE_KEYS
from fraudlens.plans.serving import ScoringService
from fraudlens.plans.training import run_log_table
from fraudlens.queries.training import continuous_retraining_loop
from fraudlens.schemas import FEATURES
from fraudlens.session import clone_session
from fraudlens.sources.artifacts import load_bundle
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.registry import ModelRegistry
from fraudlens.sources.tables import table_path
from fraudlens.streaming.retraining import RetrainingLoop
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.failures import fail_once, fail_and_resume
from tests.odd_tables import timestamp_at, write_table
from tests.quick_models import broken_trainer, select_trainer

DRIFTED_FEATURES = dict.fromkeys(FEATURES, 0) | {"distance_from_home_km": 450}


def make_drifted_requests(count):
    return [
        (
            request_id,
            timestamp_at(request_id * 1200),
            "/predict",
            "canary",
            json.dumps(DRIFTED_FEATURES),
        )
        for request_id in range(count)
    ]


@pytest.fixture
def loop_in(odd_data, tmp_path):
    input_paths = table_path(odd_data, "card_transactions"), table_path(
        odd_data, "model_registry"
    )
    return lambda name, **options: RetrainingLoop(
        f"{tmp_path}/{name}", *input_paths, **options
    )


@pytest.fixture
def stream_of(spark, tmp_path):
    def build_stream(requests, num_batches):
        write_table(
            tmp_path / str(num_batches) / "score_requests.parquet",
            "score_requests",
            requests,
            max(num_batches, 2),
        )
        return read_as_stream(
            spark, f"{tmp_path}/{num_batches}", "score_requests", num_batches
        )

    return build_stream


def journal(spark, loop, *columns):
    return [
        row[1:] for row in to_sorted_rows(loop.journal(spark).select("cycle", *columns))
    ]


def collect_scores(spark, loop):
    return [
        row.fraud_probability
        for row in ScoringService(spark, loop.folder)
        .answers()
        .orderBy("request_id")
        .collect()
    ]


def test_drift_deploys_new_canary_with_expected_traffic_share(
    spark, loop_in, stream_of, monkeypatch
):
    requests = make_drifted_requests(150)
    requests[7] = (7, timestamp_at(365 * 86400), *requests[7][2:])
    loop = loop_in(
        "loop",
        approve=lambda notification: True,
        trainers=select_trainer("boosted_trees"),
    )
    stream_df = stream_of(requests, 3)
    fail_once(monkeypatch, ModelRegistry, "review", call=1, afterwards=False)
    fail_and_resume(lambda: loop.start(stream_df))

    assert journal(
        spark,
        loop,
        "canary_version",
        "checks",
        "retrain_outcome",
        F.left("baseline", F.lit(7)),
    ) == [
        (2, 4, "succeeded", "cycle-0"),
        (3, 4, "cooling_down", "cycle-0"),
        (3, 4, "cooling_down", "cycle-0"),
    ]
    (run,) = run_log_table(spark, f"{loop.folder}/runs").read().collect()
    feature_cols = [F.lit(DRIFTED_FEATURES[name]) for name in FEATURES]
    new_model = load_bundle(spark, run.artifact_path)
    expected = pytest.approx(
        new_model.predict(spark.range(1), feature_cols, "score").first().score
    )
    scores = collect_scores(spark, loop)
    assert len(scores) == 150
    assert scores[:50].count(expected) == 0 and 8 <= scores[50:].count(expected) <= 32


def test_drift_checks_are_independent_of_batching_and_failed_retrain_starts_no_cooldown(
    spark, loop_in, stream_of
):
    requests = make_drifted_requests(150)
    loops = {
        num_batches: loop_in(f"loop-{num_batches}", trainers={"any": broken_trainer})
        for num_batches in (1, 4)
    }
    for num_batches, loop in loops.items():
        loop.start(
            stream_of(requests[10:] + requests[:10], num_batches)
        ).awaitTermination()
    single_batch_df, multi_batch_df = (
        loop.monitor(spark).reports.read().drop("psi_scores") for loop in loops.values()
    )
    assert [row[1] for row in to_sorted_rows(single_batch_df)] == [
        timestamp_at(hours * 3600) for hours in range(6, 55, 6)
    ]
    assert_same_rows(multi_batch_df, single_batch_df)
    assert journal(spark, loops[4], "retrain_outcome") == [("failed",)] * 4


def test_failing_canary_is_rolled_back_and_stops_receiving_traffic(
    spark, loop_in, stream_of, tmp_path
):
    responses = [
        (f"model-{variant}", status)
        for variant, status in (("stable", 200), ("canary", 500))
    ] * 200
    events = [
        (request_id, timestamp_at(86400), job, "dev", "pod", "/", "POST", status, 0.1)
        for request_id, (job, status) in enumerate(responses)
    ]
    loop = loop_in(
        "loop", traffic_path=write_table(tmp_path / "traffic", "http_requests", events)
    )
    loop.start(stream_of(make_drifted_requests(28), 2)).awaitTermination()
    assert journal(spark, loop, "canary_version", "canary_verdict") == [
        (2, "roll_back"),
        (None, None),
    ]
    scores = collect_scores(spark, loop)
    assert (len(set(scores[:14])), len(set(scores[14:]))) == (2, 1)


def test_retraining_loop_query_also_checks_shared_log(spark, odd_data):
    cycles = continuous_retraining_loop(
        spark, odd_data, select_trainer("logistic_regression")
    ).collect()
    assert [row.cycle for row in cycles] == list(range(len(cycles))) and len(
        cycles
    ) >= 4
    assert all(row.checks for row in cycles)
    assert [row.retrain_outcome for row in cycles].count("succeeded") == 1
    assert cycles[0].drifted_checks and (
        cycles[0].registered_version,
        cycles[0].canary_verdict,
    ) == (3, "hold")


def test_duplicate_json_keys_are_allowed_regardless_of_caller_session_config(
    spark, loop_in, tmp_path, monkeypatch
):
    body = json.dumps(DRIFTED_FEATURES)
    requests = [
        (1, timestamp_at(0), "/predict", "stable", body),
        (2, timestamp_at(0), "/predict", "stable", '{"hour_sin": [],' + body[1:]),
    ]
    write_table(tmp_path / "score_requests.parquet", "score_requests", requests, 2)
    observed_settings = []
    original_serve = ScoringService.serve

    def serve_spy(service, batch_df, models):
        observed_settings.append(batch_df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS))
        original_serve(service, batch_df, models)

    monkeypatch.setattr(ScoringService, "serve", serve_spy)
    loop = loop_in("loop")
    strict_session = clone_session(spark, {ALLOW_DUPLICATE_KEYS: "false"})
    loop.start(
        read_as_stream(strict_session, str(tmp_path), "score_requests", 1)
    ).awaitTermination()
    assert (observed_settings, strict_session.conf.get(ALLOW_DUPLICATE_KEYS)) == (
        ["true"],
        "false",
    )
    assert [score is not None for score in collect_scores(spark, loop)] == [True, True]
