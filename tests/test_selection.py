import pytest

from fraudlens.operators import selection
from fraudlens.operators.canary import canary_verdict
from fraudlens.plans import rollout
from fraudlens.plans.evaluation import evaluate_runs
from fraudlens.plans.publishing import published_metrics_table
from fraudlens.queries.selection_sql import PUBLISH_WINNER_METRICS, REGISTER_WINNERS
from fraudlens.schemas import TABLES
from fraudlens.sources.registry import Deployment, ModelRegistry, read_registry
from fraudlens.sources.tables import table_path
from tests.comparison import to_sorted_rows, run_sql
from tests.odd_tables import timestamp_at, odd_rows, write_table


def make_run(run_number, model_type, roc_auc, experiment="fraud"):
    return (
        f"run{run_number:02}",
        experiment,
        timestamp_at(-run_number),
        "models/x",
        {"model_type": model_type},
        {"roc_auc": roc_auc},
    )


def version(number, status, roc_auc="0.8", variant="none", coefficients=(1.0,)):
    metadata = status, "models/missing", "net", None, roc_auc, None
    return (
        number,
        "fraud",
        number,
        timestamp_at(number),
        *metadata,
        variant,
        0,
        ["amount_log"],
        [0.0],
        [1.0],
        coefficients,
        0.0,
    )


def test_ranking_considers_only_latest_twenty_runs(table):
    runs = [make_run(i, "", 0.99) for i in range(1, 18)]
    runs += [
        make_run(18, "net", 0.7),
        make_run(19, "net", 0.9),
        make_run(20, "trees", 0.7),
        make_run(21, "stale", 0.99),
    ]
    candidates_df = selection.rank_candidate_runs(table(TABLES["training_runs"], runs))
    assert to_sorted_rows(candidates_df.select("candidate_rank", "run_id")) == [
        (1, "run18"),
        (2, "run20"),
    ]


@pytest.mark.parametrize(
    ("roc_auc", "min_gain", "improved"),
    [(0.8, 0, False), (0.81, 0, True), (0.81, 0.05, False)],
)
def test_best_run_must_strictly_outperform_approved_model(
    table, roc_auc, min_gain, improved
):
    runs_df = table(
        TABLES["training_runs"],
        [make_run(1, "net", roc_auc), make_run(2, "net", 0.1, experiment="new")],
    )
    registry_df = table(
        TABLES["model_registry"],
        [version(1, "Approved"), version(2, "PendingManualApproval", "0.99")],
    )
    report_df = selection.evaluation_report(runs_df, registry_df, min_gain).select(
        "experiment", "champion_roc_auc", "improved"
    )
    assert to_sorted_rows(report_df) == [("fraud", 0.8, improved), ("new", 0.0, True)]


def test_evaluation_registers_and_publishes_idempotently(spark, odd_data, folder):
    input_paths = table_path(odd_data, "training_runs"), table_path(
        odd_data, "model_registry"
    )
    for _ in range(2):
        evaluate_runs(spark, *input_paths, f"{folder}/report", folder)
    package_ids = [
        row.package_id for row in ModelRegistry(spark, folder).versions().collect()
    ]
    winners = run_sql(REGISTER_WINNERS, odd_data)
    assert (
        len(package_ids)
        == len(set(package_ids))
        == len(odd_rows()["model_registry"]) + len(winners)
    )
    assert published_metrics_table(spark, folder).read().count() == len(
        run_sql(PUBLISH_WINNER_METRICS, odd_data)
    )
    assert {"candidates", "selected", "improved"} <= set(
        spark.read.json(f"{folder}/report").columns
    )


def test_version_is_approved_deployed_as_canary_and_promoted(spark, table, folder):
    versions = [
        version(1, "Approved", variant="stable"),
        version(2, "Approved", variant="canary"),
    ]
    versions += [
        version(3, "PendingManualApproval"),
        version(4, "Approved", coefficients=()),
    ]
    ModelRegistry(spark, folder).table.commit(table(TABLES["model_registry"], versions))
    with pytest.raises(ValueError, match="approved"):
        rollout.deploy_canary(spark, folder, 3, "fraud")
    with pytest.raises(FileNotFoundError):
        rollout.deploy_canary(spark, folder, 4, "fraud")
    with pytest.raises(KeyError):
        rollout.review_version(spark, folder, 9, "fraud")

    rollout.review_version(spark, folder, 3, "fraud")
    assert collect_deployed_versions(
        rollout.deploy_canary(spark, folder, 3, "fraud")
    ) == [(1, "stable", 80), (3, "canary", 20)]
    assert collect_deployed_versions(rollout.promote_canary(spark, folder)) == [
        (1, "canary", 0),
        (3, "stable", 100),
    ]
    assert Deployment.of(read_registry(spark, f"{folder}/registry")).weights == {
        "stable": 100,
        "canary": 0,
    }


@pytest.mark.parametrize(
    "variants", [["canary"], ["stable", "stable"], ["stable", "canary", "canary"]]
)
def test_registry_requires_one_stable_model_and_at_most_one_canary(table, variants):
    versions = [
        version(i, "Approved", variant=variant) for i, variant in enumerate(variants)
    ]
    with pytest.raises(ValueError, match="exactly one"):
        Deployment.of(table(TABLES["model_registry"], versions))


def collect_deployed_versions(versions_df):
    return to_sorted_rows(
        versions_df.filter("model_variant <> 'none'").select(
            "model_version", "model_variant", "traffic_weight"
        )
    )


@pytest.fixture
def registry(spark, table, folder):
    versions = [
        version(1, "Approved", variant="stable"),
        version(2, "Approved", variant="canary"),
    ]
    ModelRegistry(spark, folder).table.commit(table(TABLES["model_registry"], versions))
    return ModelRegistry(spark, folder)


@pytest.mark.parametrize(("rejected", "other"), [(1, 2), (2, 1)])
def test_rejected_version_stops_serving(spark, registry, folder, rejected, other):
    assert collect_deployed_versions(
        rollout.review_version(spark, folder, rejected, "fraud", reject=True)
    ) == [(other, "stable", 100)]


def make_canary_traffic(request_count, error_count=0, slow_count=0):
    """Build HTTP request rows for a healthy stable model, the given canary, and a failing canary from the previous day."""

    def make_requests(offset_s, job, num_requests, num_errors, num_slow):
        responses = [
            (500 if i < num_errors else 200, 2.0 if i < num_slow else 0.1)
            for i in range(num_requests)
        ]
        return [
            (
                timestamp_at(offset_s),
                job,
                "production",
                "pod",
                "/predict",
                "POST",
                *response,
            )
            for response in responses
        ]

    current_rows = make_requests(0, "model-stable", 5000, 50, 50) + make_requests(
        0, "model-canary", request_count, error_count, slow_count
    )
    return [
        (request_id, *row)
        for request_id, row in enumerate(
            current_rows + make_requests(-1, "model-canary", 900, 900, 900)
        )
    ]


@pytest.mark.parametrize(
    ("served", "failed", "slow", "roc_auc", "verdict"),
    [
        (5000, 55, 40, 0.896, "promote"),
        (200, 4, 0, 0.95, "hold"),
        (100, 0, 0, 0.95, "hold"),
        (200, 20, 0, 0.95, "roll_back"),
        (200, 2, 20, 0.95, "roll_back"),
        (99, 99, 0, 0.95, "hold"),
        (0, 0, 0, 0.89, "roll_back"),
    ],
)
def test_canary_promotion_requires_evidence_of_non_inferiority(
    table, served, failed, slow, roc_auc, verdict
):
    requests_df = table(
        TABLES["http_requests"], make_canary_traffic(served, failed, slow)
    )
    quality_df = table(
        "model_variant string, roc_auc double", [("stable", 0.9), ("canary", roc_auc)]
    )
    assert (
        canary_verdict(requests_df, quality_df, since=timestamp_at(0)).first().verdict
        == verdict
    )


@pytest.mark.parametrize(
    ("failed", "after"),
    [(50, [(1, "canary", 0), (2, "stable", 100)]), (500, [(1, "stable", 100)])],
)
def test_canary_verdict_is_applied_to_registry(
    spark, registry, tmp_path, folder, failed, after
):
    requests_path = write_table(
        tmp_path / "traffic", "http_requests", make_canary_traffic(5000, failed)
    )
    rollout.judge_canary(spark, folder, requests_path, since=timestamp_at(0))
    assert collect_deployed_versions(registry.versions()) == after
