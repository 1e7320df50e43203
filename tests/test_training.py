import math
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from fraudlens.operators.features import engineer_features, filter_labelled_examples
from fraudlens.operators.sampling import stratified_split
from fraudlens.operators.scoring import score_features
from fraudlens.operators.training import TrainingSet
from fraudlens.plans import retraining, training
from fraudlens.plans.monitoring import check_drift
from fraudlens.plans.publishing import published_metrics_table
from fraudlens.queries import training as queries
from fraudlens.queries.drift import CHECK_TIME, store_baseline
from fraudlens.queries.transactions_sql import BUILD_FEATURES
from fraudlens.schemas import FEATURES
from fraudlens.session import run_concurrently
from fraudlens.sources import files
from fraudlens.sources.artifacts import load_bundle
from fraudlens.sources.baselines import BaselineStore
from fraudlens.sources.exchange import write_csv
from fraudlens.sources.registry import ModelRegistry
from fraudlens.sources.tables import read_table, table_path
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.odd_tables import odd_rows, write_table
from tests.quick_models import (
    QUICK_TRAINERS,
    broken_trainer,
    contrary_trainer,
    select_trainer,
)


def rank_auc(labels, scores):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def fit_logistic_newton(features, labels):
    """Return the coefficients that minimise class-balanced, L2-penalised log loss, with the intercept last."""
    design = np.c_[features, np.ones(len(labels))]
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + penalty
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + penalty @ coefs
        )
    return coefs


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_logistic_coefficients_match_reference_solver(spark, request, data):
    data_dir = request.getfixturevalue(data)
    examples = (
        run_sql(BUILD_FEATURES, data_dir)
        .to_pandas()
        .dropna()
        .query("is_fraud in (0, 1)")
    )
    features = examples[list(FEATURES)].astype(float)
    means = features.mean()
    scales = features.std(ddof=0).replace(0, 1)
    expected = fit_logistic_newton(
        ((features - means) / scales).to_numpy(), examples.is_fraud.to_numpy(int)
    )

    terms = (
        queries.logistic_coefficients(spark, data_dir)
        .toPandas()
        .set_index("term")
        .loc[[*FEATURES, "intercept"]]
    )
    np.testing.assert_allclose(terms.coefficient, expected, atol=5e-4)
    np.testing.assert_allclose(terms.odds_ratio, np.exp(terms.coefficient))
    np.testing.assert_allclose(terms.feature_mean, [*means, math.nan])
    np.testing.assert_allclose(terms.feature_scale, [*scales, math.nan])


def test_full_size_models_beat_velocity_baseline_on_validation_auc(spark, medium_data):
    examples = filter_labelled_examples(
        engineer_features(read_table(spark, medium_data, "card_transactions"))
    )
    val_pdf = stratified_split(examples).where("split_name = 'validation'").toPandas()
    train_queries = (
        queries.train_logistic,
        queries.train_boosted_trees,
        queries.train_neural_net,
    )
    for result in run_concurrently(
        spark, *[partial(query, spark, medium_data) for query in train_queries]
    ):
        scored = result.toPandas()
        assert_same_rows(
            zip(scored.transaction_id, scored.is_fraud),
            zip(val_pdf.transaction_id, val_pdf.is_fraud),
        )
        assert scored.fraud_probability.between(0, 1).all()
        assert (scored.predicted_fraud == (scored.fraud_probability >= 0.5)).all()
        baseline_auc = rank_auc(val_pdf.is_fraud, val_pdf.txn_count_last_hour)
        assert rank_auc(scored.is_fraud, scored.fraud_probability) > baseline_auc


def test_models_are_independent_of_input_partitioning(spark, odd_data):
    examples = filter_labelled_examples(
        engineer_features(read_table(spark, odd_data, "card_transactions"))
    )

    def fit_models(num_partitions):
        training_set = TrainingSet.of(examples.repartition(num_partitions))
        regression, trees, network = (
            trainer(training_set).stages[-1] for trainer in QUICK_TRAINERS.values()
        )
        return np.r_[
            regression.coefficients, trees.featureImportances.toArray(), network.weights
        ]

    np.testing.assert_allclose(
        *run_concurrently(spark, partial(fit_models, 2), partial(fit_models, 8)),
        atol=1e-6,
    )


def test_training_run_logs_metrics_for_saved_bundle(spark, odd_data, folder):
    features = engineer_features(read_table(spark, odd_data, "card_transactions"))
    write_csv(features, f"{folder}/features")
    paths = f"{folder}/features", f"{folder}/model", f"{folder}/runs"
    scored = training.train_model(
        spark, "neural_net", *paths, "trial", QUICK_TRAINERS
    ).toPandas()

    split_pdf = stratified_split(filter_labelled_examples(features)).toPandas()
    train_pdf = split_pdf[split_pdf.split_name == "train"]
    (run,) = training.run_log_table(spark, f"{folder}/runs").read().collect()
    counts = {
        "train_rows": str(len(train_pdf)),
        "val_rows": str(len(scored)),
        "n_features": "16",
    }
    assert (run.experiment, run.run_params) == (
        "trial",
        {"model_type": "neural_net", **counts},
    )
    assert run.run_metrics.keys() == {
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    }
    assert run.run_metrics["roc_auc"] == pytest.approx(
        rank_auc(scored.is_fraud, scored.fraud_probability)
    )
    assert run.run_metrics["accuracy"] == pytest.approx(
        (scored.predicted_fraud == scored.is_fraud).mean()
    )

    bundle = load_bundle(spark, f"{folder}/model")
    assert load_bundle(spark, run.artifact_path).run_id == bundle.run_id == run.run_id
    assert bundle.scaler.columns == FEATURES
    np.testing.assert_allclose(bundle.scaler.means, train_pdf[list(FEATURES)].mean())
    all_scored = score_features(features, bundle).toPandas()
    assert (
        all_scored.fraud_probability.isna()
        == all_scored[list(FEATURES)].isna().any(axis=1)
    ).all()


def test_workflow_resumes_after_a_failed_stage_and_registers_once(
    spark, odd_data, folder
):
    paths = (
        table_path(odd_data, "card_transactions"),
        folder,
        table_path(odd_data, "model_registry"),
    )
    with pytest.raises(RuntimeError, match="went away"):
        training.train_and_select(
            spark, *paths, trainers=QUICK_TRAINERS | {"neural_net": broken_trainer}
        )
    failing_trainers = dict.fromkeys(QUICK_TRAINERS, broken_trainer)
    models = training.train_and_select(
        spark, *paths, trainers=failing_trainers | select_trainer("neural_net")
    ).collect()

    assert {row.model_type for row in models} == QUICK_TRAINERS.keys()
    assert {(row.n_features, row.champion_roc_auc) for row in models} == {(16, 0.6)}
    assert {row.val_rows for row in models} == {
        math.ceil((models[0].train_rows + models[0].val_rows) / 5)
    }
    best = max(models, key=lambda row: row.roc_auc)
    assert [row for row in models if row.selected or row.registered_version] == [best]
    assert (best.selected, best.registered_version) == (True, 3)

    assert_same_rows(
        training.train_and_select(
            spark, *paths, training_name="0", trainers=failing_trainers
        ),
        models,
    )
    with pytest.raises(RuntimeError, match="went away"):
        training.train_and_select(spark, *paths, trainers=failing_trainers)
    new_versions = (
        ModelRegistry(spark, folder)
        .versions()
        .where("model_group = 'card-fraud' AND model_version > 2")
    )
    assert to_sorted_rows(new_versions.select("model_type", "approval_status")) == [
        (best.model_type, "PendingManualApproval")
    ]
    assert training.run_log_table(spark, f"{folder}/runs").read().count() == 3
    assert published_metrics_table(spark, folder).read().count() == 5
    assert [
        row.model_version for row in BaselineStore(spark, folder).table.read().collect()
    ] == [3]


def test_workflow_does_not_resume_when_raw_input_changes(spark, tmp_path, folder):
    def write_raw(num_rows):
        rows = [
            (f"t{i}", 1.0 + i, 1, "gas", 0, 1.0, 50, i % 2, None)
            for i in range(num_rows)
        ]
        return write_table(tmp_path / "raw", "card_transactions", rows)

    with pytest.raises(RuntimeError, match="went away"):
        training.train_and_select(
            spark, write_raw(10), folder, trainers={"any": broken_trainer}
        )
    assert (
        training.train_and_select(
            spark, write_raw(50), folder, trainers=select_trainer("boosted_trees")
        )
        .first()
        .train_rows
        == 40
    )


def test_training_is_skipped_without_both_classes(spark, tmp_path):
    non_fraud_rows = [row for row in odd_rows()["card_transactions"] if row[7] != 1]
    write_table(
        tmp_path / "card_transactions.parquet", "card_transactions", non_fraud_rows
    )
    train_queries = (
        queries.train_boosted_trees,
        queries.logistic_coefficients,
        queries.train_and_select,
    )
    results = run_concurrently(
        spark, *[partial(query, spark, str(tmp_path)) for query in train_queries]
    )
    assert [result.count() for result in results] == [0, 0, 0]


def test_one_row_of_each_class_is_enough_to_train(spark, tmp_path):
    rows = [
        (f"t{i}", 1.0, 1, "gas", 0, 1.0, 50, label, None)
        for i, label in enumerate([0, 0, 1])
    ]
    raw_path = write_table(tmp_path / "raw", "card_transactions", rows)
    models = training.train_and_select(
        spark, raw_path, str(tmp_path), trainers=QUICK_TRAINERS
    ).collect()
    assert {
        (row.train_rows, row.roc_auc, row.registered_version) for row in models
    } == {(2, None, None)}
    assert sorted(row.selected for row in models) == [False, False, True]


@pytest.fixture(scope="module")
def retrain(spark, odd_data, tmp_path_factory):
    baseline_path = store_baseline(
        spark, odd_data, str(tmp_path_factory.mktemp("baseline"))
    )
    log_path, raw_path, registry_path = map(
        partial(table_path, odd_data),
        ("prediction_log", "card_transactions", "model_registry"),
    )
    job = partial(retraining.retrain_on_drift, spark, log_path, baseline_path, raw_path)
    return partial(job, check_time=CHECK_TIME, registry_path=registry_path)


def test_retraining_is_skipped_without_drift(spark, retrain, folder):
    assert retrain(folder, threshold=100).collect() == [
        ("ok", None, "not_triggered", None, None, None, None)
    ]
    assert not files.exists(spark, f"{folder}/trainings")


@pytest.mark.parametrize(
    ("trainers", "is_better"),
    [(select_trainer("boosted_trees"), True), ({"bad": contrary_trainer}, False)],
)
def test_drift_triggers_retraining_and_registers_only_a_better_model(
    spark, retrain, folder, trainers, is_better
):
    result = retrain(folder, trainers=trainers).first()
    assert (result.drift_status, result.outcome, result.champion_roc_auc) == (
        "drift_detected",
        "succeeded",
        0.6,
    )
    assert result.registered == (result.roc_auc > 0.6) == is_better
    notification = files.read_json(
        spark, f"{folder}/notices/drift-20250401T000000Z.json"
    )
    assert (notification["trigger_reason"], notification["cause"]) == (
        result.trigger_reason,
        None,
    )


def test_drift_check_uses_new_baseline_after_retraining(
    spark, odd_data, retrain, folder
):
    retrain(folder, trainers=select_trainer("boosted_trees"))
    assert BaselineStore(spark, folder).in_force(CHECK_TIME) is None
    next_check_time = CHECK_TIME + timedelta(minutes=1)
    report = check_drift(
        spark,
        table_path(odd_data, "prediction_log"),
        "no/such/baseline.json",
        "raw",
        folder,
        next_check_time,
    )
    assert len(report.first().psi_scores) == 6


def test_retraining_query_trains_on_input_tables(spark, odd_data):
    result = queries.retrain_on_drift(
        spark, odd_data, trainers=select_trainer("logistic_regression")
    ).first()
    assert (result.outcome, result.model_type, result.registered) == (
        "succeeded",
        "logistic_regression",
        True,
    )


def test_failed_retraining_is_reported_with_its_cause(spark, retrain, folder):
    assert retrain(folder, trainers={"any": broken_trainer}).first()[2:] == (
        "failed",
        0.6,
        None,
        None,
        False,
    )
    assert (
        "went away"
        in files.read_json(spark, f"{folder}/notices/drift-20250401T000000Z.json")[
            "cause"
        ]
    )
    assert BaselineStore(spark, folder).in_force() is None
