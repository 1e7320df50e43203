"""Training jobs: train one model from a feature table, or run the pipeline from raw data to model registration."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.frames import to_struct_type, create_empty_df, create_small_df
from fraudlens.operators.baseline import exact_baseline
from fraudlens.operators.features import filter_labelled_examples
from fraudlens.operators.quality import model_quality
from fraudlens.operators.sampling import TRAIN, VALIDATION, stratified_split
from fraudlens.operators.scoring import SCORE, score_features
from fraudlens.operators.training import TRAINERS, ModelBundle, Trainer, TrainingSet
from fraudlens.plans.evaluation import evaluate
from fraudlens.plans.features import build_feature_table
from fraudlens.schemas import LABEL, TABLES
from fraudlens.session import run_concurrently, stage_as_parquet
from fraudlens.sources import files
from fraudlens.sources.artifacts import (
    get_bundle_path,
    has_bundle,
    load_bundle,
    save_model,
    finalize_bundle,
)
from fraudlens.sources.baselines import BaselineStore, BaselineRecord
from fraudlens.sources.commits import CommitLog
from fraudlens.sources.exchange import read_features
from fraudlens.sources.registry import ModelRegistry
from fraudlens.sources.tables import AppendTable, replace_table

EXPERIMENT = "card-fraud"

# Maps each run metric to its column name in reports.
METRIC_COLUMNS = {
    "accuracy": "accuracy",
    "precision": "precision_score",
    "recall": "recall",
    "f1": "f1",
    "roc_auc": "roc_auc",
}
VALIDATION_SCHEMA = (
    f"transaction_id string, {LABEL} bigint, {SCORE} double, predicted_fraud boolean"
)
COMPARISON_SCHEMA = """
    model_type string, train_rows bigint, val_rows bigint, n_features int, accuracy double, precision_score double,
    recall double, f1 double, roc_auc double, selected boolean, champion_roc_auc double, registered_version bigint"""


def run_log_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of training runs."""
    return AppendTable(spark, path, TABLES["training_runs"])


def _filter_split(split: DataFrame, split_name: str) -> DataFrame:
    return split.filter(F.col("split_name") == split_name)


def _make_bundle(
    training_set: TrainingSet,
    validation_df: DataFrame,
    model_type: str,
    trainer: Trainer,
    folder: str,
) -> ModelBundle:
    """Fit and save a model. Metrics are computed on the saved copy, since that is the one used for serving."""
    start_time = datetime.now(timezone.utc)
    fitted = ModelBundle(
        trainer(training_set),
        training_set.scaler,
        model_type,
        uuid.uuid4().hex,
        start_time,
        training_set.size,
    )
    saved = save_model(fitted, folder)
    quality = model_quality(score_features(validation_df, saved)).first()
    metrics = {
        name: quality[column]
        for name, column in METRIC_COLUMNS.items()
        if quality[column] is not None
    }
    bundle = replace(
        saved, val_rows=quality.positives + quality.negatives, metrics=metrics
    )
    finalize_bundle(validation_df.sparkSession, bundle, folder)
    return bundle


def _get_run_params(bundle: ModelBundle) -> dict[str, str | int]:
    return {
        "model_type": bundle.model_type,
        "train_rows": bundle.train_rows,
        "val_rows": bundle.val_rows,
        "n_features": len(bundle.scaler.columns),
    }


def _log_runs(
    spark: SparkSession,
    runs_path: str,
    experiment: str,
    bundles: Mapping[str, ModelBundle],
) -> DataFrame:
    """Log one run per bundle and return those runs. ``bundles`` is keyed by model folder."""
    rows = [
        {
            "run_id": bundle.run_id,
            "experiment": experiment,
            "start_time": bundle.start_time,
            "artifact_path": get_bundle_path(folder, bundle.run_id),
            "run_params": {
                name: str(value) for name, value in _get_run_params(bundle).items()
            },
            "run_metrics": bundle.metrics,
        }
        for folder, bundle in bundles.items()
    ]
    runs = create_small_df(spark, TABLES["training_runs"], rows)
    run_log_table(spark, runs_path).add_new(runs.coalesce(1), ["run_id"])
    return runs


def train_model(
    spark: SparkSession,
    model_type: str,
    features_path: str,
    model_folder: str,
    runs_path: str,
    experiment: str = EXPERIMENT,
    trainers: Mapping[str, Trainer] = TRAINERS,
) -> DataFrame:
    """Train one model on 80% of a feature table, save its bundle and log the run with holdout metrics.

    Returns the validation rows scored by the saved bundle, or no rows if the training set is missing a class.
    """
    if model_type not in trainers:
        raise ValueError(f"The model type must be one of {', '.join(trainers)}")
    split = stage_as_parquet(
        stratified_split(filter_labelled_examples(read_features(spark, features_path))),
        "split",
    )
    if (training_set := TrainingSet.of(_filter_split(split, TRAIN))) is None:
        return create_empty_df(spark, VALIDATION_SCHEMA)
    validation_df = _filter_split(split, VALIDATION)
    _make_bundle(
        training_set, validation_df, model_type, trainers[model_type], model_folder
    )
    bundle = load_bundle(spark, model_folder)
    _log_runs(spark, runs_path, experiment, {model_folder: bundle})
    return score_features(validation_df, bundle).select(
        *to_struct_type(VALIDATION_SCHEMA).names
    )


def _prepare_split(spark: SparkSession, raw_path: str, stages: str) -> DataFrame:
    if not files.is_write_complete(spark, f"{stages}/features"):
        build_feature_table(spark, raw_path, f"{stages}/features")
    if not files.is_write_complete(spark, f"{stages}/split"):
        examples = filter_labelled_examples(read_features(spark, f"{stages}/features"))
        replace_table(stratified_split(examples), f"{stages}/split")
    return spark.read.parquet(f"{stages}/split")


def _train_candidates(
    split: DataFrame, stages: str, trainers: Mapping[str, Trainer]
) -> dict[str, ModelBundle]:
    """Return the bundles keyed by model folder. Models not saved yet are trained concurrently with a shared scaler."""
    spark = split.sparkSession
    if (training_set := TrainingSet.of(_filter_split(split, TRAIN))) is None:
        return {}

    def load_or_train(model_type: str, folder: str) -> ModelBundle:
        if has_bundle(spark, folder):
            return load_bundle(spark, folder)
        return _make_bundle(
            training_set,
            _filter_split(split, VALIDATION),
            model_type,
            trainers[model_type],
            folder,
        )

    folders = {model_type: f"{stages}/models/{model_type}" for model_type in trainers}
    return dict(
        zip(
            folders.values(),
            run_concurrently(
                spark, *[partial(load_or_train, *entry) for entry in folders.items()]
            ),
        )
    )


def _evaluate_candidates(
    runs: DataFrame,
    bundles: Iterable[ModelBundle],
    registry: ModelRegistry,
    stages: str,
    folder: str,
    min_gain: float,
) -> DataFrame:
    """Evaluate the runs, and return one comparison row per bundle with its metrics and selection outcome."""
    report = evaluate(runs, registry, f"{stages}/evaluation", folder, min_gain).first()
    registered = (
        registry.versions().filter(F.col("run_id") == report.selected.run_id).first()
    )

    def to_comparison_row(bundle: ModelBundle) -> dict[str, object]:
        is_selected = bundle.run_id == report.selected.run_id
        return {
            **_get_run_params(bundle),
            **{
                column: bundle.metrics.get(name)
                for name, column in METRIC_COLUMNS.items()
            },
            "selected": is_selected,
            "champion_roc_auc": report.champion_roc_auc,
            "registered_version": (
                registered.model_version if is_selected and registered else None
            ),
        }

    return create_small_df(
        runs.sparkSession, COMPARISON_SCHEMA, map(to_comparison_row, bundles)
    )


def train_and_select(
    spark: SparkSession,
    raw_path: str,
    folder: str,
    registry_path: str | None = None,
    training_name: str | None = None,
    experiment: str = EXPERIMENT,
    min_gain: float = 0.0,
    trainers: Mapping[str, Trainer] = TRAINERS,
    baseline_from: datetime | None = None,
) -> DataFrame:
    """Build features, train every model on one split, and register the best as pending if it beats the champion.

    Returns one row per model, or no rows if the training set is missing a class. The registry is stored in
    ``folder`` and initialised from ``registry_path``, if given. A successful training job also refreshes the
    folder's drift baseline, effective from ``baseline_from`` (default: now).

    Every stage persists its output, so a failed job resumes where it stopped, unless the raw files
    have changed. Once a job has completed, the next call starts a new one, unless both calls
    pass the same ``training_name``.
    """
    commit_log = CommitLog(spark, f"{folder}/trainings/finished")
    training_id = f"{training_name or commit_log.next_version()}-{files.fingerprint(spark, raw_path)}"
    stages = f"{folder}/trainings/{training_id}"
    split = _prepare_split(spark, raw_path, stages)
    comparison = create_empty_df(spark, COMPARISON_SCHEMA)
    bundles, baseline = run_concurrently(
        spark,
        partial(_train_candidates, split, stages, trainers),
        partial(exact_baseline, read_features(spark, f"{stages}/features")),
    )
    if bundles:
        runs = _log_runs(spark, f"{folder}/runs", experiment, bundles)
        registry = ModelRegistry.copy_of(spark, registry_path, folder)
        comparison = _evaluate_candidates(
            runs, bundles.values(), registry, stages, folder, min_gain
        )
        version = comparison.filter("selected").first().registered_version
        baseline_record = BaselineRecord(
            training_id, baseline_from or datetime.now(timezone.utc), version, baseline
        )
        BaselineStore(spark, folder).add([baseline_record])
    if training_name is None:
        commit_log.add({"raw_path": raw_path, "stages": training_id})
    return comparison
