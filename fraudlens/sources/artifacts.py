"""Save and load training artifacts for downstream jobs: scalers, model bundles and drift baselines."""

from dataclasses import asdict, replace
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from fraudlens.operators.baseline import BINS, Baseline, FeatureBins
from fraudlens.operators.scaling import Scaler
from fraudlens.operators.training import ModelBundle
from fraudlens.sources import files

_DESCRIPTION = "bundle.json"
_LATEST = "latest.json"
_RUN_METADATA_FIELDS = ("model_type", "run_id", "train_rows", "val_rows", "metrics")


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Save the scaler's column order, means and standard deviations as JSON."""
    files.write_json(spark, path, asdict(scaler))


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a scaler written by ``save_scaler``."""
    return Scaler.from_dict(files.read_json(spark, path))


def get_bundle_path(model_dir: str, run_id: str) -> str:
    """Return a run's bundle path. Later runs never overwrite it, so a registry can reference it."""
    return f"{model_dir}/{run_id}"


def save_model(bundle: ModelBundle, model_dir: str) -> ModelBundle:
    """Save a bundle's model and return the bundle with the reloaded model, ready for evaluation."""
    path = f"{get_bundle_path(model_dir, bundle.run_id)}/model"
    bundle.pipeline.save(path)
    return replace(bundle, pipeline=PipelineModel.load(path))


def finalize_bundle(spark: SparkSession, bundle: ModelBundle, model_dir: str) -> None:
    """Write the scaler, column order and metrics for a saved model, and mark it as the latest in ``model_dir``."""
    run_metadata = {name: getattr(bundle, name) for name in _RUN_METADATA_FIELDS}
    manifest = {
        **run_metadata,
        "start_time": bundle.start_time.isoformat(),
        "scaler": asdict(bundle.scaler),
    }
    files.write_json(
        spark, f"{get_bundle_path(model_dir, bundle.run_id)}/{_DESCRIPTION}", manifest
    )
    files.write_json(spark, f"{model_dir}/{_LATEST}", {"run_id": bundle.run_id})


def has_bundle(spark: SparkSession, path: str) -> bool:
    """Return whether ``load_bundle`` will find a finalized bundle at the path."""
    return any(
        files.exists(spark, f"{path}/{name}") for name in (_DESCRIPTION, _LATEST)
    )


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load the bundle at ``path``, or the latest bundle if ``path`` is a model directory."""
    if files.exists(spark, f"{path}/{_LATEST}"):
        path = get_bundle_path(
            path, files.read_json(spark, f"{path}/{_LATEST}")["run_id"]
        )
    manifest = files.read_json(spark, f"{path}/{_DESCRIPTION}")
    return ModelBundle(
        pipeline=PipelineModel.load(f"{path}/model"),
        scaler=Scaler.from_dict(manifest["scaler"]),
        start_time=datetime.fromisoformat(manifest["start_time"]),
        **{name: manifest[name] for name in _RUN_METADATA_FIELDS},
    )


def save_baseline(spark: SparkSession, baseline: Baseline, path: str) -> None:
    """Save the baseline as JSON keyed by feature, with ``-Infinity`` and ``Infinity`` as the outer bin edges."""
    payload = {
        bins.feature: {
            "ordinal": bins.ordinal,
            "bin_edges": bins.edges,
            "bin_counts": bins.counts,
        }
        for bins in baseline
    }
    files.write_json(spark, path, payload)


def load_baseline(spark: SparkSession, path: str) -> Baseline:
    """Load a baseline. If the file has only ``bin_edges``, use its feature order and uniform bin counts."""
    return [
        FeatureBins(
            feature,
            entry.get("ordinal", position),
            tuple(map(float, entry["bin_edges"][1:-1])),
            tuple(entry.get("bin_counts", [1] * BINS)),
        )
        for position, (feature, entry) in enumerate(
            files.read_json(spark, path).items()
        )
    ]
