"""Test that histogram-based boosted trees match those MLlib fits on individual rows."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier

from fraudlens.operators import training
from fraudlens.operators.fitting import boosting
from fraudlens.operators.reports import fixed_weight
from fraudlens.operators.scaling import Scaler


@pytest.fixture
def examples(table):
    """Build a synthetic training set with low-cardinality features, so many rows share all their bins."""
    rng = np.random.default_rng(1)
    features = rng.integers(0, [14, 12, 9, 2], (3000, 4)).astype(float)
    labels = (features @ [1, -1, 1, 3] + rng.normal(0, 5, 3000) > 16).astype(int)
    df = table(
        "is_fraud bigint, _z0 double, _z1 double, _z2 double, _z3 double",
        zip(labels, *features.T),
    )
    fraud_count = int(labels.sum())
    return training.TrainingSet(
        df,
        Scaler(tuple("abcd"), (0.0,) * 4, (1.0,) * 4),
        fraud_count,
        3000 - fraud_count,
    )


def test_trees_match_mllib_across_tasks_caches_and_checkpoints(examples, monkeypatch):
    monkeypatch.setattr(training, "FEWEST_CELLS_PER_TASK", 200)
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 4)
    *feature_stages, model = training.fit_boosted_trees(examples, trees=7).stages

    vectors_df = (
        PipelineModel(feature_stages)
        .transform(examples.rows.coalesce(1))
        .withColumn("weight", fixed_weight())
    )
    column_params = {
        "featuresCol": model.getFeaturesCol(),
        "labelCol": "is_fraud",
        "weightCol": "weight",
    }
    mllib_model = GBTClassifier(
        maxIter=7, maxDepth=5, maxBins=33, minInstancesPerNode=100, **column_params
    ).fit(vectors_df)
    scores = (
        mllib_model.transform(model.transform(vectors_df))
        .select(model.getProbabilityCol(), "probability")
        .collect()
    )
    np.testing.assert_allclose(
        [actual[1] for actual, _ in scores],
        [expected[1] for _, expected in scores],
        atol=1e-12,
    )
    np.testing.assert_allclose(
        model.featureImportances.toArray(),
        mllib_model.featureImportances.toArray(),
        atol=1e-12,
    )


def test_each_tree_level_runs_in_one_stage_without_shuffle(spark, examples):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_executed_stages(num_trees):
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"{num_trees}-trees")
        try:
            training.fit_boosted_trees(examples, trees=num_trees, depth=3)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(
            info.numCompletedTasks > 0
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )

    assert count_executed_stages(4) - count_executed_stages(1) <= 3 * 3
