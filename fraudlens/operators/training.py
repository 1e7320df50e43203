"""Train the three candidate models with MLlib and bundle each fitted model with its scaler."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    ProbabilisticClassifier,
)
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.frames import create_small_df
from fraudlens.functions.columns import named
from fraudlens.operators.features import feature_columns
from fraudlens.operators.fitting.boosting import fit_gbt
from fraudlens.operators.fitting.network import fit_with_early_stopping
from fraudlens.operators.reports import FRAUD_WEIGHT
from fraudlens.operators.sampling import SEED, TRAIN, stratified_split
from fraudlens.operators.scaling import Scaler
from fraudlens.schemas import LABEL
from fraudlens.session import stage_as_parquet

# Each iteration runs one or more Spark jobs, so partitions should be large enough to amortise task overhead
# and small enough to stay cached.
MIN_ROWS_PER_TASK = 10_000
FEWEST_CELLS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000

# Far beyond any real z-score, yet small enough for dot products to stay finite.
MAX_INPUT_MAGNITUDE = 1e100

# The JVM does not JIT-compile generated methods larger than this.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_INPUTS = "_inputs"
_PROBABILITIES = "_probabilities"


def _set_internal_columns(
    classifier: ProbabilisticClassifier,
) -> ProbabilisticClassifier:
    """Set a classifier's internal column names to avoid collisions with the DataFrame being scored."""
    classifier.setLabelCol(LABEL).setFeaturesCol(_INPUTS).setPredictionCol("_class")
    return classifier.setRawPredictionCol("_margin").setProbabilityCol(_PROBABILITIES)


def _indexed_column_names(prefix: str, scaler: Scaler) -> list[str]:
    return [f"{prefix}{index}" for index in range(len(scaler.columns))]


def _build_assembler(names: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=names, outputCol=_INPUTS)


def _repartition_by_hash(
    rows: DataFrame, size: int, min_rows_per_task: int, *order: str
) -> DataFrame:
    num_partitions = max(
        math.isqrt(size // min_rows_per_task), math.ceil(size / MAX_ROWS_PER_TASK)
    )
    # Store the hash in a column: Spark re-evaluates secondary sort expressions on every comparison.
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    return (
        hashed.repartition(num_partitions, "_hash")
        .sortWithinPartitions(*order, "_hash")
        .drop("_hash")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Standardised training rows (the label and ``_z0``, ``_z1``, ...) with their scaler and class counts."""

    rows: DataFrame
    scaler: Scaler
    frauds: int
    legitimate: int

    @classmethod
    def of(cls, examples: DataFrame) -> "TrainingSet | None":
        """Standardise complete, labelled feature rows. Return None if a class is missing."""
        counts = dict(examples.groupBy(LABEL).count().collect())
        if counts.keys() != {0, 1}:
            return None
        scaler = Scaler.fit(examples, feature_columns(examples)).rounded()
        z_scores = scaler.standardise([named(name) for name in scaler.columns])
        return cls(
            examples.select(LABEL, *z_scores).toDF(
                LABEL, *_indexed_column_names("_z", scaler)
            ),
            scaler,
            counts[1],
            counts[0],
        )

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.frauds + self.legitimate

    def spread(self, rows: DataFrame, *order: str) -> DataFrame:
        """Repartition training rows deterministically, regardless of the cluster.

        Partition count and size grow with the square root of the row count, up to the maximum partition size.
        Within a partition, rows are sorted by the columns in ``order`` first.
        """
        return _repartition_by_hash(rows, self.size, MIN_ROWS_PER_TASK, *order)


def fit_logistic(
    training: TrainingSet, max_iterations: int = 1000, tolerance: float = 1e-10
) -> PipelineModel:
    """Fit logistic regression with class-balanced log loss and an L2 penalty of half the squared coefficients.

    MLlib averages the loss over weights that sum to the row count, so ``regParam`` is 1 / rows.
    The tolerance is tight because the merchant columns are nearly collinear.
    """
    class_size = F.when(F.col(LABEL) == 1, training.frauds).otherwise(
        training.legitimate
    )
    assembler = _build_assembler(_indexed_column_names("_z", training.scaler))
    weighted_rows = training.spread(training.rows).withColumn(
        "_weight", training.size / 2 / class_size
    )
    regression = LogisticRegression(
        maxIter=max_iterations,
        tol=tolerance,
        regParam=1 / training.size,
        standardization=False,
        weightCol="_weight",
    )
    return PipelineModel(
        [
            assembler,
            _set_internal_columns(regression).fit(assembler.transform(weighted_rows)),
        ]
    )


def _fit_bucketizer(training: TrainingSet, bins_per_class: int) -> Bucketizer:
    """Build a bucketizer from per-class quantiles so the minority class's value range is also finely binned."""
    input_cols = _indexed_column_names("_z", training.scaler)
    probabilities = F.lit(
        [step / bins_per_class for step in range(1, bins_per_class + 1)]
    )
    quantile_aggs = [
        F.percentile_approx(name, probabilities, 1000).alias(name)
        for name in input_cols
    ]
    class_quantiles = (
        training.spread(training.rows).groupBy(LABEL).agg(*quantile_aggs).collect()
    )
    splits = [
        sorted({-math.inf, math.inf}.union(*(row[name] for row in class_quantiles)))
        for name in input_cols
    ]
    return Bucketizer(
        splitsArray=splits,
        inputCols=input_cols,
        outputCols=_indexed_column_names("_bin", training.scaler),
    )


def fit_boosted_trees(
    training: TrainingSet,
    trees: int = 200,
    depth: int = 5,
    learning_rate: float = 0.1,
    fraud_weight: float = FRAUD_WEIGHT,
    bins_per_class: int = 16,
    min_leaf_rows: int = 100,
) -> PipelineModel:
    """Fit gradient-boosted trees with log loss, weighting fraud rows by ``fraud_weight``.

    Trees split only on bin indexes, so rows with the same label and bins are aggregated into one cell with a count.
    Each leaf needs ``min_leaf_rows`` rows regardless of dataset size, to avoid overfitting the upweighted fraud rows.
    """
    bucketizer = _fit_bucketizer(training, bins_per_class)
    # Strip the categorical metadata from the bin indexes, or trees would split them as unordered sets.
    rank_cols = _indexed_column_names("_rank", training.scaler)
    rank_sql = ", ".join(
        f"{bin_col} + 0 AS {rank_col}"
        for bin_col, rank_col in zip(bucketizer.getOutputCols(), rank_cols)
    )
    binning_stages = [
        bucketizer,
        SQLTransformer(statement=f"SELECT *, {rank_sql} FROM __THIS__"),
    ]
    booster = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        minInstancesPerNode=min_leaf_rows,
    )
    cell_counts = (
        bucketizer.transform(training.rows)
        .groupBy(LABEL, *bucketizer.getOutputCols())
        .count()
    )
    cells = stage_as_parquet(
        cell_counts.select(LABEL, "count", *bucketizer.getOutputCols()), "cells"
    )
    partitioned = _repartition_by_hash(cells, cells.count(), FEWEST_CELLS_PER_TASK)
    bins_per_feature = [len(splits) - 1 for splits in bucketizer.getSplitsArray()]
    return PipelineModel(
        [
            *binning_stages,
            _build_assembler(rank_cols),
            fit_gbt(
                _set_internal_columns(booster),
                partitioned,
                bins_per_feature,
                fraud_weight,
            ),
        ]
    )


def fit_neural_net(
    training: TrainingSet,
    hidden_layers: Sequence[int] = (64, 32),
    max_iterations: int = 300,
    iterations_per_check: int = 10,
    tolerance: float = 1e-4,
) -> PipelineModel:
    """Fit a neural network without class weights, stopping early when loss on a 10% holdout stops improving.

    Training runs in short rounds, each warm-started from the previous round's weights. The best round's
    weights are kept.
    """
    input_cols = _indexed_column_names("_z", training.scaler)
    split = stage_as_parquet(
        stratified_split(training.rows, Fraction(1, 10)), "held-back", _CODEGEN_CONF
    )
    rows = training.spread(split, "split_name").select(
        (F.col("split_name") == TRAIN).alias("fitted"), LABEL, *input_cols
    )
    network = MultilayerPerceptronClassifier(
        layers=[len(input_cols), *hidden_layers, 2], maxIter=max_iterations, seed=SEED
    )
    model = fit_with_early_stopping(
        _set_internal_columns(network), rows, iterations_per_check, tolerance
    )
    return PipelineModel([_build_assembler(input_cols), model])


Trainer = Callable[[TrainingSet], PipelineModel]

TRAINERS: Mapping[str, Trainer] = {
    "logistic_regression": fit_logistic,
    "boosted_trees": fit_boosted_trees,
    "neural_net": fit_neural_net,
}


@dataclass(frozen=True)
class ModelBundle:
    """A fitted model with its scaler, column order and training run metadata."""

    pipeline: PipelineModel
    scaler: Scaler
    model_type: str
    run_id: str
    start_time: datetime
    train_rows: int
    val_rows: int = 0
    metrics: Mapping[str, float] = field(default_factory=dict)

    def predict(
        self, rows: DataFrame, values: Sequence[Column], output_col: str
    ) -> DataFrame:
        """Add the fraud probability as ``output_col``. Callers must mask rows with null feature values."""
        clipped_inputs = {
            name: F.greatest(
                F.least(z_score, F.lit(MAX_INPUT_MAGNITUDE)),
                F.lit(-MAX_INPUT_MAGNITUDE),
            )
            for name, z_score in zip(
                _indexed_column_names("_z", self.scaler),
                self.scaler.standardise(values),
            )
        }
        probability = vector_to_array(F.col(_PROBABILITIES))[1].alias(output_col)
        return self.pipeline.transform(rows.withColumns(clipped_inputs)).select(
            *map(named, rows.columns), probability
        )


def logistic_terms(examples: DataFrame) -> DataFrame:
    """Fit the logistic model on all examples and return one row per term, or no rows if a class is missing."""
    schema = (
        "term string, feature_mean double, feature_scale double, coefficient double"
    )
    terms = []
    if training := TrainingSet.of(examples):
        model = fit_logistic(training).stages[-1]
        scaler = training.scaler
        terms = [
            *zip(
                scaler.columns,
                scaler.means,
                scaler.scales,
                map(float, model.coefficients),
            )
        ]
        terms.append(("intercept", None, None, model.intercept))
    return create_small_df(examples.sparkSession, schema, terms).withColumn(
        "odds_ratio", F.exp("coefficient")
    )
