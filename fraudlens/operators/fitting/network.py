"""Train a sigmoid multilayer perceptron on blocks with early stopping, using MLlib's initial weights and loss."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.fitting.blocks import to_block_rdd, sum_partitions
from fraudlens.operators.fitting.descent import Point, minimize_lbfgs

# As in MLlib, the loss is averaged over stacks of rows. A partition's last stack has full weight even if partial.
ROWS_PER_STACK = 128
# Small enough for all layer activations to fit in the CPU cache. Avoid powers of two, which would cause
# cache conflict misses.
ROWS_PER_CHUNK = 7 * ROWS_PER_STACK
CACHE_LINE_BYTES = 64
MAX_VALIDATION_LOSS = -math.log(1e-15)

# Either a feature's raw values, or a dictionary of its distinct values and a one-byte code per row.
EncodedColumn = tuple[np.ndarray, np.ndarray | None]
# Feature columns and -1/+1 labels. A block holds the training examples and the validation examples.
Examples = tuple[list[EncodedColumn], np.ndarray]
Block = tuple[Examples, Examples]
# One row of weights per input, followed by a row of biases.
Layer = np.ndarray


def _encode_column(column: np.ndarray) -> EncodedColumn:
    """Dictionary-encode a low-cardinality column.

    Every pass transfers all cached blocks to Python, so a flag should not take eight bytes per row.
    """
    values, codes = np.unique(column, return_inverse=True)
    return (values, codes.astype(np.uint8)) if len(values) <= 256 else (column, None)


def _build_block(
    is_fitted: np.ndarray, labels: np.ndarray, *columns: np.ndarray
) -> Block:
    signs = (2 * labels - 1).astype(np.int8)
    return tuple(
        ([_encode_column(column[mask]) for column in columns], signs[mask])
        for mask in (is_fitted, ~is_fitted)
    )


def _iter_chunks(
    examples: Iterable[Examples],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for columns, signs in examples:
        inputs = np.empty((len(columns), len(signs)))
        for feature, (values, codes) in zip(inputs, columns):
            feature[:] = values if codes is None else values.take(codes)
        for start in range(0, len(signs), ROWS_PER_CHUNK):
            yield inputs[:, start : start + ROWS_PER_CHUNK], signs[
                start : start + ROWS_PER_CHUNK
            ]


def _unpack_layers(weights: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """Split a flat weight vector in MLlib's layout into per-layer views."""
    offsets = np.cumsum([(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)])
    return [
        segment.reshape(-1, fan_out)
        for segment, fan_out in zip(np.split(weights, offsets), sizes[1:])
    ]


def _aligned_ones(rows: int, columns: int) -> np.ndarray:
    """Allocate a cache-line-aligned array of ones. With NumPy's default alignment, SIMD loads can span two lines."""
    buffer = np.ones(rows * columns + CACHE_LINE_BYTES)
    offset = -buffer.ctypes.data % CACHE_LINE_BYTES // buffer.itemsize
    return buffer[offset : offset + rows * columns].reshape(rows, columns)


def _to_tanh_layers(weights: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """Convert sigmoid weights to an equivalent tanh network whose single output is half the log odds.

    Since sigmoid(z) = (1 + tanh(z / 2)) / 2, folding the constants into the weights makes activation one operation.
    """
    *hidden_layers, output_layer = _unpack_layers(weights, sizes)
    layers = [layer / 2 for layer in (*hidden_layers, np.diff(output_layer))]
    for layer in layers[1:]:
        layer[:-1] /= 2
        layer[-1] += layer[:-1].sum(axis=0)
    return layers


def _to_sigmoid_gradient(gradients: Sequence[Layer]) -> np.ndarray:
    """Convert gradients for the layers from ``_to_tanh_layers`` to a gradient with respect to MLlib's weights."""
    rescaled = [
        np.vstack([(gradient[:-1] + gradient[-1]) / 2, gradient[-1]])
        for gradient in gradients[1:]
    ]
    *hidden_gradients, output_gradient = gradients[0], *rescaled
    return np.concatenate([*hidden_gradients, output_gradient * [-1, 1]], axis=None) / 2


def _forward(
    layers: Sequence[Layer], examples: Iterable[Examples]
) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Run the forward pass, yielding each chunk's tanh layer inputs, labels and per-row log losses.

    Each layer input ends in a row of ones, so one matrix product applies both weights and biases.
    The activation buffers are reused, so the next chunk overwrites them.
    """
    output_weights = -2 * layers[-1][:, 0]
    activations = []
    for inputs, signs in _iter_chunks(examples):
        if not activations or activations[0].shape[1] != len(signs):
            activations = [_aligned_ones(len(layer), len(signs)) for layer in layers]
        activations[0][:-1] = inputs
        for layer, (layer_input, layer_output) in zip(layers, pairwise(activations)):
            units = np.matmul(layer.T, layer_input, out=layer_output[:-1])
            np.tanh(units, out=units)
        neg_margins = signs * (output_weights @ activations[-1])
        # Unlike logaddexp, these functions are SIMD-vectorized.
        yield activations, signs, np.maximum(neg_margins, 0) + np.log1p(
            np.exp(-np.abs(neg_margins))
        )


def _backward(
    layers: Sequence[Layer], examples: Iterable[Examples]
) -> tuple[int, float, list[Layer]]:
    """Backpropagate and return the stack count, the summed stack loss and its gradient for each tanh layer."""
    num_stacks = 0
    loss = 0.0
    gradients = [np.zeros_like(layer) for layer in layers]
    scratch = _aligned_ones(max(map(len, layers)) - 1, ROWS_PER_CHUNK).ravel()
    for activations, signs, losses in _forward(layers, examples):
        row_weights = np.full(len(signs), 1 / ROWS_PER_STACK)
        if remainder := len(signs) % ROWS_PER_STACK:
            row_weights[-remainder:] = 1 / remainder
        num_stacks += math.ceil(len(signs) / ROWS_PER_STACK)
        loss += row_weights @ losses
        deltas = (2 * row_weights * signs * np.expm1(-losses))[np.newaxis]
        for index in reversed(range(len(layers))):
            gradients[index] += activations[index] @ deltas.T
            if index:
                # With a single output, only np.dot dispatches to BLAS.
                units = activations[index][:-1]
                matmul = np.matmul if len(deltas) > 1 else np.dot
                upstream_gradient = matmul(
                    layers[index][:-1],
                    deltas,
                    out=scratch[: units.size].reshape(units.shape),
                )
                deltas = np.subtract(1, np.square(units, out=units), out=units)
                deltas *= upstream_gradient
    return num_stacks, loss, gradients


def _sum_training_loss_and_gradient(
    sizes: Sequence[int], weights: np.ndarray, blocks: Iterable[Block]
) -> np.ndarray:
    """Return the stack count, the summed training loss and its gradient as one flat array."""
    num_stacks, loss, gradients = _backward(
        _to_tanh_layers(weights, sizes), (training for training, _ in blocks)
    )
    return np.r_[num_stacks, loss, _to_sigmoid_gradient(gradients)]


def _sum_validation_loss(
    sizes: Sequence[int], weights: np.ndarray, blocks: Iterable[Block]
) -> np.ndarray:
    """Return the number of validation rows and the sum of their losses."""
    sums = np.zeros(2)
    for _, signs, losses in _forward(
        _to_tanh_layers(weights, sizes), (validation for _, validation in blocks)
    ):
        sums += len(signs), np.minimum(losses, MAX_VALIDATION_LOSS).sum()
    return sums


def _to_mllib_model(
    spark: SparkSession,
    estimator: MultilayerPerceptronClassifier,
    weights: np.ndarray | None = None,
) -> MultilayerPerceptronClassificationModel:
    """Build a model from ``weights``, or the seeded initial weights. A zero-iteration fit leaves them unchanged."""
    inputs = array_to_vector(F.lit([0.0] * estimator.getLayers()[0])).alias(
        estimator.getFeaturesCol()
    )
    placeholder_df = spark.range(1, numPartitions=1).select(
        F.col("id").alias(estimator.getLabelCol()), inputs
    )
    weight_params = (
        {} if weights is None else {estimator.initialWeights: Vectors.dense(weights)}
    )
    return estimator.fit(placeholder_df, {estimator.maxIter: 0, **weight_params})


def fit_with_early_stopping(
    estimator: MultilayerPerceptronClassifier,
    df: DataFrame,
    iterations_per_check: int,
    tolerance: float,
) -> MultilayerPerceptronClassificationModel:
    """Fit a binary classifier with early stopping and return the model with the lowest validation loss.

    The layers, seed, iteration limit and column names come from ``estimator``. The columns of ``df`` are
    a flag (true for training, false for validation), the label, and the features.
    """
    spark = df.sparkSession
    sizes = estimator.getLayers()
    max_iter = estimator.getMaxIter()
    blocks = to_block_rdd(df, _build_block).persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def objective(weights: np.ndarray) -> Point:
        sums = sum_partitions(
            blocks, partial(_sum_training_loss_and_gradient, sizes, weights)
        )
        return Point(weights, sums[1] / sums[0], sums[2:] / sums[0])

    try:
        point = objective(_to_mllib_model(spark, estimator).weights.toArray())
        best_point, best_loss = point, math.inf
        for iteration in range(0, max_iter, iterations_per_check):
            point = minimize_lbfgs(
                objective, point, min(iterations_per_check, max_iter - iteration)
            )
            row_count, loss_sum = sum_partitions(
                blocks, partial(_sum_validation_loss, sizes, point.weights)
            )
            improvement = best_loss - loss_sum / row_count
            if improvement > 0:
                best_point, best_loss = point, loss_sum / row_count
            if improvement < tolerance:
                break
    finally:
        blocks.unpersist()
    return _to_mllib_model(spark, estimator, best_point.weights)
