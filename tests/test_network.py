"""Block-based network training matches MLlib's row-based training."""

import pickle
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler

from fraudlens.operators.fitting import blocks
from fraudlens.operators.fitting.descent import Point, minimize_lbfgs
from fraudlens.operators.fitting.network import (
    ROWS_PER_CHUNK,
    ROWS_PER_STACK,
    _build_block,
    _sum_training_loss_and_gradient,
    _unpack_layers,
    _iter_chunks,
    fit_with_early_stopping,
)
from fraudlens.session import checkpoint_dataframe


def test_weights_match_mllib_and_ignore_validation_rows(table, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 256)
    rng = np.random.default_rng(2)
    a, b, noise = rng.normal(size=(3, 1000))
    columns = (np.arange(1000) < 900).tolist(), (a * b + noise > 1).astype(int), a, b
    df = checkpoint_dataframe(
        table(
            "fitted boolean, label bigint, a double, b double", zip(*columns)
        ).coalesce(2)
    )
    classifier = MultilayerPerceptronClassifier(layers=[2, 8, 4, 2], maxIter=10, seed=1)

    model = fit_with_early_stopping(
        classifier, df, iterations_per_check=10, tolerance=0
    )
    expected = classifier.fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
            df.filter("fitted")
        )
    )
    np.testing.assert_allclose(
        model.weights.toArray(), expected.weights.toArray(), atol=1e-6
    )


def test_lbfgs_converges_without_duplicate_evaluations():
    evaluated_points = []

    def rosenbrock(weights):
        x, y = weights
        evaluated_points.append((x, y))
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return Point(weights, (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient)

    assert minimize_lbfgs(
        rosenbrock, rosenbrock(np.array([-1.2, 1.0])), 100
    ).weights == pytest.approx([1, 1])
    assert len(evaluated_points) == len(set(evaluated_points))


def test_training_pass_reuses_buffers():
    sizes = [16, 64, 32, 2]
    rng = np.random.default_rng(3)
    num_rows = 3 * ROWS_PER_CHUNK
    weights = rng.normal(size=17 * 64 + 65 * 32 + 33 * 2)
    block = _build_block(
        np.full(num_rows, True),
        rng.integers(0, 2, num_rows),
        *rng.normal(size=(16, num_rows)),
    )
    tracemalloc.start()
    try:
        _sum_training_loss_and_gradient(sizes, weights, [block])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        peak_bytes
        < 1.25 * (sum(sizes) + max(sizes)) * ROWS_PER_CHUNK * 8
        + num_rows * sizes[0] * 8
    )


def test_blocks_are_lossless_and_store_low_cardinality_columns_in_one_byte_per_row():
    rng, num_rows = np.random.default_rng(4), 20_000
    inputs = np.stack(
        [
            rng.normal(size=cardinality)[np.arange(num_rows) % cardinality]
            for cardinality in (1, 2, 256, 257, num_rows)
        ]
    )
    is_train = rng.random(num_rows) < 0.5
    labels = rng.integers(0, 2, num_rows)
    block = _build_block(is_train, labels, *inputs)
    assert len(pickle.dumps(block)) < 21 * num_rows
    for examples, mask in zip(block, (is_train, ~is_train)):
        values, signs = map(np.hstack, zip(*_iter_chunks([examples])))
        np.testing.assert_array_equal(values, inputs[:, mask])
        np.testing.assert_array_equal(signs > 0, labels[mask])


@pytest.mark.parametrize("sizes", [[3, 2], [3, 1, 2], [3, 5, 4, 2]])
@pytest.mark.parametrize("scale", [1, 300])
def test_loss_and_gradient_match_reference_with_and_without_sigmoid_saturation(
    sizes, scale
):
    rng = np.random.default_rng(5)
    num_rows = ROWS_PER_CHUNK + ROWS_PER_STACK
    inputs = rng.normal(size=(3, num_rows)) * scale
    labels = rng.integers(0, 2, num_rows)
    weights = rng.normal(
        size=sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes))
    )

    def mean_loss(weights):
        activations = inputs.T
        for layer in _unpack_layers(weights, sizes):
            logits = activations @ layer[:-1] + layer[-1]
            activations = np.exp(-np.logaddexp(0, -logits))
        return np.mean(np.logaddexp(*logits.T) - logits[np.arange(num_rows), labels])

    numerical_gradient = [
        (mean_loss(weights + step) - mean_loss(weights - step)) / 2e-7
        for step in 1e-7 * np.eye(len(weights))
    ]
    num_stacks, loss, *gradient = _sum_training_loss_and_gradient(
        sizes, weights, [_build_block(np.full(num_rows, True), labels, *inputs)]
    )
    assert loss / num_stacks == pytest.approx(mean_loss(weights), rel=1e-12)
    np.testing.assert_allclose(
        np.array(gradient) / num_stacks, numerical_gradient, atol=1e-7 * scale
    )
