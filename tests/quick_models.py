"""Fast trainers for testing training workflows rather than model quality."""

from dataclasses import replace
from functools import partial

from pyspark.sql import functions as F

from fraudlens.operators.training import fit_boosted_trees, fit_logistic, fit_neural_net

QUICK_TRAINERS = {
    "logistic_regression": partial(fit_logistic, max_iterations=10),
    "boosted_trees": partial(fit_boosted_trees, trees=2),
    "neural_net": partial(fit_neural_net, max_iterations=5),
}


def select_trainer(model_type: str) -> dict:
    """Return a mapping containing only the quick trainer for ``model_type``."""
    return {model_type: QUICK_TRAINERS[model_type]}


def contrary_trainer(training):
    """Fit a model on inverted labels so that it ranks worse than chance."""
    inverted_training = replace(
        training, rows=training.rows.withColumn("is_fraud", 1 - F.col("is_fraud"))
    )
    return fit_boosted_trees(inverted_training, trees=1, fraud_weight=1)


def broken_trainer(_):
    """Raise an error to simulate a training failure."""
    raise RuntimeError("The cluster went away")
