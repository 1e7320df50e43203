"""Models as DataFrame transformations, and batch scoring helpers."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import named
from fraudlens.operators.features import feature_columns, is_complete
from fraudlens.operators.scaling import Scaler

STABLE, CANARY = "stable", "canary"
VARIANTS = (STABLE, CANARY)
CANARY_PERCENT = 20

SCORE = "fraud_probability"
FRAUD_THRESHOLD = 0.5
LOGGED_SCORE_DECIMALS = 6


class Model(Protocol):
    """Interface for models that predict a fraud probability from unscaled feature values."""

    scaler: Scaler

    def predict(
        self, df: DataFrame, values: Sequence[Column], output_col: str
    ) -> DataFrame:
        """Add the fraud probability as ``output_col``. ``values`` must follow the order of ``scaler.columns``."""


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression model with explicit coefficients, scored as a single column expression with no join."""

    scaler: Scaler
    coefficients: tuple[float, ...]
    intercept: float

    def predict(
        self, df: DataFrame, values: Sequence[Column], output_col: str
    ) -> DataFrame:
        """Add the fraud probability as ``output_col``. ``values`` must follow the order of ``scaler.columns``."""
        slopes = [
            coefficient / scale
            for coefficient, scale in zip(
                self.coefficients, self.scaler.scales, strict=True
            )
        ]
        # Rescale terms before summing to avoid overflow; two huge terms of opposite sign would
        # otherwise give inf - inf = NaN. Scaling by a power of two loses no precision.
        scale_factor = 2.0 ** math.frexp(sum(map(abs, slopes)))[1]
        terms = [
            (value - mean) * (slope / scale_factor)
            for value, mean, slope in zip(values, self.scaler.means, slopes)
        ]
        log_odds = sum(terms, F.lit(0.0)) * scale_factor + self.intercept
        return df.withColumn(output_col, 1 / (1 + F.exp(-log_odds)))


def is_flagged(score_col: str = SCORE, threshold: float = FRAUD_THRESHOLD) -> Column:
    """Return whether the score is at or above the fraud threshold."""
    return F.col(score_col) >= threshold


def align_features(model: Model, available_cols: Collection[str]) -> list[Column]:
    """Return the feature columns in the model's order, substituting 0 for missing columns."""
    return [
        named(name) if name in available_cols else F.lit(0.0)
        for name in model.scaler.columns
    ]


def score_features(
    features: DataFrame, model: Model, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Add ``fraud_probability`` and ``predicted_fraud`` to a feature table; both are null for incomplete rows."""
    scored = model.predict(
        features, align_features(model, feature_columns(features)), SCORE
    )
    scored = scored.withColumn(SCORE, F.when(is_complete(features), F.col(SCORE)))
    return scored.withColumn("predicted_fraud", is_flagged(threshold=threshold))


def score_with_models(examples: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score complete feature rows with all models in one pass, returning a row per input row and ``model_variant``."""
    scored, predictions = examples, []
    for index, (variant, model) in enumerate(models.items()):
        scored = model.predict(
            scored, align_features(model, feature_columns(examples)), f"_score_{index}"
        )
        predictions.append(
            F.struct(
                F.lit(variant).alias("model_variant"),
                F.col(f"_score_{index}").alias(SCORE),
            )
        )
    return scored.select(*map(named, examples.columns), F.inline(F.array(*predictions)))
