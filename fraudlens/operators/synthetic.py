"""Generate labelled synthetic card transactions at any scale, for use before real data is available."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.numbers import round_to, deterministic_uniform
from fraudlens.operators.sampling import SEED, weighted_choice
from fraudlens.schemas import LABEL


@dataclass(frozen=True)
class ClassProfile:
    """Distribution parameters for the features that differ between fraudulent and legitimate purchases."""

    amount_mu: float
    amount_sigma: float
    hour_weights: Mapping[int, float]
    mean_purchases_last_hour: float
    mean_distance_km: float


# Population parameters: fraud is rare and skews to larger amounts, night hours, higher velocity and longer distances.
FRAUD_RATE = 0.02
UNIFORM_HOUR_WEIGHTS = dict.fromkeys(range(24), 1)
NIGHT_HOUR_WEIGHTS = (
    UNIFORM_HOUR_WEIGHTS | dict.fromkeys(range(6), 3) | dict.fromkeys((22, 23), 2.5)
)
LEGITIMATE_PROFILE = ClassProfile(
    3.5, 1.0, UNIFORM_HOUR_WEIGHTS, mean_purchases_last_hour=0.3, mean_distance_km=15
)
FRAUD_PROFILE = ClassProfile(
    5.5, 1.2, NIGHT_HOUR_WEIGHTS, mean_purchases_last_hour=4, mean_distance_km=400
)
MERCHANT_SHARES = {
    "grocery": 0.30,
    "electronics": 0.10,
    "travel": 0.05,
    "gas": 0.20,
    "restaurant": 0.20,
    "online": 0.15,
}
MAX_CARD_AGE_DAYS = 3649

ROWS_PER_TASK = 5_000_000
_DRAWS = (
    "label",
    "radius",
    "angle",
    "hour",
    "merchant",
    "purchases",
    "distance",
    "age",
)


def _poisson_weights(mean: float) -> dict[int, float]:
    """Return Poisson probabilities, truncated where the tail falls below the resolution of a uniform draw."""
    weights = {0: math.exp(-mean)}
    while (count := len(weights)) <= mean or weights[count - 1] > 2.0**-53:
        weights[count] = weights[count - 1] * mean / count
    return weights


def _weighted_choice_by_lookup(
    draw: Column, weights: Mapping[str | int, float]
) -> Column:
    """Make a weighted choice with a single array lookup. Weights must be small multiples of a common unit."""
    common_denominator = math.lcm(
        *[Fraction(str(weight)).denominator for weight in weights.values()]
    )
    lookup_table = [
        value
        for value, weight in weights.items()
        for _ in range(round(weight * common_denominator))
    ]
    return F.get(F.lit(lookup_table), (draw * len(lookup_table)).cast("int"))


def _sample_purchase_columns(profile: ClassProfile) -> dict[str, Column]:
    """Convert uniform draws into one class's feature columns using Box-Muller and inverse transform sampling."""
    normal = F.sqrt(F.log("radius") * -2) * F.cos(F.col("angle") * math.tau)
    purchase_weights = _poisson_weights(profile.mean_purchases_last_hour)
    return {
        "amount": F.exp(normal * profile.amount_sigma + profile.amount_mu),
        "hour_of_day": _weighted_choice_by_lookup(
            F.col("hour"), profile.hour_weights
        ).cast("bigint"),
        "txn_count_last_hour": weighted_choice(
            F.col("purchases"), purchase_weights
        ).cast("bigint"),
        "distance_from_home_km": F.log("distance") * -profile.mean_distance_km,
    }


def synthetic_transactions(
    spark: SparkSession, num_rows: int, seed: int = SEED
) -> DataFrame:
    """Generate ``num_rows`` transactions in random order. Each depends only on the seed and its index.

    Only the indexes are sorted; the other columns are generated afterwards to keep them out of the shuffle.
    """
    index = F.col("id")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / ROWS_PER_TASK)
    )
    indexes = spark.range(num_rows, numPartitions=num_partitions).orderBy(
        deterministic_uniform(f"{seed}:order", index), index
    )
    draws = indexes.withColumns(
        {name: deterministic_uniform(f"{seed}:{name}", index) for name in _DRAWS}
    )

    is_fraud = F.col("label") < FRAUD_RATE
    legitimate = _sample_purchase_columns(LEGITIMATE_PROFILE)
    fraudulent = _sample_purchase_columns(FRAUD_PROFILE)
    feature_exprs = {
        name: F.when(is_fraud, fraudulent[name]).otherwise(legitimate[name])
        for name in legitimate
    }
    return draws.withColumns(feature_exprs).select(
        F.format_string("txn_%08d", index).alias("transaction_id"),
        round_to(F.col("amount"), 2).alias("amount"),
        "hour_of_day",
        _weighted_choice_by_lookup(F.col("merchant"), MERCHANT_SHARES).alias(
            "merchant_category"
        ),
        "txn_count_last_hour",
        round_to(F.col("distance_from_home_km"), 1).alias("distance_from_home_km"),
        F.ceil(F.col("age") * MAX_CARD_AGE_DAYS).alias("card_age_days"),
        is_fraud.cast("bigint").alias(LABEL),
    )
