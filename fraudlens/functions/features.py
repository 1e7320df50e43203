"""Column expressions for the model's features. Flags are 0 or 1, and default to 0 for missing input."""

import math
import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.functions.columns import named
from fraudlens.functions.numbers import finite_or_null, round_to
from fraudlens.schemas import MERCHANT_PREFIX

# Risk flag thresholds.
NIGHT_STARTS_AT_HOUR = 22
NIGHT_ENDS_AT_HOUR = 6
HIGH_VELOCITY_PURCHASES = 3
FAR_FROM_HOME_KM = 100
NEW_CARD_DAYS = 30

# Order of precedence when decoding one-hot merchant columns back into a category.
DECODING_ORDER = ("grocery", "electronics", "travel", "gas", "restaurant", "online")

# Mathematically equal values, such as the sines of hours 2 and 10, compare equal at this precision.
FEATURE_DECIMALS = 9


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def amount_log(amount: Column) -> Column:
    """Return ln(1 + amount) to compress the long tail of amounts; null for amounts of -1 and below."""
    return F.log1p(finite_or_null(amount))


def encode_cyclical_hour(hour: Column, period: int = 24) -> tuple[Column, Column]:
    """Encode the hour as a sine and cosine pair, so that hours 23 and 0 are adjacent."""
    angle = hour * math.tau / period
    return round_to(F.sin(angle), FEATURE_DECIMALS), round_to(
        F.cos(angle), FEATURE_DECIMALS
    )


def is_night(hour: Column) -> Column:
    """Flag hours from 22:00 (inclusive) to 06:00 (exclusive)."""
    return _flag((hour < NIGHT_ENDS_AT_HOUR) | (hour >= NIGHT_STARTS_AT_HOUR))


def high_velocity(purchases_last_hour: Column) -> Column:
    """Flag three or more purchases in the last hour."""
    return _flag(purchases_last_hour >= HIGH_VELOCITY_PURCHASES)


def far_from_home(distance_km: Column) -> Column:
    """Flag distances over 100 km."""
    return _flag(finite_or_null(distance_km) > FAR_FROM_HOME_KM)


def new_card(age_days: Column) -> Column:
    """Flag cards less than 30 days old."""
    return _flag(age_days < NEW_CARD_DAYS)


def merchant_column_names(categories: Sequence[str]) -> list[str]:
    """Return the one-hot column name for each category.

    Spark column names are case-insensitive, so categories with uppercase letters get a checksum suffix.
    So does ``category``, which would otherwise collide with the raw column.
    """

    def checksum_suffix(name: str) -> str:
        return (
            ""
            if name == name.lower() != "category"
            else f"_{zlib.crc32(name.encode()):08x}"
        )

    return [MERCHANT_PREFIX + name + checksum_suffix(name) for name in categories]


def one_hot_encode_merchant(
    category: Column, categories: Sequence[str]
) -> list[Column]:
    """Return one aliased 0/1 column per category. Null and unknown categories encode as all zeros."""
    return [
        _flag(category == name).alias(column)
        for name, column in zip(categories, merchant_column_names(categories))
    ]


def decode_merchant(order: Sequence[str] = DECODING_ORDER) -> Column:
    """Return the first category whose one-hot column is 1, or ``unknown`` if there is none."""
    return F.coalesce(
        *[F.when(named(MERCHANT_PREFIX + name) == 1, name) for name in order],
        F.lit("unknown"),
    )
