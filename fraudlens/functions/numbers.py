"""Numeric expressions that return null instead of NaN, infinity or an error."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, exponent and surrounding spaces. Spark's cast is more permissive:
# it also accepts "1d", "0x1p3" and "inf".
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity, and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null.

    Modulo infinity preserves finite numbers and turns the rest into NaN. Unlike ``when``, it
    references the value only once, so an expensive upstream parse is not evaluated twice.
    """
    return F.nanvl(value % math.inf, F.lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; null if it is invalid or not finite."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def round_to(value: Column, decimals: int) -> Column:
    """Round a double in floating point, avoiding the per-row BigDecimal allocation of Spark's ``round``.

    Values too large to have that many decimals are unchanged, and negative zero becomes zero.
    """
    factor = 10.0**decimals
    return F.when(
        F.abs(value) < 2.0**52 / factor, F.rint(value * factor) / factor + 0.0
    ).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def bin_index(
    value: Column, edges: Sequence[float], closed_right: bool = False
) -> Column:
    """Return the number of ascending bin edges at or below the value (strictly below if ``closed_right``).

    Duplicate edges are allowed and produce an empty bin. Null input returns null.
    """
    bin_expr = F.when(value.isNull(), F.lit(None).cast("int"))
    for index, edge in enumerate(edges):
        bin_expr = bin_expr.when(value <= edge if closed_right else value < edge, index)
    return bin_expr.otherwise(len(edges))


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements at or below the value by binary search in a sorted array of up to ``max_length`` items."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(max_length.bit_length()))]),
        F.lit(0),
        advance,
    )


def seeded_hash(seed: int | str, *columns: Column) -> Column:
    """Return a null-aware 64-bit hash of the columns. Spark's hash skips nulls, so (null, 1) and (1, null) collide."""
    return F.xxhash64(F.xxhash64(F.lit(str(seed))), *columns, *map(F.isnull, columns))


def deterministic_uniform(seed: int | str, *key_columns: Column) -> Column:
    """Return a pseudo-random number strictly between 0 and 1 that depends only on the seed and key columns.

    Unlike ``rand``, it is stable across repartitioning and task retries.
    """
    return (F.shiftrightunsigned(seeded_hash(seed, *key_columns), 12) + 0.5) / 2.0**52
