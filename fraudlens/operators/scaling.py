"""Feature standardisation with statistics that are fitted once and then reused."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import named


def _moments(value: Column, min_value: float, max_value: float) -> Column:
    """Compute the mean and population standard deviation, using a scale of 1 for constant columns.

    Constant columns are detected by their range, because a computed deviation may not be exactly 0. Values
    are divided by a power of two near the largest magnitude, so that squares neither overflow nor underflow.
    """
    if min_value == max_value:
        return F.array(F.min(value), F.lit(1.0))
    scale_factor = 2.0 ** (math.frexp(max(-min_value, max_value))[1] - 1)
    return F.array(
        F.avg(value / scale_factor) * scale_factor,
        F.stddev_pop(value / scale_factor) * scale_factor,
    )


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding ordered columns with their means and population standard deviations.

    MLlib's scaler uses the sample standard deviation and always outputs zero for a column that was
    constant at fit time. Here such a column gets a scale of 1, so later changes remain visible.
    """

    columns: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler | None":
        """Fit a scaler on rows that have no missing values. Return None if the input is empty."""
        values = [named(name).cast("double") for name in columns]
        ranges = df.agg(
            *[F.array(F.min(value), F.max(value)) for value in values]
        ).first()
        if [None, None] in ranges:
            return None
        means, scales = zip(
            *df.agg(
                *[_moments(value, *bounds) for value, bounds in zip(values, ranges)]
            ).first()
        )
        return cls(tuple(columns), means, scales)

    @classmethod
    def from_dict(cls, data: Mapping[str, Sequence]) -> "Scaler":
        """Deserialise a scaler from the output of ``dataclasses.asdict``."""
        return cls(tuple(data["columns"]), tuple(data["means"]), tuple(data["scales"]))

    def rounded(self, digits: int = 11) -> "Scaler":
        """Return a copy rounded to ``digits`` significant digits, since trailing digits depend on summation order."""
        means, scales = (
            [float(f"{value:.{digits}g}") for value in values]
            for values in (self.means, self.scales)
        )
        return Scaler(self.columns, tuple(means), tuple(scales))

    def standardise(self, values: Sequence[Column]) -> list[Column]:
        """Return the z-scores of ``values``, which must follow this scaler's column order."""
        return [
            (value - mean) / scale
            for value, mean, scale in zip(values, self.means, self.scales, strict=True)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each of this scaler's columns with its z-score."""
        return df.withColumns(
            dict(
                zip(
                    self.columns,
                    self.standardise([named(name) for name in self.columns]),
                )
            )
        )
