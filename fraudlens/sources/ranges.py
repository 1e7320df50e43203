"""Range predicates over a batch's keys or timestamps, used for data skipping when scanning sorted files."""

from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from fraudlens.functions.times import MINUTE, period_index

MAX_RANGES = 64

# Above this many distinct keys or minutes, fall back to a single min/max range.
MAX_VALUES = 10_000

# Parquet skips whole pages, so small pages make lookups more selective.
SMALL_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

RangeValue = int | str


def _value_distance(lower: RangeValue, upper: RangeValue) -> int:
    return (
        -len(commonprefix([lower, upper])) if isinstance(lower, str) else upper - lower
    )


@dataclass(frozen=True)
class Ranges:
    """Inclusive ranges of integers, strings or timestamps. Timestamps are stored as epoch microseconds."""

    bounds: tuple[tuple[RangeValue, RangeValue], ...]
    are_times: bool

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Ranges":
        """Build at most ``MAX_RANGES`` ranges covering a column's non-null values, split at the widest gaps."""
        is_timestamp = df.schema[column].dataType == TimestampType()
        value = F.unix_micros(column) if is_timestamp else F.col(column)
        min_max_aggs = [F.min(value).alias("low"), F.max(value).alias("high")]
        bucket = period_index(F.col(column), MINUTE) if is_timestamp else value
        spans = sorted(
            df.groupBy(bucket)
            .agg(*min_max_aggs)
            .select("low", "high")
            .dropna()
            .take(MAX_VALUES + 1)
        )
        if len(spans) > MAX_VALUES:
            spans = df.agg(*min_max_aggs).collect()
        gap_indices = sorted(
            range(1, len(spans)),
            key=lambda i: -_value_distance(spans[i - 1].high, spans[i].low),
        )
        splits = sorted({0, *gap_indices[: MAX_RANGES - 1], len(spans)})
        return cls(
            tuple(
                (spans[start].low, spans[stop - 1].high)
                for start, stop in pairwise(splits)
            ),
            is_timestamp,
        )

    def overlap(self, low: RangeValue, high: RangeValue) -> bool:
        """Return whether any range overlaps the half-open interval ``[low, high)``."""
        return any(start < high and end >= low for start, end in self.bounds)

    def _literal(self, value: RangeValue) -> str:
        if isinstance(value, str):
            return f"CAST(X'{value.encode().hex()}' AS STRING)"
        return f"timestamp_micros({value}L)" if self.are_times else f"{value}L"

    def hold(self, column: str) -> Column:
        """Build a predicate that is true when the column's value falls within any range."""
        predicates = [
            f"{column} >= {self._literal(low)} AND {column} <= {self._literal(high)}"
            for low, high in self.bounds
        ]
        return F.expr(" OR ".join(predicates) or "false")
