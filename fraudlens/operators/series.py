"""Scraped metric series: label selection, counter rates, histogram quantiles and active series counts.

Results are evaluated at *ticks*: UTC timestamps aligned to multiples of the step. Each tick has a
lookback window that excludes its start and includes its end.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import all_of, evaluate_once
from fraudlens.functions.numbers import is_finite, parse_decimal, seeded_hash
from fraudlens.functions.times import (
    MICROSECOND,
    MINUTE,
    period_index_to_timestamp,
    period_index,
    shift_timestamp,
    count_steps,
)
from fraudlens.schemas import SERIES_LABELS

RATE_WINDOW = timedelta(minutes=5)
STALE_AFTER = timedelta(minutes=5)
WINDOWS_PER_SEGMENT = 6

_FINGERPRINT = ["series_high", "series_low"]


def label_filter(
    equals: Mapping[str, str] | None = None, matches: Mapping[str, str] | None = None
) -> Column:
    """Build a label predicate from exact values and fully anchored regexes. Null labels count as empty strings."""

    def label_or_empty(label: str) -> Column:
        return F.coalesce(F.col(label), F.lit(""))

    # A plain comparison is pushed down to the Parquet scan, and differs from the coalesced one only for "".
    equalities = [
        (F.col(label) if value else label_or_empty(label)) == value
        for label, value in (equals or {}).items()
    ]
    patterns = [
        label_or_empty(label).rlike(rf"\A(?:{pattern})\z")
        for label, pattern in (matches or {}).items()
    ]
    return all_of(equalities + patterns)


def select_series(
    samples: DataFrame,
    metric: str,
    equals: Mapping[str, str] | None = None,
    matches: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the distinct samples of a metric whose labels satisfy ``label_filter``."""
    return samples.filter(
        (F.col("metric") == metric) & label_filter(equals, matches)
    ).distinct()


def _with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a 128-bit series fingerprint, which is much cheaper to shuffle and sort than nine string labels.

    With a billion series, the probability of any hash collision is below 1e-20.
    """
    return df.withColumns(
        {name: seeded_hash(name, *map(F.col, SERIES_LABELS)) for name in _FINGERPRINT}
    )


def _first_tick(step: timedelta, timestamp: Column | None = None) -> Column:
    """Return the index of the first tick at or after a sample's timestamp."""
    return (
        period_index(
            shift_timestamp(
                F.col("ts") if timestamp is None else timestamp, -MICROSECOND
            ),
            step,
        )
        + 1
    )


def _extrapolated_rate(window: timedelta) -> Column:
    """Extrapolate the sampled increase towards the window boundaries and divide by the window duration.

    A gap of 1.1 sample intervals or more means the series started or ended there, so it is extrapolated
    by only half an interval. The start is never extrapolated past the point where the counter would be 0.
    """
    increase = F.col("increase")
    first_value = F.col("first_value")
    intervals = F.col("intervals")
    span = F.col("last_micros") - F.col("first_micros")
    window_end = F.unix_micros("eval_time")

    def extrapolation_duration(gap: Column) -> Column:
        return F.when(
            gap * intervals * 10 >= span * 11, span / intervals / 2
        ).otherwise(gap)

    duration_to_zero = F.when(
        (increase > 0) & (first_value >= 0), span * first_value / increase
    )
    leading = F.least(
        extrapolation_duration(
            F.col("first_micros") - (window_end - window // MICROSECOND)
        ),
        duration_to_zero,
    )
    trailing = extrapolation_duration(window_end - F.col("last_micros"))
    return increase * (span + leading + trailing) / span / window.total_seconds()


def _counter_increase(before: Column, after: Column) -> Column:
    """Return the increase between two samples, treating a decrease as a counter reset to 0."""
    return F.when(after < before, after).otherwise(after - before)


def _aggregate_windows(
    segments: DataFrame, window_ticks: int, segment_ticks: int, step: timedelta
) -> DataFrame:
    """Aggregate each segment's sorted ``points`` into one row per ``tick`` whose window has at least two points.

    ``passed`` holds the cumulative point count at each tick, starting one window before the segment,
    so two of its entries give a window's index range.
    """
    base_tick = F.col("stretch") * segment_ticks - window_ticks
    micros, values, boundaries, cumulative_counts, first_index = map(
        F.col, ("micros", "values", "borders", "passed", "first")
    )
    offsets = F.transform(
        micros,
        lambda ts: (_first_tick(step, F.timestamp_micros(ts)) - base_tick).cast("int"),
    )
    counts = F.transform(
        boundaries,
        lambda end, i: F.array_repeat(i, end - F.zeroifnull(F.get(boundaries, i - 1))),
    )
    return (
        segments.withColumns(
            {"micros": F.col("points.micros"), "values": F.col("points.value")}
        )
        .withColumn(
            "growths",
            F.zip_with(values, F.slice(values, 2, F.size(values)), _counter_increase),
        )
        .withColumn("borders", F.array_append(offsets, segment_ticks + window_ticks))
        .withColumn("passed", evaluate_once(F.flatten(counts)))
        .withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(window_ticks), F.lit(segment_ticks + window_ticks - 1))
            ),
        )
        .withColumns(
            {
                "tick": base_tick + F.col("offset"),
                "first": cumulative_counts[F.col("offset") - window_ticks],
            }
        )
        .withColumn("intervals", cumulative_counts[F.col("offset")] - first_index - 1)
        .filter(F.col("intervals") > 0)
        .withColumn("first_micros", micros[first_index])
        .withColumn("last_micros", micros[first_index + F.col("intervals")])
        .withColumn("first_value", values[first_index])
        .withColumn(
            "seen",
            evaluate_once(F.slice("growths", first_index + 1, F.col("intervals"))),
        )
        .withColumn(
            "increase", F.aggregate("seen", F.lit(0.0), lambda acc, delta: acc + delta)
        )
    )


def counter_rates(
    samples: DataFrame,
    window: timedelta = RATE_WINDOW,
    step: timedelta = MINUTE,
    labels: Sequence[str] = SERIES_LABELS,
) -> DataFrame:
    """Compute each counter's ``increase`` and per-second ``rate`` at every ``eval_time`` with at least two samples.

    This takes one scan and one shuffle. Time is split into segments of a few windows, which distributes
    a long series across tasks. Each segment's distinct samples, including its lookback, are collected map-side.
    Windows are then sliced from that single row, so no task holds a table of all its series and ticks.
    Only ``labels`` are retained; series that differ in other labels still get separate rows.
    Labels are left out of the grouping key because Spark would store them again with each sample for sorting.
    """
    window_ticks = count_steps(window, step)
    segment_ticks = window_ticks * WINDOWS_PER_SEGMENT
    point = F.struct(
        F.unix_micros("ts").alias("micros"), F.col("sample_value").alias("value")
    )
    segment_range = [
        F.floor((_first_tick(step) + offset) / segment_ticks)
        for offset in (0, window_ticks - 1)
    ]
    segments = (
        _with_fingerprint(samples.filter(is_finite(F.col("sample_value"))))
        .withColumn("stretch", F.explode(F.sequence(*segment_range)))
        .groupBy(*_FINGERPRINT, "stretch")
        .agg(
            F.sort_array(F.collect_set(point)).alias("points"),
            *[F.first(label).alias(label) for label in labels],
        )
    )
    return (
        _aggregate_windows(segments, window_ticks, segment_ticks, step)
        .withColumn("eval_time", period_index_to_timestamp(F.col("tick"), step))
        .select(
            *labels, "eval_time", "increase", _extrapolated_rate(window).alias("rate")
        )
    )


def count_active_series(
    samples: DataFrame,
    group_cols: Sequence[str],
    stale_after: timedelta = STALE_AFTER,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Count series per group and ``eval_time`` whose latest recent sample is not NaN (the staleness marker)."""
    first_tick = _first_tick(step)
    is_active = F.max("ts") == F.max(F.when(~F.isnan("sample_value"), F.col("ts")))
    return (
        samples.filter(F.col("sample_value").isNotNull())
        .withColumn(
            "tick",
            F.explode(
                F.sequence(
                    first_tick, first_tick + (count_steps(stale_after, step) - 1)
                )
            ),
        )
        .groupBy(*SERIES_LABELS, "tick")
        .agg(is_active.alias("is_live"))
        .filter("is_live")
        .groupBy(
            *group_cols,
            period_index_to_timestamp(F.col("tick"), step).alias("eval_time"),
        )
        .count()
    )


def bucket_bound(label: Column) -> Column:
    """Parse a bucket's ``le`` label into its upper bound, or null if the label is invalid."""
    return F.when(label == "+Inf", math.inf).otherwise(parse_decimal(label))


def with_quantiles(histograms: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Replace ``buckets`` (cumulative ``(bound, count)`` pairs in ascending bound order) with the named quantiles.

    Each quantile is interpolated within the first bucket that reaches its rank; in the +Inf bucket it is
    the highest finite bound. It is null if there are no observations, no finite bucket or no +Inf bucket.
    """
    bounds = F.col("buckets.bound")
    counts = F.col("_counts")
    # Buckets are scraped and extrapolated independently, so a higher bucket can have a slightly lower count.
    monotonic_counts = F.transform(
        "buckets", lambda _, index: F.array_max(F.slice("buckets.count", 1, index + 1))
    )
    is_valid = (
        (F.size(bounds) > 1)
        & (F.array_max(bounds) == math.inf)
        & (F.array_max(counts) > 0)
    )

    def bucket_index(rank: Column) -> Column:
        # The tolerance absorbs floating-point error from summation order when a count should equal the rank.
        return F.when(
            is_valid, F.size(F.filter(counts, lambda count: count < rank * (1 - 1e-12)))
        )

    def interpolate(rank: Column, index: Column) -> Column:
        lower = F.zeroifnull(F.get(bounds, index - 1))
        lower_count = F.zeroifnull(F.get(counts, index - 1))
        upper = F.get(bounds, index)
        upper_count = F.get(counts, index)
        estimate = lower + (upper - lower) * F.least(
            F.try_divide(rank - lower_count, upper_count - lower_count), F.lit(1.0)
        )
        return F.when(upper == math.inf, lower).otherwise(estimate)

    ranks = {
        name: F.array_max(counts) * quantile for name, quantile in quantiles.items()
    }
    return (
        histograms.withColumn("_counts", monotonic_counts)
        .withColumns({name: bucket_index(rank) for name, rank in ranks.items()})
        .withColumns(
            {name: interpolate(rank, F.col(name)) for name, rank in ranks.items()}
        )
        .drop("buckets", "_counts")
    )
