"""The drift baseline: decile bins of the training features, and the share of the training rows in each."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.frames import create_small_df
from fraudlens.functions.features import FEATURE_DECIMALS
from fraudlens.functions.numbers import bin_index, finite_or_null, round_to
from fraudlens.operators.ordered import (
    assign_slices,
    running_sum,
    with_running_aggregates,
)
from fraudlens.schemas import NUMERIC_FEATURES

BINS = 10


@dataclass(frozen=True)
class FeatureBins:
    """Histogram bins for one feature. The outer bins are unbounded, and duplicate edges produce empty bins."""

    feature: str
    ordinal: int
    inner_edges: tuple[float, ...]
    counts: tuple[int, ...] = ()

    @property
    def edges(self) -> tuple[float, ...]:
        """All bin edges, including negative and positive infinity."""
        return (-math.inf, *self.inner_edges, math.inf)

    @property
    def shares(self) -> list[float]:
        """The fraction of the training values in each bin."""
        return [count / sum(self.counts) for count in self.counts]


Baseline = Sequence[FeatureBins]


def _round_feature(value: Column) -> Column:
    return round_to(value, FEATURE_DECIMALS)


def _select_monitored_features(table: DataFrame, features: Sequence[str]) -> DataFrame:
    available_features = [name for name in features if name in table.columns]
    return table.select(
        *[
            finite_or_null(F.col(name).cast("double")).alias(name)
            for name in available_features
        ]
    )


def count_bins(df: DataFrame, baseline: Baseline, by: Sequence[str] = ()) -> DataFrame:
    """Count rows (``sample_size``), binned values (``value_count``) and ``bin_counts`` per group and feature.

    The edges are literals, so this is a single aggregation with no join and also supports streaming.
    With an empty baseline, each group still gets one row with a null feature.
    """
    rounded = df.select(
        *by,
        *[_round_feature(F.col(bins.feature)).alias(bins.feature) for bins in baseline]
    )
    bin_indices = F.array(
        *[bin_index(F.col(bins.feature), bins.inner_edges) for bins in baseline]
    )
    feature_names = F.lit([bins.feature for bins in baseline]).cast("array<string>")
    return (
        rounded.select(
            *by,
            F.posexplode_outer(bin_indices.cast("array<int>")).alias("position", "bin")
        )
        .groupBy(*by, "position")
        .agg(
            F.count("*").alias("sample_size"),
            F.count("bin").alias("value_count"),
            F.array(*[F.count_if(F.col("bin") == i) for i in range(BINS)]).alias(
                "bin_counts"
            ),
        )
        .withColumn("feature", F.get(feature_names, "position"))
    )


def with_decile_positions(df: DataFrame) -> DataFrame:
    """Explode rows by ``edge_no`` k and add the position k * (size - 1) / 10, scaled by 10 to stay an integer."""
    exploded = df.withColumn("edge_no", F.explode(F.lit(list(range(1, BINS)))))
    return exploded.withColumn(
        "scaled_position", F.col("edge_no") * (F.col("size") - 1)
    )


def is_at_decile() -> Column:
    """Check whether the ``count`` values ending at rank ``reached`` include either value bracketing the decile."""
    cumulative_count = F.col("reached")
    position = F.col("scaled_position")
    return (position > (cumulative_count - F.col("count") - 1) * BINS) & (
        position < cumulative_count * BINS
    )


def interpolated_edge() -> Column:
    """Linearly interpolate ``edge`` between the values bracketing a decile."""
    lower, upper = F.min("value"), F.max("value")
    return _round_feature(
        lower + (upper - lower) * (F.col("scaled_position") % BINS / BINS)
    ).alias("edge")


def _exact_edges(value_counts: DataFrame) -> Mapping[str, Sequence[float]]:
    # One row per feature, so it can be broadcast.
    sizes = value_counts.groupBy("feature").agg(F.sum("count").alias("size"))
    ranked = with_running_aggregates(
        value_counts, ["feature"], ["value"], reached=running_sum(F.col("count"))
    )
    decile_values = with_decile_positions(
        ranked.join(F.broadcast(sizes), "feature")
    ).filter(is_at_decile())
    edges = (
        decile_values.groupBy("feature", "edge_no", "scaled_position")
        .agg(interpolated_edge())
        .collect()
    )
    return {
        name: sorted(row.edge for row in edges if row.feature == name)
        for name in {row.feature for row in edges}
    }


def exact_baseline(
    table: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> Baseline:
    """Compute a baseline from exact deciles, skipping features that are missing or have no values.

    The table is scanned once to count each distinct value. Edges and bin counts are both derived from those
    counts, which stay distributed, whereas Spark's ``percentile`` would gather them in a single task.
    """
    values = _select_monitored_features(table, features)
    if not values.columns:
        return []
    frequencies = (
        values.unpivot([], values.columns, "feature", "value")
        .groupBy("feature", "value")
        .count()
        .dropna()
    )
    value_counts = assign_slices(frequencies, ["feature"], ["value"])
    edges = _exact_edges(value_counts)
    if not edges:
        return []
    bin_exprs = [
        F.when(F.col("feature") == name, bin_index(F.col("value"), edges[name]))
        for name in edges
    ]
    binned = value_counts.withColumn("value", _round_feature(F.col("value"))).groupBy(
        "feature", F.coalesce(*bin_exprs)
    )
    bin_counts = {(name, i): count for name, i, count in binned.sum("count").collect()}
    return [
        FeatureBins(
            name,
            ordinal,
            tuple(edges[name]),
            tuple(bin_counts.get((name, i), 0) for i in range(BINS)),
        )
        for ordinal, name in enumerate(features)
        if name in edges
    ]


def approximate_baseline(
    table: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    rank_error: float = 1e-4,
) -> Baseline:
    """Estimate deciles with a sketch, in two passes that shuffle no raw rows. Bin counts are exact for these edges."""
    values = _select_monitored_features(table, features)
    if not values.columns:
        return []
    deciles = [i / BINS for i in range(1, BINS)]
    sketches = [
        F.percentile_approx(name, deciles, round(1 / rank_error))
        for name in values.columns
    ]
    edges = dict(
        zip(
            values.columns,
            values.agg(
                *[F.transform(sketch, _round_feature) for sketch in sketches]
            ).first(),
        )
    )
    baseline = [
        FeatureBins(name, ordinal, tuple(edges[name]))
        for ordinal, name in enumerate(features)
        if edges.get(name)
    ]
    bin_counts = dict(
        count_bins(values, baseline).select("feature", "bin_counts").collect()
    )
    return [replace(bins, counts=tuple(bin_counts[bins.feature])) for bins in baseline]


def bins_table(spark: SparkSession, baseline: Baseline) -> DataFrame:
    """Convert the baseline to a DataFrame with one row per bin."""
    schema = "feature string, ordinal int, bin int, lower_edge double, upper_edge double, baseline_share double"
    rows = [
        (bins.feature, bins.ordinal, i, *bounds, share)
        for bins in baseline
        for i, (bounds, share) in enumerate(zip(pairwise(bins.edges), bins.shares))
    ]
    return create_small_df(spark, schema, rows)


def edges_table(spark: SparkSession, baseline: Baseline) -> DataFrame:
    """Return one row per inner edge of the baseline, with the share of values strictly below it."""
    schema = "feature string, edge_no int, value_count bigint, edge double, share_below double"
    rows = [
        (bins.feature, edge_no, sum(bins.counts), edge, count_below / sum(bins.counts))
        for bins in baseline
        for edge_no, (edge, count_below) in enumerate(
            zip(bins.inner_edges, accumulate(bins.counts)), start=1
        )
    ]
    return create_small_df(spark, schema, rows)
