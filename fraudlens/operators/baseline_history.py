"""Exact point-in-time baselines, and drift measured against the baseline active at the time.

Computing each baseline separately would sort the table once per cutoff time. Instead, the distinct values
are range-partitioned into slices once. Counts per slice and cutoff identify the slice containing each
decile, and only those slices are searched.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from itertools import batched, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.features import FEATURE_DECIMALS
from fraudlens.functions.numbers import count_at_most, finite_or_null, round_to
from fraudlens.functions.statistics import population_stability_index
from fraudlens.functions.times import epoch_micros, period_start, shift_timestamp
from fraudlens.operators.baseline import (
    BINS,
    Baseline,
    FeatureBins,
    interpolated_edge,
    is_at_decile,
    with_decile_positions,
)
from fraudlens.operators.drift import DriftRule
from fraudlens.operators.lookups import join_dimension
from fraudlens.operators.ordered import (
    SLICE,
    assign_slices,
    latest,
    compute_running_aggregates,
)
from fraudlens.schemas import NUMERIC_FEATURES
from fraudlens.session import get_shuffle_partitions, stage_as_parquet

# Limits how much data each pass broadcasts and collects: a few rows per cutoff, feature and edge.
MOMENTS_PER_PASS = 256
SLICES_PER_MOMENT = 4

_EDGE_KEY_COLUMNS = ["feature", "moment", "edge_no"]


def _slice_counts(values: DataFrame, num_cutoffs: int) -> DataFrame:
    """Compute the value ``count``, cumulative count (``reached``) and feature total (``size``) per slice and cutoff."""
    rounded = round_to(F.col("value"), FEATURE_DECIMALS)
    increments = values.groupBy("feature", SLICE, "since").agg(
        F.sum("count").alias("count"),
        F.min(rounded).alias("lowest"),
        F.max(rounded).alias("highest"),
    )
    slice_window = Window.partitionBy("feature", SLICE).orderBy("since")
    running_aggs = {
        "count": F.sum("count"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    cutoff_window = Window.partitionBy("feature", "moment")
    return (
        increments.withColumns(
            {name: agg.over(slice_window) for name, agg in running_aggs.items()}
        )
        .withColumn("until", F.lead("since", default=num_cutoffs).over(slice_window))
        .withColumn("moment", F.explode(F.sequence("since", F.col("until") - 1)))
        .withColumn("reached", F.sum("count").over(cutoff_window.orderBy(SLICE)))
        .withColumn("size", F.sum("count").over(cutoff_window))
        .drop("since", "until")
    )


def _join_slice_values(values: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each target to the values in its slice as of its cutoff."""
    return values.join(F.broadcast(targets), ["feature", SLICE]).filter(
        F.col("since") <= F.col("moment")
    )


def _compute_edges(values: DataFrame, slices: DataFrame) -> DataFrame:
    offset = (F.col("reached") - F.col("count")).alias("before")
    targets = (
        with_decile_positions(slices)
        .filter(is_at_decile())
        .select(*_EDGE_KEY_COLUMNS, SLICE, "size", "scaled_position", offset)
    )
    counts = (
        _join_slice_values(values, targets)
        .groupBy(*targets.columns, "value")
        .agg(F.sum("count").alias("count"))
    )
    cumulative_count = F.col("before") + F.sum("count").over(
        Window.partitionBy(*_EDGE_KEY_COLUMNS, SLICE).orderBy("value")
    )
    decile_values = counts.withColumn("reached", cumulative_count).filter(
        is_at_decile()
    )
    return (
        decile_values.groupBy(*_EDGE_KEY_COLUMNS, "size", "scaled_position")
        .agg(interpolated_edge())
        .drop("scaled_position")
    )


def _with_counts_below(
    edges: DataFrame, values: DataFrame, slices: DataFrame
) -> DataFrame:
    edge = F.col("edge")
    lower_slices = (
        slices.drop("size")
        .join(F.broadcast(edges), ["feature", "moment"])
        .filter(F.col("lowest") < edge)
    )
    boundary_values = _join_slice_values(
        values,
        lower_slices.filter(F.col("highest") >= edge).select(*edges.columns, SLICE),
    )
    parts = [
        lower_slices.filter(F.col("highest") < edge),
        boundary_values.filter(round_to(F.col("value"), FEATURE_DECIMALS) < edge),
    ]
    counts_below = edges.withColumn("count", F.lit(0))
    for part in parts:
        counts_below = counts_below.unionByName(part.select(*counts_below.columns))
    return counts_below.groupBy(*edges.columns).agg(F.sum("count").alias("below"))


def _compute_baselines(
    table: DataFrame, cutoffs: Sequence[int], features: Sequence[str]
) -> list[Baseline]:
    first_cutoff = count_at_most(
        F.lit(list(cutoffs)).cast("array<bigint>"),
        F.unix_micros("event_time") - 1,
        len(cutoffs),
    )
    filtered = table.filter(F.unix_micros("event_time") <= cutoffs[-1])
    wide = filtered.select(
        first_cutoff.alias("since"),
        *[finite_or_null(F.col(name).cast("double")).alias(name) for name in features]
    )
    grouped = (
        wide.unpivot("since", list(features), "feature", "value")
        .dropna()
        .groupBy("feature", "value", "since")
    )
    num_slices = max(
        get_shuffle_partitions(table.sparkSession), SLICES_PER_MOMENT * len(cutoffs)
    )
    sliced = assign_slices(grouped.count(), ["feature"], ["value"], slices=num_slices)
    values = stage_as_parquet(
        sliced.select("feature", "value", "since", "count", SLICE), "values"
    )
    slices = stage_as_parquet(_slice_counts(values, len(cutoffs)), "slice-counts")

    edge_rows = defaultdict(list)
    for row in sorted(
        _with_counts_below(
            stage_as_parquet(_compute_edges(values, slices), "edges"), values, slices
        ).collect()
    ):
        edge_rows[row.moment, row.feature].append(row)

    def build_bins(ordinal: int, rows: list) -> FeatureBins:
        cumulative_counts = [0, *(row.below for row in rows), rows[0].size]
        counts = tuple(upper - lower for lower, upper in pairwise(cumulative_counts))
        return FeatureBins(
            features[ordinal], ordinal, tuple(row.edge for row in rows), counts
        )

    return [
        [
            build_bins(ordinal, edge_rows[i, name])
            for ordinal, name in enumerate(features)
            if (i, name) in edge_rows
        ]
        for i in range(len(cutoffs))
    ]


def baselines_as_of(
    table: DataFrame,
    cutoffs: Sequence[datetime],
    features: Sequence[str] = NUMERIC_FEATURES,
) -> dict[datetime, Baseline]:
    """Compute the ``exact_baseline`` for each cutoff, using rows with ``event_time`` at or before it."""
    baselines = {}
    for batch in batched(sorted(set(cutoffs)), MOMENTS_PER_PASS):
        baselines |= zip(
            batch, _compute_baselines(table, list(map(epoch_micros, batch)), features)
        )
    return baselines


def summarize_drift_by_baseline(
    predictions: DataFrame, baselines: DataFrame, rule: DriftRule = DriftRule()
) -> DataFrame:
    """Return the number of checked and drifted windows and the maximum PSI per stored baseline and feature.

    Each window uses the latest baseline created at or before its end. Windows with no baseline are skipped.
    """
    window_end = shift_timestamp(
        period_start(F.col("logged_time"), rule.lookback), rule.lookback
    )
    windowed = predictions.select(window_end.alias("moment"), *NUMERIC_FEATURES)
    eligible_windows = (
        windowed.groupBy("moment").count().filter(F.col("count") >= rule.min_rows)
    )
    baseline_events = baselines.select(
        F.col("created_at").alias("moment"), "model_version", "name"
    )
    timeline = eligible_windows.unionByName(baseline_events, allowMissingColumns=True)
    forward_filled = compute_running_aggregates(
        timeline,
        [],
        ["moment", "count", "model_version", "name"],
        in_force=latest(F.col("name")),
    )
    active_baselines = stage_as_parquet(
        forward_filled.dropna(subset="count").select(
            "moment", F.col("in_force").alias("name")
        ),
        "owners",
    )

    bins = baselines.select("name", "model_version", F.inline("features"))
    matched = join_dimension(windowed, active_baselines, "moment", how="inner")
    values = matched.unpivot(
        ["moment", "name"], list(NUMERIC_FEATURES), "feature", "value"
    ).dropna()
    binned = join_dimension(values, bins, ["name", "feature"], how="inner").withColumn(
        "bin",
        count_at_most(
            F.col("inner_edges"), round_to(F.col("value"), FEATURE_DECIMALS), BINS - 1
        ),
    )
    counts = binned.groupBy("name", "feature", "moment").agg(
        F.count("*").alias("value_count"),
        F.array(*[F.count_if(F.col("bin") == i) for i in range(BINS)]).alias(
            "bin_counts"
        ),
    )

    training_size = F.aggregate(
        "counts", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    expected = F.transform(
        "counts",
        lambda count: count / training_size if rule.empirical else F.lit(1 / BINS),
    )
    psi = population_stability_index(
        F.col("bin_counts"), F.col("value_count"), expected
    )
    return (
        bins.join(counts, ["name", "feature"], "left")
        .withColumn("psi", psi)
        .groupBy(
            "name",
            "model_version",
            "feature",
            training_size.alias("training_values"),
            "inner_edges",
        )
        .agg(
            F.count("psi").alias("checks"),
            F.count_if(F.col("psi") > rule.threshold).alias("drifted_checks"),
            F.max("psi").alias("max_psi"),
        )
    )
