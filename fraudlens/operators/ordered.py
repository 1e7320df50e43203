"""Running totals and other order-dependent aggregates for groups too large for one task.

A standard window function sends an entire group to one task. Here the rows are range-partitioned into
*slices*: each slice is scanned independently, then combined with the carry-in from the group's earlier slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fraudlens.functions.columns import all_of, evaluate_once
from fraudlens.functions.numbers import count_at_most, deterministic_uniform
from fraudlens.session import get_shuffle_partitions, stage_as_parquet

SLICE = "_slice"
_ON_BOUNDARY = "_on_border"

MIN_SLICE_ROWS = 300_000
SAMPLED_KEYS_PER_SLICE = 100

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Running:
    """Specification of a running aggregate over ordered rows. Create one with the factory functions below."""

    value: Column
    over_frame: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before_row(self) -> "Running":
        """Return a copy whose window frame excludes the current row."""
        return replace(self, last_row=-1)


def running_sum(value: Column) -> Running:
    """Define a running sum that starts at 0."""
    return Running(
        value,
        over_frame=F.sum,
        over_slice=lambda values, _: F.sum(values),
        combine=lambda carry_in, current: F.zeroifnull(carry_in)
        + F.zeroifnull(current),
    )


def highest(value: Column) -> Running:
    """Define a running maximum."""
    return Running(
        value,
        over_frame=F.max,
        over_slice=lambda values, _: F.max(values),
        combine=F.greatest,
    )


def latest(value: Column) -> Running:
    """Define a running aggregate that returns the last non-null value (forward fill)."""
    return Running(
        value,
        over_frame=lambda values: F.last(values, ignorenulls=True),
        over_slice=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=lambda carry_in, current: F.coalesce(current, carry_in),
    )


def running_first(value: Column) -> Running:
    """Define a running aggregate that returns the first non-null value."""
    return Running(
        value,
        over_frame=lambda values: F.first(values, ignorenulls=True),
        over_slice=lambda values, sort_key: F.min_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def _compute_slice_boundaries(
    keys_df: DataFrame, row_count: int, slices: int
) -> Column:
    """Return sorted boundary keys for roughly equal slices, as a literal so all tasks use the same boundaries."""
    sample_df = keys_df.filter(
        deterministic_uniform("cuts", F.col("key"))
        < SAMPLED_KEYS_PER_SLICE * slices / max(row_count, 1)
    )
    sorted_keys_df = sample_df.agg(F.sort_array(F.collect_set("key")).alias("keys"))
    slice_ids = F.sequence(F.lit(1).cast("bigint"), F.lit(slices - 1))
    boundaries = F.transform(
        slice_ids, lambda i: F.get("keys", (i * F.size("keys") / slices).cast("int"))
    )
    boundaries_json = sorted_keys_df.select(
        F.to_json(F.array_compact(boundaries), _TIMESTAMP_OPTIONS)
    ).first()[0]
    return F.sort_array(
        F.from_json(
            F.lit(boundaries_json),
            ArrayType(keys_df.schema["key"].dataType),
            _TIMESTAMP_OPTIONS,
        )
    )


def _slice_count(spark: SparkSession, row_count: int) -> int:
    """Use one slice per shuffle partition, or fewer for small inputs when AQE partition coalescing is enabled."""
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return min(get_shuffle_partitions(spark), math.ceil(row_count / MIN_SLICE_ROWS))
    return get_shuffle_partitions(spark)


def assign_slices(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    stored: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Assign rows to roughly equal slices, numbered in ascending ``group_by`` and ``order``, without a shuffle.

    The input is read more than once, so it is first staged as Parquet unless it is already ``stored``.
    """
    rows = rows if stored else stage_as_parquet(rows, "unsliced")
    row_count = rows.count()
    slices = slices or _slice_count(rows.sparkSession, row_count)
    if slices <= 1:
        return rows.withColumns({SLICE: F.lit(0), _ON_BOUNDARY: F.lit(False)})

    sort_key = F.struct(*group_by, *order)
    boundaries = _compute_slice_boundaries(
        rows.select(sort_key.alias("key")), row_count, slices
    )

    def is_in_boundary_group(index: Column) -> Column:
        return all_of(
            F.col(name).eqNullSafe(F.get(boundaries, index)[name]) for name in group_by
        )

    numbered_df = rows.withColumn(
        SLICE, evaluate_once(count_at_most(boundaries, sort_key, slices))
    )
    sliced_df = numbered_df.withMetadata(SLICE, {"slices": slices})
    return sliced_df.withColumn(
        _ON_BOUNDARY,
        is_in_boundary_group(F.col(SLICE) - 1) | is_in_boundary_group(F.col(SLICE)),
    )


def _compute_carry_in(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    **specs: Running,
) -> DataFrame:
    """Compute the aggregate values at the start of each slice for groups that continue from an earlier slice.

    Only the first and last groups in a slice can cross its boundaries, so other groups need not be aggregated.
    """
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        (
            sliced_df.filter(_ON_BOUNDARY)
            if _ON_BOUNDARY in sliced_df.columns
            else sliced_df
        )
        .groupBy(*group_by, SLICE)
        .agg(
            *[
                spec.over_slice(spec.value, F.struct(*order)).alias(name)
                for name, spec in specs.items()
            ]
        )
        .select(
            *[F.col(name).alias(f"_into_{name}") for name in (*group_by, SLICE)],
            *[
                spec.over_frame(F.col(name))
                .over(preceding_window)
                .alias(f"_carried_{name}")
                for name, spec in specs.items()
            ],
            F.count("*").over(preceding_window).alias("_earlier_slices"),
        )
        .filter(F.col("_earlier_slices") > 0)
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    **specs: Running,
) -> DataFrame:
    """Add per-group running aggregates to sliced rows in one shuffle. ``order`` must be unique within a group."""
    slices = sliced_df.schema[SLICE].metadata.get("slices", 0)
    carry_in_df = _compute_carry_in(sliced_df, group_by, order, **specs)
    slice_window = Window.partitionBy(SLICE, *group_by).orderBy(*order)
    aggregates = {
        name: spec.combine(
            F.col(f"_carried_{name}"),
            spec.over_frame(spec.value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, spec.last_row)
            ),
        )
        for name, spec in specs.items()
    }
    # Partition by ID, since hash partitioning could put several full-size slices in the same partition.
    partitioned_df = (
        sliced_df.repartitionById(slices, SLICE) if slices > 1 else sliced_df
    )
    # Only a slice's first group can start in an earlier slice, so at most one row per slice is broadcast.
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_into_{name}")) for name in (*group_by, SLICE)
    )
    return (
        partitioned_df.join(F.broadcast(carry_in_df), join_condition, "left")
        .withColumns(aggregates)
        .drop(*carry_in_df.columns)
    )


def compute_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    stored: bool = False,
    **specs: Running,
) -> DataFrame:
    """Add per-group running aggregates for groups of any size."""
    return with_running_aggregates(
        assign_slices(rows, group_by, order, stored), group_by, order, **specs
    ).drop(SLICE, _ON_BOUNDARY)


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[str],
    output_col: str,
    start: int = 1,
    stored: bool = False,
) -> DataFrame:
    """Add consecutive global row numbers. ``order`` must be unique across all rows."""
    numbered_df = compute_running_aggregates(
        rows, [], order, stored, **{output_col: running_sum(F.lit(1))}
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + (start - 1))
