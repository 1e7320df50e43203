"""Seeded shuffles and splits. Results depend only on the rows and the seed, not on input partitioning."""

import math
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import evaluate_once, named
from fraudlens.functions.numbers import bin_index, deterministic_uniform
from fraudlens.operators.ordered import SLICE, running_sum, with_running_aggregates
from fraudlens.schemas import LABEL
from fraudlens.session import get_shuffle_partitions, stage_as_parquet

SEED = 42
VALIDATION_SHARE = Fraction(1, 5)
TRAIN, VALIDATION = "train", "validation"

COPIES_PER_TASK = 50_000
SLICES_PER_TASK = 8
_SHUFFLE_ORDER = ["_draw", "_row", "_copy"]


def weighted_choice(draw: Column, weights: Mapping[str | int, float]) -> Column:
    """Map a uniform random draw to a key, with probability proportional to the key's weight."""
    *bounds, total_weight = accumulate(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(f"Weights must not be negative or all zero: {dict(weights)}")
    return F.get(
        F.lit(list(weights)),
        bin_index(draw, [bound / total_weight for bound in bounds]),
    )


def _count_duplicates(rows: DataFrame) -> DataFrame:
    """Count occurrences of each distinct row. The result is staged because every caller reads it several times."""
    return stage_as_parquet(
        rows.groupBy(*map(named, rows.columns)).agg(F.count("*").alias("_copies")),
        "distinct-rows",
    )


def _with_random_draws(row_counts: DataFrame, seed: int) -> DataFrame:
    """Explode to one ``_row`` per occurrence, each with its own random draw and its slice of the unit interval."""
    columns = [named(name) for name in row_counts.columns if name != "_copies"]
    copies = F.col("_copies")
    chunk_start = F.col("_first")
    num_partitions = get_shuffle_partitions(row_counts.sparkSession)
    regular_rows = row_counts.filter(copies <= COPIES_PER_TASK).withColumn(
        "_first", F.lit(1)
    )
    skewed_rows = (
        row_counts.filter(copies > COPIES_PER_TASK)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), copies, F.lit(COPIES_PER_TASK)))
        )
        .repartition(num_partitions, *columns, chunk_start)
    )
    return (
        regular_rows.unionByName(skewed_rows)
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + (COPIES_PER_TASK - 1), copies)
                )
            ),
        )
        .withColumn(
            "_draw",
            evaluate_once(deterministic_uniform(seed, F.col("_copy"), *columns)),
        )
        .select(F.struct(*columns).alias("_row"), "_copy", "_draw")
        .withColumn(SLICE, F.floor(F.col("_draw") * (num_partitions * SLICES_PER_TASK)))
    )


def shuffle_rows(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_position``, a 1-based pseudo-random row number. Duplicate rows are shuffled independently."""
    with_draws = _with_random_draws(_count_duplicates(rows), seed)
    return with_running_aggregates(
        with_draws, [], _SHUFFLE_ORDER, shuffle_position=running_sum(F.lit(1))
    ).select("shuffle_position", "_row.*")


def class_quotas(class_sizes: Mapping[int, int], fraction: Fraction) -> dict[int, int]:
    """Allocate ceil(fraction * total rows) samples to classes by largest remainder, with ties to the lower label."""
    total_rows = sum(class_sizes.values())
    sample_size = math.ceil(fraction * total_rows)
    quotas = {
        label: sample_size * size // total_rows for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(sample_size * class_sizes[label] % total_rows), label),
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _find_quota_cutoffs(with_draws: DataFrame, fraction: Fraction) -> list[list[int]]:
    """Return, for labels 0 and 1, the slice where the class quota is reached and how many rows to take from it."""
    # Collects at most two rows per slice, regardless of input size.
    slice_counts = sorted(with_draws.groupBy(LABEL, SLICE).count().collect())
    class_sizes = Counter()
    for label, _, size in slice_counts:
        class_sizes[label] += size
    remaining = class_quotas(class_sizes, fraction)
    cutoffs = {}
    for label, slice_id, size in slice_counts:
        if remaining[label] > 0:
            cutoffs[label] = [slice_id, remaining[label]]
        remaining[label] -= size
    return [cutoffs.get(label, [-1, 0]) for label in (0, 1)]


def stratified_split(
    rows: DataFrame, fraction: Fraction = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` to the rows labelled 0 or 1, holding out an exact fraction of each class.

    The rows with the lowest random draws in each class are held out. Slice counts show which slices fall
    entirely within one split, so only each class's cutoff slice needs sorting.
    """
    row_counts = _count_duplicates(rows.filter(F.col(LABEL).isin(0, 1)))
    with_draws = _with_random_draws(row_counts, seed).withColumn(
        LABEL, F.col("_row")[LABEL]
    )
    cutoff, remaining = (
        F.when(F.col(LABEL) == 0, neg).otherwise(pos)
        for neg, pos in zip(*_find_quota_cutoffs(with_draws, fraction))
    )

    rank = F.row_number().over(
        Window.partitionBy(LABEL, SLICE).orderBy(*_SHUFFLE_ORDER)
    )
    full_slices = with_draws.filter(F.col(SLICE) != cutoff).select(
        "_row", (F.col(SLICE) < cutoff).alias("_held_out")
    )
    cutoff_slices = with_draws.filter(F.col(SLICE) == cutoff).select(
        "_row", (rank <= remaining).alias("_held_out")
    )
    split_name = F.when(F.col("_held_out"), VALIDATION).otherwise(TRAIN)
    return full_slices.unionByName(cutoff_slices).select(
        "_row.*", split_name.alias("split_name")
    )


def variant_by_weight(weights: Mapping[str, float]) -> Column:
    """Choose a variant by weight, deterministically by request ID. Variants with weight 0 receive no traffic."""
    return weighted_choice(
        deterministic_uniform("variant", F.col("request_id")), weights
    )


def assign_variant(requests: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Assign each distinct request to a variant by weight."""
    return (
        requests.select("request_id")
        .distinct()
        .withColumn("assigned_variant", variant_by_weight(weights))
    )
