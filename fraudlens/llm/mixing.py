"""Mix sources to target weights using Poisson resampling.

A source whose target share of the mix exceeds its share of the corpus is upsampled (rate above 1), and
the others are downsampled. Each document's copy count is Poisson distributed with that rate as its mean.
The count is drawn by inverse transform sampling from a hash of the document, so documents are sampled
independently and a retried task writes the same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import evaluate_once
from fraudlens.functions.numbers import seeded_hash, deterministic_uniform
from fraudlens.llm.rows import (
    COPIES_PER_RUN,
    join_lookup,
    passthrough_column,
    pack_columns,
    replicate_rows,
    stage_side_table,
    text_or_empty,
    make_keys_unique,
    unpack_columns,
)
from fraudlens.session import get_shuffle_partitions

Weights = Mapping[str | None, float]

# At or above this count, Stirling's series approximates the log-factorial to twelve decimal places.
_STIRLING_MIN_COUNT = 100


def _poisson_log_pmf(mean: Column, count: Column) -> Column:
    """Return the Poisson log-probability of ``count``, which must be 0 or at least ``_STIRLING_MIN_COUNT``."""
    correction = (
        F.log(2 * math.pi * count) / 2
        + 1 / (12.0 * count)
        - 1 / (360 * F.pow(count, 3))
    )
    return F.when(count == 0, -mean).otherwise(
        count * F.log1p((mean - count) / count) - (mean - count) - correction
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    Terms are kept in log space because exp(-mean) underflows for a mean above 745. Only terms near
    the mean are summed, so the cost is O(sqrt(mean)).
    """

    def build_state(count: Column, log_pmf: Column, prev_cdf: Column) -> Column:
        return F.struct(
            count.alias("count"),
            log_pmf.alias("log_mass"),
            (prev_cdf + F.exp(log_pmf)).alias("reached"),
        )

    def accumulate(acc: Column, count: Column) -> Column:
        next_state = build_state(
            count, acc["log_mass"] + F.log(mean / count), acc["reached"]
        )
        return F.when(acc["reached"] < probability, next_state).otherwise(acc)

    # The tail probability beyond either bound is less than 2 ** -53.
    lower_bound = F.floor(mean - 9 * F.sqrt(mean))
    upper_bound = F.ceil(mean + 9 * F.sqrt(mean) + 20)
    start_count = F.when(lower_bound >= _STIRLING_MIN_COUNT, lower_bound).otherwise(0)
    initial_state = build_state(
        start_count, _poisson_log_pmf(mean, start_count), F.lit(0.0)
    )
    return F.aggregate(
        F.sequence(start_count + 1, upper_bound), initial_state, accumulate
    )["count"]


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _lookup_source_weight(weights: Weights) -> Column:
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("Weights must be finite, not negative, and not all zero.")
    keys = F.lit(["" if source is None else f"={source}" for source in weights])
    weight_map = F.map_from_arrays(
        keys, F.lit([float(weight) for weight in weights.values()])
    )
    return F.zeroifnull(F.try_element_at(weight_map, _source_key()))


def compute_sampling_rates(
    docs: DataFrame,
    weights: Weights | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size`` in bytes, ``target_share`` of the mix and sampling ``rate`` for each ``source``.

    If ``weights`` is omitted, each source is weighted by ``size ** smoothing``, which upweights small sources.
    The mix is ``epochs`` times the size of the corpus. Sizes include one end-of-document byte per document.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative.")
    weight = (
        F.pow("size", smoothing) if weights is None else _lookup_source_weight(weights)
    )
    sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
    )
    sources = stage_side_table(sizes.withColumn("weight", weight), "sources")
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    target_share = F.col("weight") / (total_weight or 1.0)
    rate = target_share * float(epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", target_share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match each source's target share, and return them in random order.

    Reads ``doc_id``, ``source`` and ``text``. Adds ``copy`` (zero-based), ``copies`` and ``shuffle_key``, by
    which the result is globally sorted. See ``compute_sampling_rates`` for the target shares.

    A null source is treated as a separate source, keyed by ``None`` in ``weights``. Sources without a weight
    are dropped, and the weight of a source without documents is redistributed. Null text is treated as empty,
    and a null id as a regular id. Duplicate rows each count, and are sampled and shuffled independently.
    Empty input produces empty output.
    """
    rates = compute_sampling_rates(docs, weights, smoothing, epochs).select(
        _source_key().alias("source_key"), "rate"
    )
    packed = make_keys_unique(
        pack_columns(
            docs, source_key=_source_key(), identity=seeded_hash(seed, F.col("doc_id"))
        ),
        "identity",
    )
    row_hash = seeded_hash(
        seed,
        F.col("identity"),
        passthrough_column("source"),
        passthrough_column("text"),
    )
    with_rates = join_lookup(
        packed.withColumn("identity", row_hash), rates, "source_key"
    )

    num_copies = poisson_quantile(
        F.col("rate"), deterministic_uniform("copies", F.col("identity"))
    )
    # Repartition to avoid skew: the few tasks that read a tiny source would otherwise write all of its copies.
    partition_cols = (
        [] if rates.filter(F.col("rate") > COPIES_PER_RUN).isEmpty() else ["identity"]
    )
    replicated = replicate_rows(
        with_rates.withColumn("copies", evaluate_once(num_copies)),
        "copies",
        "copy",
        partition_cols,
    )

    num_partitions = get_shuffle_partitions(docs.sparkSession)
    # The keys are uniformly distributed, so range partitioning is balanced without a sampling pass.
    keyed = replicated.withColumn(
        "shuffle_key", deterministic_uniform("order", F.col("identity"), F.col("copy"))
    )
    partitioned = keyed.repartitionById(
        num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
    )
    shuffled = partitioned.sortWithinPartitions("shuffle_key", "identity", "copy")
    return unpack_columns(
        shuffled, **{name: F.col(name) for name in ("copy", "copies", "shuffle_key")}
    )
