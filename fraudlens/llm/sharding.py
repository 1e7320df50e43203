"""Sharding by weighted rendezvous hashing.

Each (key, shard) pair is scored from its hash and the shard's weight, and the key goes to the highest-scoring
shard. Scores are independent of other shards, so adding or removing a shard only moves records to or from
that shard. Each shard receives a share of the keys proportional to its weight.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import let, named
from fraudlens.functions.numbers import seeded_hash, deterministic_uniform
from fraudlens.llm.rows import pack_columns, make_keys_unique, unpack_columns
from fraudlens.session import get_shuffle_partitions
from fraudlens.sources.tables import replace_table

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]

SLICES_PER_TASK = 8


def shard_for_key(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the key's shard id. Keys are hashed as strings, so changing their integer type does not reassign them."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite, not negative, and not all zero."
        )
    active_weights = {
        shard_id: float(weight) for shard_id, weight in weights.items() if weight > 0
    }
    shard_ids = F.lit(list(active_weights))
    shard_weights = F.lit(list(active_weights.values()))

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard_id: Column, weight: Column) -> Column:
            return F.struct(
                (
                    F.log(deterministic_uniform("bid", key_hash, shard_id)) / weight
                ).alias("bid"),
                shard_id.alias("shard"),
            )

        return F.array_max(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]

    return let(seeded_hash(seed, key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard in hash order.

    Each shard is split into hash-range slices that are numbered in parallel. The slice offsets are broadcast:
    that table has about one row per shard plus ``SLICES_PER_TASK`` per task, regardless of data size.

    Rows with the same key, including null, share a shard and get distinct slots spread across its slices. This
    also applies to exact duplicates, and slots are deterministic across runs. Empty input gives empty output.
    """
    num_shards = shards if isinstance(shards, int) else len(shards)
    keyed_df = make_keys_unique(
        pack_columns(
            df, key=named(key), identity=seeded_hash(seed, named(key).cast("string"))
        ),
        "identity",
    )
    sort_key = deterministic_uniform("slot", F.col("identity"))
    sharded_df = keyed_df.withColumns(
        {"shard": shard_for_key(F.col("key"), shards, seed), "place": sort_key}
    )
    slices_per_shard = math.ceil(
        SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession) / num_shards
    )
    sliced_df = sharded_df.withColumn(
        "slice", F.floor(F.col("place") * slices_per_shard)
    )

    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - F.col("count")
    offsets = (
        sliced_df.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", slice_offset.alias("offset"))
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("place", "identity")
    )
    numbered_df = sliced_df.withColumn("within", slice_row_number).join(
        F.broadcast(offsets), ["shard", "slice"], "left"
    )
    return unpack_columns(
        numbered_df, shard=F.col("shard"), slot=F.col("offset") + F.col("within") - 1
    )


def plan_rebalance(
    df: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows reassigned by a change of shards or weights, with ``from_shard`` and ``to_shard``."""
    assignments = {
        "from_shard": shard_for_key(named(key), old_shards, seed),
        "to_shard": shard_for_key(named(key), new_shards, seed),
    }
    return df.withColumns(assignments).filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(
    df: DataFrame, path: str, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Write the rows as Parquet partitioned by shard, and read them back. Large shards span multiple files."""
    return replace_table(
        df.drop("shard").withColumn("shard", shard_for_key(named(key), shards, seed)),
        path,
        "shard",
    )
