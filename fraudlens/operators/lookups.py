"""Join fact tables, including heavily skewed ones, to dimension tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from fraudlens.functions.columns import named
from fraudlens.session import get_shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SHARE = 0.001

# Salted keys are hash-partitioned, so with only one salt per task, some tasks would get several and others none.
SALTS_PER_TASK = 8


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in Spark's row format: one 8-byte word plus any variable-length or nested data."""
    word_size = F.lit(8).cast("bigint")
    if isinstance(dtype, (StringType, BinaryType)):
        return word_size + F.zeroifnull(F.octet_length(value))
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return word_size * (F.zeroifnull(F.array_size(value)) + 1)
    if isinstance(dtype, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                word_size,
                lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
            ),
            word_size,
        )
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            word_size,
        )
    return word_size


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's in-memory size when broadcast."""
    return (
        df.agg(
            F.sum(_estimate_value_bytes(F.struct(*map(named, df.columns)), df.schema))
        ).first()[0]
        or 0
    )


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str | Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
    how: str = "left",
) -> DataFrame:
    """Join facts to a dimension with a unique key; ``how`` is left, inner, left_semi or left_anti.

    The dimension is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise this uses
    a salted shuffle join: fact rows with a hot key (including null) are spread across all partitions,
    and the matching dimension row is replicated for each salt.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    if estimate_size_bytes(dimension_df) <= broadcast_bytes:
        return fact_df.join(F.broadcast(dimension_df), join_keys, how)

    # The freqItems sketch returns at most 1 / HOT_KEY_SHARE keys, with no false negatives above that share.
    key_hash = F.xxhash64(*join_keys)
    candidate_hashes = (
        fact_df.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    key_counts = (
        fact_df.groupBy(F.when(key_hash.isin(candidate_hashes), key_hash))
        .count()
        .collect()
    )
    min_hot_count = HOT_KEY_SHARE * sum(count for _, count in key_counts)
    is_hot_key = key_hash.isin(
        [
            value
            for value, count in key_counts
            if value is not None and count >= min_hot_count
        ]
    )

    num_salts = SALTS_PER_TASK * get_shuffle_partitions(fact_df.sparkSession)
    numeric_columns = [
        named(field.name)
        for field in fact_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *numeric_columns), F.lit(num_salts)
    )
    salted_df = fact_df.withColumn("_salt", F.when(is_hot_key, salt).otherwise(0))
    max_salt = F.when(is_hot_key, num_salts - 1).otherwise(0).cast("bigint")
    replicated_df = dimension_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup(keys_df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left-join a set of distinct keys to the lookup table, flagging matches with ``is_found``."""
    return keys_df.join(
        lookup_df.select(F.lit(True).alias("is_found"), "*"), join_keys, "left"
    ).fillna({"is_found": False})
