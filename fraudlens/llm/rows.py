"""Shared helpers for corpus operators: passthrough columns, Arrow batch transforms and skew-resistant joins."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fraudlens.frames import to_struct_type
from fraudlens.functions.columns import named
from fraudlens.operators.lookups import (
    SALTS_PER_TASK,
    join_dimension,
    estimate_size_bytes,
)
from fraudlens.session import persisted, get_shuffle_partitions, stage_as_parquet

_PASSTHROUGH_PREFIX = "own:"

# Side tables grow with the corpus, so keep the broadcast threshold low.
BROADCAST_BYTES = 8 * 2**20
SIDE_FILE_BYTES = 32 * 2**20

# Number of text bytes or list elements that a task processes at a time.
CHUNK_SIZE = 2**20

# Rows with up to this many copies are replicated within a single task.
COPIES_PER_RUN = 64


def pack_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns, prefixing the input column names to avoid collisions."""
    passthrough_cols = [
        named(name).alias(_PASSTHROUGH_PREFIX + name) for name in rows.columns
    ]
    return rows.select(
        *passthrough_cols, *[value.alias(name) for name, value in working_cols.items()]
    )


def passthrough_column(name: str) -> Column:
    """Reference an input column by its original name after ``pack_columns``."""
    return named(_PASSTHROUGH_PREFIX + name)


def unpack_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the packed input columns. Each result column replaces the input column of the same name or is appended."""
    names = [
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in rows.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    passthrough_cols = {
        name.lower(): passthrough_column(name).alias(name) for name in names
    }
    return rows.select(
        *(
            passthrough_cols
            | {name: value.alias(name) for name, value in result_cols.items()}
        ).values()
    )


def stage_side_table(rows: DataFrame, label: str) -> DataFrame:
    """Stage a side table as Parquet, coalescing by size because it is usually small but has many partitions."""
    with persisted(rows):
        return stage_as_parquet(
            rows.coalesce(math.ceil(estimate_size_bytes(rows) / SIDE_FILE_BYTES) or 1),
            label,
        )


def join_lookup(
    rows: DataFrame, table: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Join to a materialized lookup table with a unique key. Broadcast it if small, otherwise salt the hot keys."""
    return join_dimension(rows, table, key, BROADCAST_BYTES, how)


def join_lookup_to_docs(
    docs: DataFrame, table: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Like ``join_lookup``, but with a higher broadcast threshold to avoid shuffling document text."""
    return join_dimension(docs, table, key, 4 * BROADCAST_BYTES, how)


def replicate_rows(
    rows: DataFrame, count: str, number: str, spread_by: Sequence[str]
) -> DataFrame:
    """Replicate each row ``count`` times, with a zero-based copy index in the ``number`` column.

    If ``spread_by`` columns are given, repartition first to distribute large counts across tasks.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_salts = F.least(
        F.ceil(F.col(count) / COPIES_PER_RUN), F.lit(SALTS_PER_TASK * num_partitions)
    )
    salted_df = rows.filter(F.col(count) > 0).withColumn(
        number, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    partitioned_df = (
        salted_df.repartition(num_partitions, *spread_by, number)
        if spread_by
        else salted_df
    )
    return partitioned_df.withColumn(
        number, F.explode(F.sequence(number, F.col(count) - 1, num_salts))
    )


def _split_duplicates(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split into rows with a unique ``key`` (not shuffled) and the rest (deduplicated with a ``twins`` count, or None)."""
    duplicate_keys = stage_side_table(
        rows.groupBy(key).count().filter(F.col("count") > 1).select(key),
        "repeated-keys",
    )
    if duplicate_keys.isEmpty():
        return rows, None
    unique_df, duplicates_df = (
        join_lookup_to_docs(rows, duplicate_keys, key, how=how)
        for how in ("left_anti", "left_semi")
    )
    columns = [named(name).alias(name) for name in rows.columns]
    return unique_df, duplicates_df.groupBy(*columns).agg(F.count("*").alias("twins"))


def deduplicate_with_counts(rows: DataFrame, key: str) -> DataFrame:
    """Return distinct rows with their occurrence count in ``twins``. Only rows sharing a hash ``key`` are shuffled."""
    unique_df, duplicate_counts = _split_duplicates(rows, key)
    unique_counts = unique_df.withColumn("twins", F.lit(1).cast("bigint"))
    return (
        unique_counts
        if duplicate_counts is None
        else unique_counts.unionByName(duplicate_counts)
    )


def make_keys_unique(rows: DataFrame, key: str) -> DataFrame:
    """Rehash duplicate values in the hash column ``key`` so that every row, even an exact duplicate, has a unique one.

    Identical rows have no column that could partition them across tasks, and their input order may change
    on a task retry. They are therefore counted with a map-side combine, then replicated with a copy index.
    """
    unique_df, duplicate_counts = _split_duplicates(rows, key)
    if duplicate_counts is None:
        return unique_df
    # Serialize to JSON because map columns cannot be hashed directly.
    row_json = F.to_json(F.struct(*map(named, rows.columns)), {"timeZone": "UTC"})
    replicated_df = replicate_rows(
        duplicate_counts.withColumn(key, F.xxhash64(row_json)),
        "twins",
        "twin",
        spread_by=[key],
    )
    return unique_df.unionByName(
        replicated_df.withColumn(key, F.xxhash64(key, "twin")).drop("twins", "twin")
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks by the cumulative size of its first column. Individual values are never split."""
    values = batch.column(0)
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // CHUNK_SIZE
    _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return (batch.slice(start, length) for start, length in zip(starts, lengths))


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    result_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute`` to Arrow chunks of a text or list column, adding the columns declared in ``result_ddl``."""
    result_schema = to_struct_type(result_ddl)
    passthrough_fields = [
        field
        for field in rows.schema
        if field.name.lower() not in {*result_schema.names, *drop}
    ]
    aliased_fields = [
        StructField(f"carried_{index}", field.dataType)
        for index, field in enumerate(passthrough_fields)
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                names = [*chunk.schema.names[1:], *result_schema.names]
                yield pa.record_batch(
                    [*chunk.columns[1:], *compute(chunk.column(0))], names=names
                )

    aliased_cols = [
        named(field.name).alias(alias.name)
        for field, alias in zip(passthrough_fields, aliased_fields)
    ]
    result_df = rows.select(source.alias("source"), *aliased_cols).mapInArrow(
        process_batches, StructType([*aliased_fields, *result_schema])
    )
    return result_df.toDF(
        *[field.name for field in passthrough_fields], *result_schema.names
    )


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(name))
