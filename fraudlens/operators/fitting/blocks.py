"""Pack rows into columnar NumPy blocks, which are much faster to read from the cache than individual rows."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

ROWS_PER_BLOCK = 65_536


def _rebatch_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= ROWS_PER_BLOCK:
            yield table[:ROWS_PER_BLOCK]
            table = table[ROWS_PER_BLOCK:]
        buffered = table.to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def to_block_rdd(rows: DataFrame, build_block: Callable[..., Any]) -> RDD:
    """Build an RDD by applying ``build_block`` to the columns of each block of rows.

    Row order is preserved, and only the last block in a partition may be partial.
    """

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_tables(batches):
            block = build_block(*(column.to_numpy() for column in table.columns))
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return rows.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def sum_partitions(
    blocks: RDD, aggregate_partition: Callable[[Iterable[Any]], np.ndarray]
) -> np.ndarray:
    """Sum per-partition aggregates in partition order, so floating-point rounding is deterministic."""
    return blocks.mapPartitions(
        lambda partition: [aggregate_partition(partition)]
    ).reduce(np.add)
