from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fraudlens.llm.sharding import (
    assign_shards,
    plan_rebalance,
    shard_for_key,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import assert_columns_preserved, with_conflicting_columns


@pytest.fixture
def records(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_match_weights_and_slots_are_contiguous(records):
    rows = assign_shards(records, {3: 1, 5: 3, 8: 6, 9: 0}).collect()
    shares = {
        shard: count / len(rows)
        for shard, count in Counter(row.shard for row in rows).items()
    }
    assert shares == pytest.approx({3: 0.1, 5: 0.3, 8: 0.6}, abs=0.015)
    assert_contiguous_slots(rows)


def test_rebalance_moves_records_only_to_or_from_changed_shard(records):
    moves = plan_rebalance(records, 40, 41).collect()
    assert {row.to_shard for row in moves} == {40}
    assert len(moves) == pytest.approx(20_000 / 41, rel=0.15)
    assert {
        row.from_shard for row in plan_rebalance(records, 3, {0: 1, 2: 1}).collect()
    } == {1}
    assert {
        row.to_shard for row in plan_rebalance(records, 3, {0: 1, 1: 2, 2: 1}).collect()
    } == {1}


def test_assignment_is_independent_of_partitioning_and_integer_type(records):
    int_keys_df = records.select(F.col("doc_id").cast("int")).repartition(7)
    assert_same_rows(assign_shards(int_keys_df, 5), assign_shards(records, 5))


def test_slot_assignment_spreads_skewed_key_across_partitions(records, many_tasks):
    doc_id = F.col("doc_id")
    skewed_df = records.select(
        F.when(doc_id % 2 == 0, doc_id).alias("doc_id"),
        (doc_id < 100).alias("is_early"),
    )
    rows = (
        assign_shards(skewed_df, 2).withColumn("task", F.spark_partition_id()).collect()
    )
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows).values()) < 0.45 * len(rows)
    assert Counter(row[:2] for row in rows) == Counter(map(tuple, skewed_df.collect()))
    assert_same_rows(
        assign_shards(skewed_df.repartition(7), 2), [row[:-1] for row in rows]
    )


def test_handles_edge_cases_and_conflicting_columns(documents):
    docs_df = documents(
        [(None, "a"), (None, None), (1, ""), (1, ""), (1, "x" * 10**6), (2, "b")]
    )
    sharded_df = assign_shards(
        with_conflicting_columns(docs_df, "slot", "slice", "key"), 4
    ).drop("text")
    rows = sharded_df.collect()
    assert len(rows) == 6 and len({(row.doc_id, row.shard) for row in rows}) == 3
    assert_contiguous_slots(rows)
    assert_columns_preserved(sharded_df, "slice", "key")
    assert assign_shards(documents([]), 4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_writes_each_record_to_its_assigned_shard(records, folder):
    written_df = write_shards(records, f"{folder}/shards", 3)
    assert_same_rows(
        written_df, records.withColumn("shard", shard_for_key(F.col("doc_id"), 3))
    )
