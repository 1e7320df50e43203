"""Tests for the skew-handling operators that distribute a hot key across tasks."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudlens.operators.lookups import join_dimension
from fraudlens.operators.ordered import (
    SLICE,
    assign_slices,
    highest,
    latest,
    add_row_numbers,
    compute_running_aggregates,
    running_sum,
)
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

SKEWED_KEYS = st.sampled_from(["hot", "hot", "hot", None, None, "a", "z"])


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(SKEWED_KEYS, st.none() | st.integers(-9, 9)), min_size=25, max_size=60
    )
)
def test_running_aggregates_match_sequential_scan(table, entries):
    rows = [(key, step, value) for step, (key, value) in enumerate(entries)]
    expected = []
    for key, step, value in rows:
        preceding = [
            prev_value
            for prev_key, _, prev_value in rows[:step]
            if prev_key == key and prev_value is not None
        ]
        window_values = preceding if value is None else [*preceding, value]
        expected.append(
            (
                key,
                step,
                value,
                sum(window_values),
                max(window_values, default=None),
                preceding[-1] if preceding else None,
            )
        )

    value = F.col("value")
    reversed_df = table("owner string, step int, value int", rows[::-1])
    aggregates = {
        "sum": running_sum(value),
        "max": highest(value),
        "previous": latest(value).before_row(),
    }
    assert_same_rows(
        compute_running_aggregates(reversed_df, ["owner"], ["step"], **aggregates),
        expected,
    )


def test_single_large_group_is_split_into_balanced_slices(spark):
    df = spark.range(20_000).withColumn("owner", F.lit("hot"))
    slice_sizes = [
        row["count"]
        for row in assign_slices(df, ["owner"], ["id"]).groupBy(SLICE).count().collect()
    ]
    assert len(slice_sizes) == 4
    assert max(slice_sizes) < 7_000


def test_row_numbers_are_consecutive(spark):
    numbered_df = add_row_numbers(
        spark.range(0, 3000, 3).repartition(5), ["id"], "number", start=10
    )
    assert_same_rows(numbered_df, [(3 * index, index + 10) for index in range(1000)])


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_dimension_join_returns_each_fact_row_once(table, broadcast_bytes):
    keys = (
        ["hot"] * 3000 + [None] * 50 + ["unknown"] * 50 + [f"k{i}" for i in range(40)]
    )
    detail_by_key = {"hot": "h", **{f"k{i}": str(i) for i in range(30)}}
    fact_df = table("id int, key string", enumerate(keys))
    dimension_df = table("key string, detail string", detail_by_key.items())
    joined_df = join_dimension(fact_df, dimension_df, "key", broadcast_bytes)
    assert_same_rows(
        joined_df, [(key, i, detail_by_key.get(key)) for i, key in enumerate(keys)]
    )


def test_hot_key_spans_partitions_when_dimension_is_too_large_to_broadcast(spark):
    fact_df = spark.range(8000).withColumn("key", F.lit(1).cast("bigint")).hint("merge")
    joined_df = join_dimension(
        fact_df, spark.range(100).toDF("key"), "key", broadcast_bytes=0
    )
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 4000
