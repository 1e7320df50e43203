"""Test that results are unchanged when shuffle output and cached blocks are dropped mid-job, as on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from fraudlens.queries import health, orders, quality, tasks, transactions
from tests.comparison import assert_same_rows, to_sorted_rows


@contextmanager
def losing_work(spark, times=3, pause=0.5):
    """Periodically drop all shuffle output and cached blocks, staying below Spark's retry limit."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss():
        for _ in range(times):
            if stop_event.wait(pause):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_thread = threading.Thread(target=simulate_executor_loss)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()


@pytest.mark.parametrize(
    "query",
    [
        transactions.shuffle_transactions,
        transactions.stratified_split,
        quality.roc_auc,
        orders.order_intake,
        tasks.task_request_outcomes,
        health.stream_error_alarm,
    ],
)
def test_order_dependent_results_are_unchanged_after_executor_loss(
    spark, odd_data, many_tasks, query
):
    expected = to_sorted_rows(query(spark, odd_data))
    with losing_work(spark):
        assert_same_rows(query(spark, odd_data), expected)
