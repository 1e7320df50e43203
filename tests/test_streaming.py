"""Streaming recovery tests: each query fails mid-batch and restarts, using out-of-order input with duplicates."""

import pytest

from fraudlens.operators.baseline import exact_baseline
from fraudlens.operators.feature_group import to_records
from fraudlens.operators.features import engineer_features
from fraudlens.operators.predictions import parse_predictions
from fraudlens.operators.tasks import request_outcomes
from fraudlens.plans.feature_store import FeatureStore
from fraudlens.plans.feedback import DecisionLedger
from fraudlens.plans.orders import OrderStore
from fraudlens.plans.serving import ScoringService
from fraudlens.plans.tasks import TaskStore, apply_task_requests
from fraudlens.plans.telemetry import log_table
from fraudlens.queries import (
    drift_sql,
    feature_store_sql,
    health,
    health_sql,
    logs_sql,
    orders,
    orders_sql,
    quality_sql,
    scoring_sql,
)
from fraudlens.schemas import TABLES
from fraudlens.sources.commits import CommitLog, LoadCoordinator
from fraudlens.sources.deliveries import read_as_stream, read_in_batches
from fraudlens.sources.registry import Deployment
from fraudlens.sources.tables import EventTable, read_table
from fraudlens.streaming import drift, ingest, paging, rollups
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.failures import fail_once, fail_and_resume
from tests.odd_tables import timestamp_at, odd_rows, write_file, write_table
from tests.task_model import replay_requests


@pytest.fixture
def stream(spark, odd_data):
    return lambda table_name: read_as_stream(spark, odd_data, table_name)


def test_scoring(spark, odd_data, stream, folder, monkeypatch):
    models = Deployment.of(read_table(spark, odd_data, "model_registry")).models()
    fail_once(monkeypatch, EventTable, "add_new", call=5, afterwards=False)
    fail_and_resume(
        lambda: ingest.start_scoring(stream("score_requests"), models, folder)
    )
    service = ScoringService(spark, folder)
    assert_same_rows(service.answers(), run_sql(scoring_sql.STREAM_SCORE, odd_data))
    assert_same_rows(service.log.read(), run_sql(scoring_sql.LOG_PREDICTIONS, odd_data))
    assert (
        service.rejected.read().count() + service.log.read().count()
        == service.answers().count()
    )


def test_feature_store(spark, odd_data, stream, folder, monkeypatch):
    fail_once(monkeypatch, LoadCoordinator, "finish", call=2, afterwards=False)
    fail_and_resume(
        lambda: ingest.start_feature_store(stream("card_transactions"), folder)
    )
    store = FeatureStore(spark, folder)
    assert_same_rows(
        store.history(), run_sql(feature_store_sql.FEATURE_STORE_INGEST, odd_data)
    )
    assert_same_rows(
        store.online(), run_sql(feature_store_sql.ONLINE_FEATURES_UPSERT, odd_data)
    )


def test_label_feedback(spark, odd_data, stream, folder, monkeypatch):
    models = Deployment.of(read_table(spark, odd_data, "model_registry")).models()
    fail_once(monkeypatch, LoadCoordinator, "finish", call=2, afterwards=False)
    fail_and_resume(
        lambda: ingest.start_label_feedback(stream("card_transactions"), models, folder)
    )
    assert_same_rows(
        DecisionLedger(spark, folder).daily_record(),
        run_sql(quality_sql.STREAM_LABEL_FEEDBACK, odd_data),
    )


def test_log_ingest(spark, odd_data, stream, folder, monkeypatch):
    fail_once(monkeypatch, EventTable, "add_new", call=2, afterwards=True)
    fail_and_resume(
        lambda: ingest.start_log_ingest(
            stream("container_logs"), f"{folder}/entries", folder
        )
    )
    entries_df = log_table(spark, f"{folder}/entries").read().drop("log_date")
    assert_same_rows(entries_df, run_sql(logs_sql.CONTAINER_LOG_INGEST, odd_data))


def test_orders_are_numbered_by_batch_and_then_by_time(
    spark, odd_data, stream, folder, monkeypatch
):
    users_df = read_table(spark, odd_data, "shop_users")
    products_df = read_table(spark, odd_data, "shop_products")
    fail_once(monkeypatch, LoadCoordinator, "finish", call=2, afterwards=False)
    fail_and_resume(
        lambda: ingest.start_orders(
            stream("order_requests"), users_df, products_df, folder
        )
    )

    batches = list(enumerate(read_in_batches(spark, odd_data, "order_requests")))
    first_batch_by_request = {
        row.request_id: batch_id
        for batch_id, batch_df in reversed(batches)
        for row in batch_df.collect()
    }
    orders_by_time = to_sorted_rows(run_sql(orders_sql.ORDER_INTAKE, odd_data))
    orders_by_arrival = sorted(
        orders_by_time, key=lambda order: first_batch_by_request[order[1]]
    )
    expected = [
        (order_id, *order[1:])
        for order_id, order in enumerate(orders_by_arrival, start=1)
    ]
    assert_same_rows(OrderStore(spark, folder).orders(), expected)
    assert_same_rows(orders.stream_orders(spark, odd_data), expected)


@pytest.mark.parametrize(
    ("rollup", "name", "statement", "afterwards"),
    [
        pytest.param(
            rollups.SERVICE_HEALTH,
            "http_requests",
            health_sql.STREAM_SERVICE_HEALTH,
            True,
            id="health",
        ),
        pytest.param(
            rollups.CPU_ALARMS,
            "metric_samples",
            health_sql.STREAM_CPU_ALARMS,
            False,
            id="cpu",
        ),
    ],
)
def test_rollups(
    spark, odd_data, stream, folder, monkeypatch, rollup, name, statement, afterwards
):
    fail_once(monkeypatch, LoadCoordinator, "finish", call=2, afterwards=afterwards)
    fail_and_resume(lambda: rollups.start_rollup(rollup, stream(name), folder))
    assert_same_rows(rollup.read(spark, folder), run_sql(statement, odd_data))


def test_drift_reports(spark, odd_data, stream, folder, monkeypatch):
    baseline = exact_baseline(
        engineer_features(read_table(spark, odd_data, "card_transactions"))
    )
    fail_once(monkeypatch, CommitLog, "add", call=4, afterwards=True)
    fail_and_resume(
        lambda: drift.start_drift_reports(
            parse_predictions(stream("prediction_log")), baseline, folder
        )
    )
    reports_df = (
        drift.open_report_table(spark, folder)
        .read()
        .drop("window_end", "psi_scores", "threshold")
    )
    assert_same_rows(reports_df, run_sql(drift_sql.STREAM_DRIFT, odd_data))
    assert drift.open_psi_table(spark, folder).read().count() == len(
        run_sql(drift_sql.PSI_HISTORY, odd_data)
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new input file and returns a stream over the input directory."""

    def add_input_file(table_name, rows):
        file_index = len(list(tmp_path.glob("inbox/*")))
        write_file(
            tmp_path / "inbox" / f"{file_index}.parquet", table_name, rows, file_index
        )
        return spark.readStream.schema(TABLES[table_name]).parquet(f"{tmp_path}/inbox")

    return add_input_file


def test_missing_data_clears_alarm_and_late_requests_retract_it(spark, deliver, folder):
    def ingest_and_collect_transitions(*requests):
        rows = [
            (
                request_id,
                timestamp_at(offset_s),
                job,
                "dev",
                "pod",
                "/",
                "GET",
                status,
                0.1,
            )
            for request_id, offset_s, job, status in requests
        ]
        rollups.start_rollup(
            rollups.ERROR_ALARM, deliver("http_requests", rows), folder
        ).awaitTermination()
        return [
            row[1:3] for row in to_sorted_rows(rollups.ERROR_ALARM.read(spark, folder))
        ]

    assert ingest_and_collect_transitions(
        (1, 3000, "shop", 500), (2, 3300, "shop", 500)
    ) == [(timestamp_at(3300), "ALARM")]
    assert ingest_and_collect_transitions((3, 90_000, "other", 200)) == [
        (timestamp_at(3300), "ALARM"),
        (timestamp_at(3600), "OK"),
    ]
    assert (
        ingest_and_collect_transitions(
            *[(request_id, 3001, "shop", 200) for request_id in range(10, 109)]
        )
        == []
    )


def reset_checkpoint(tmp_path):
    (tmp_path / "checkpoint").rename(tmp_path / "old-checkpoint")


def test_stream_loses_no_orders_after_backfill_and_checkpoint_reset(
    spark, table, odd_data, deliver, tmp_path
):
    rows = odd_rows()["order_requests"]
    store = OrderStore(spark, str(tmp_path))
    dimension_dfs = read_table(spark, odd_data, "shop_users"), read_table(
        spark, odd_data, "shop_products"
    )
    store.take(table(TABLES["order_requests"], rows[0::3]), *dimension_dfs)
    ingest.start_orders(
        deliver("order_requests", rows[1::3]), *dimension_dfs, store.folder
    ).awaitTermination()
    reset_checkpoint(tmp_path)
    ingest.start_orders(
        deliver("order_requests", rows[2::3]), *dimension_dfs, store.folder
    ).awaitTermination()
    expected = run_sql(orders_sql.ORDER_INTAKE, odd_data)
    assert_same_rows(store.orders().drop("order_id"), expected.drop_columns("order_id"))
    assert_same_rows(store.orders().select("order_id"), expected.select(["order_id"]))


def test_stream_preserves_backfilled_features(spark, table, odd_data, deliver, folder):
    rows = odd_rows()["card_transactions"]
    store = FeatureStore(spark, folder)
    store.ingest(to_records(table(TABLES["card_transactions"], rows[0::2])))
    ingest.start_feature_store(
        deliver("card_transactions", rows[1::2]), folder
    ).awaitTermination()
    assert_same_rows(
        store.history(), run_sql(feature_store_sql.FEATURE_STORE_INGEST, odd_data)
    )
    assert_same_rows(
        store.online(), run_sql(feature_store_sql.ONLINE_FEATURES_UPSERT, odd_data)
    )


def test_backfilled_task_lists_match_replay_after_each_batch(
    spark, deliver, tmp_path, folder, monkeypatch
):
    sorted_rows = sorted(
        set(odd_rows()["task_requests"]), key=lambda row: (row[1], row[0])
    )
    late_rows = [row for row in sorted_rows[:300] if row[2] == 2 or row[0] % 40 == 0]
    backfill_rows = [row for row in sorted_rows[:300] if row not in late_rows]
    store = TaskStore(spark, folder)
    apply_task_requests(
        spark,
        write_table(tmp_path / "backfill", "task_requests", backfill_rows),
        folder,
    )
    ingest.start_task_lists(
        deliver("task_requests", sorted_rows[300:600]), folder
    ).awaitTermination()
    assert_same_rows(
        store.tasks(), replay_requests(backfill_rows + sorted_rows[300:600])[1]
    )

    reset_checkpoint(tmp_path)
    stream_df = deliver("task_requests", sorted_rows[590:] + late_rows)
    fail_once(monkeypatch, LoadCoordinator, "finish", call=1, afterwards=False)
    fail_and_resume(lambda: ingest.start_task_lists(stream_df, folder))
    expected_outcomes, expected_tasks = replay_requests(sorted_rows)
    assert_same_rows(store.tasks(), expected_tasks)
    assert_same_rows(request_outcomes(store.trail()), expected_outcomes)


def test_page_is_delayed_then_retracted_when_late_requests_invalidate_it(
    spark, deliver, folder, monkeypatch
):
    def start_pager(*requests):
        rows = [
            (
                request_id,
                timestamp_at(offset_s),
                "shop",
                "dev",
                "pod",
                "/",
                "GET",
                status,
                0.1,
            )
            for request_id, offset_s, status in requests
        ]
        return paging.ERROR_PAGER.start(deliver("http_requests", rows), folder)

    def collect_messages():
        return to_sorted_rows(
            paging.ERROR_PAGER.messages(spark, folder).select(
                "kind", "period_start", "new_state"
            )
        )

    start_pager((1, 0, 500), (2, 300, 500), (3, 1199.999999, 200)).awaitTermination()
    assert collect_messages() == []
    fail_once(monkeypatch, LoadCoordinator, "finish", call=1, afterwards=True)
    fail_and_resume(lambda: start_pager((4, 1200, 200)))
    assert collect_messages() == [("page", timestamp_at(300), "ALARM")]
    start_pager(
        *[(request_id, 1, 200) for request_id in range(10, 109)]
    ).awaitTermination()
    paging.ERROR_PAGER.flush(spark, folder)
    assert collect_messages() == [
        ("page", timestamp_at(300), "ALARM"),
        ("retraction", timestamp_at(300), "ALARM"),
    ]
    assert (
        paging.ERROR_PAGER.messages(spark, folder)
        .select("message_id")
        .distinct()
        .count()
        == 2
    )


def test_unretracted_pages_match_alarm_transitions(spark, odd_data):
    unretracted_df = health.stream_alarm_pages(spark, odd_data)
    assert_same_rows(
        unretracted_df.drop("pages", "retractions").toArrow(),
        run_sql(health_sql.STANDING_PAGES, odd_data),
    )


def test_each_cpu_transition_has_one_unretracted_page_despite_late_samples(
    spark, odd_data
):
    transitions_sql = f"SELECT job, period_start, new_state, job || '-cpu', 1 FROM ({health_sql.STREAM_CPU_ALARMS})"
    assert_same_rows(
        health.stream_cpu_pages(spark, odd_data).drop("pages", "retractions"),
        run_sql(transitions_sql, odd_data),
    )


def test_in_order_samples_produce_pages_without_retractions(
    spark, odd_data, tmp_path, folder
):
    sorted_rows = sorted(odd_rows()["metric_samples"], key=lambda row: row[9])
    write_table(tmp_path / "metric_samples.parquet", "metric_samples", sorted_rows)
    paging.CPU_PAGER.start(
        read_as_stream(spark, folder, "metric_samples"), folder
    ).awaitTermination()
    paging.CPU_PAGER.flush(spark, folder)
    expected = run_sql(
        f"SELECT 'page', job, period_start, new_state FROM ({health_sql.STREAM_CPU_ALARMS})",
        odd_data,
    )
    assert_same_rows(
        paging.CPU_PAGER.messages(spark, folder).drop("message_id", "alarm_name"),
        expected,
    )
