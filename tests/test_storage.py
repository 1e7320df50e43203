from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.feature_group import to_records
from fraudlens.plans import retention
from fraudlens.plans.feature_store import FeatureStore
from fraudlens.plans.telemetry import ingest_logs, search_log_table
from fraudlens.queries.feature_store_sql import (
    FEATURE_STORE_INGEST,
    ONLINE_FEATURES_UPSERT,
)
from fraudlens.queries.logs_sql import CONTAINER_LOG_INGEST, SEARCH_LOGS
from fraudlens.queries.retention import PREDICTION_CLEANUP_TIME
from fraudlens.session import new_temp_path, stage_as_parquet
from fraudlens.sources import files
from fraudlens.sources.commits import WriterBatch, LoadCoordinator
from fraudlens.sources.deliveries import read_in_batches
from fraudlens.sources.prediction_logs import read_log
from fraudlens.sources.ranges import MAX_RANGES, Ranges
from fraudlens.sources.snapshots import MAX_RUNS, KeyedTable, SnapshotTable
from fraudlens.sources.tables import (
    AppendTable,
    EventTable,
    LoadTable,
    read_table,
    replace_table,
    table_path,
)
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.failures import Outage, fail_once
from tests.odd_tables import timestamp_at, odd_rows

SCHEMA = "id int, part int"


def test_staging_config_does_not_leak_into_session(spark):
    timezone_df = spark.range(1).select(F.current_timezone().alias("zone"))
    staged_df = stage_as_parquet(
        timezone_df, "zones", {"spark.sql.session.timeZone": "Asia/Tokyo"}
    )
    assert (staged_df.first().zone, timezone_df.first().zone) == (
        "Asia/Tokyo",
        "America/St_Johns",
    )
    assert (
        staged_df.sparkSession is spark
        and spark.catalog.listTables("global_temp", "fraudlens*") == []
    )


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_temp_path(spark, "job")
    second_path = new_temp_path(spark, "job")
    assert first_path != second_path
    assert second_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_keyed_append_skips_existing_keys(spark, table, folder):
    append_table = AppendTable(spark, f"{folder}/with space", SCHEMA, "part")
    assert append_table.read().count() == 0
    append_table.add_new(table(SCHEMA, [(1, 1), (None, 2)]), ["id"])
    append_table.add_new(table(SCHEMA, [(None, 2), (3, 2), (4, 3)]), ["id"])
    assert_same_rows(append_table.read(), [(1, 1), (None, 2), (3, 2), (4, 3)])
    assert all("part=3" in path for path in append_table.read([3, 9]).inputFiles())


def test_append_ignores_uncommitted_files_from_killed_job(spark, table, folder):
    df = table(SCHEMA, [(1, 1)])
    df.write.parquet(f"{folder}/_temporary/0/task_202501010000_0001_m_000000")
    append_table = AppendTable(spark, folder, SCHEMA)
    append_table.add_new(df, ["id"])
    assert_same_rows(append_table.read(), [(1, 1)])


def test_replace_table_survives_failed_write_and_keeps_backup(spark, table, tmp_path):
    path = f"{tmp_path}/table"
    replace_table(table(SCHEMA, [(1, 1)]), path)
    with pytest.raises(Exception, match="lost"):
        replace_table(
            spark.range(9).select(F.raise_error("lost").cast("int").alias("id")), path
        )
    assert_same_rows(
        replace_table(spark.read.parquet(path).withColumn("id", F.col("id") + 1), path),
        [(2, 1)],
    )
    (backup_dir,) = tmp_path.glob("_replaced-table-*")
    assert_same_rows(
        spark.read.parquet(*map(str, backup_dir.glob("*.parquet"))), [(1, 1)]
    )


def test_replace_table_recovers_from_failure_between_renames(
    spark, table, tmp_path, monkeypatch
):
    path = f"{tmp_path}/table"
    replace_table(table(SCHEMA, [(1, 1)]), path)
    fail_once(monkeypatch, files, "_move", call=2, afterwards=True)
    with pytest.raises(Outage):
        replace_table(table(SCHEMA, [(2, 2)]), path)
    assert files.is_write_complete(spark, path)
    assert_same_rows(spark.read.parquet(path), [(2, 2)])


def test_failed_json_write_preserves_existing_file(spark, folder):
    files.write_json(spark, f"{folder}/latest.json", {"run": 1})
    with pytest.raises(TypeError):
        files.write_json(spark, f"{folder}/latest.json", {"run": object()})
    assert files.read_json(spark, f"{folder}/latest.json") == {"run": 1}
    files.write_json(spark, f"{folder}/latest.json", {"run": 22})
    assert files.read_json(spark, f"{folder}/latest.json") == {"run": 22}


def test_only_committed_loads_are_visible_and_skipped_on_retry(spark, table, folder):
    coordinator = LoadCoordinator(spark, folder)

    def run_load(value, writer_batch, commit=True):
        if load := coordinator.begin(writer_batch):
            LoadTable(spark, f"{folder}/rows", SCHEMA, load, "part").add(
                table(SCHEMA, [(value, value)] * 2)
            )
            if commit:
                coordinator.finish(load)

    run_load(1, None)
    run_load(2, WriterBatch("stream", 0), commit=False)
    run_load(3, WriterBatch("other", 0))
    run_load(4, WriterBatch("stream", 0))
    run_load(5, WriterBatch("stream", 0))
    run_load(6, None, commit=False)
    committed_df = LoadTable(
        spark, f"{folder}/rows", SCHEMA, coordinator.last(), "part"
    ).read()
    assert_same_rows(committed_df, [(1, 1), (3, 3), (4, 4)] * 2)


def test_snapshots_reuse_unchanged_partitions(spark, table, folder):
    snapshot_table = SnapshotTable(spark, folder, SCHEMA, "part")
    snapshot_table.commit(table(SCHEMA, [(1, 1), (2, 2), (3, 3)]))
    unchanged_files = snapshot_table.read([1]).inputFiles()
    snapshot_table.commit(table(SCHEMA, [(20, 2)]), replacing=[2, 3])
    assert_same_rows(snapshot_table.read(), [(1, 1), (20, 2)])
    assert snapshot_table.read([1]).inputFiles() == unchanged_files
    assert [
        path[-6:] for path in snapshot_table.superseded_folders(keep_versions=1)
    ] == ["part=2", "part=3"]


def test_failed_commit_preserves_latest_snapshot(spark, table, folder):
    snapshot_table = SnapshotTable(spark, folder, SCHEMA, "part")
    snapshot_table.commit(table(SCHEMA, [(1, 1)]))
    with pytest.raises(Exception, match="lost"):
        snapshot_table.commit(
            spark.range(9).select(
                F.raise_error("lost").cast("int").alias("id"), F.lit(1).alias("part")
            )
        )
    with pytest.raises(ValueError, match="outside"):
        snapshot_table.commit(table(SCHEMA, [(2, 1)]), replacing=[2])
    assert_same_rows(snapshot_table.read(), [(1, 1)])
    for _ in range(2):
        snapshot_table.commit(table(SCHEMA, [(2, 2)]), replacing=[2])
    (orphan_dir,) = [
        path
        for path in snapshot_table.superseded_folders(keep_versions=1)
        if "part=" not in path
    ]
    assert_same_rows(spark.read.parquet(orphan_dir), [(2, 1)])


def test_upserts_compact_small_runs_without_rewriting_large_run(spark, table, folder):
    keyed_table = KeyedTable(spark, folder, SCHEMA, ["id"], ["id"])
    expected = dict.fromkeys(range(20_000), 0)
    keyed_table.upsert(table(SCHEMA, expected.items()))
    large_run_files = set(keyed_table.read().inputFiles())
    for step in range(1, MAX_RUNS + 4):
        changes = {step % 3: -step, 30_000 + step: step}
        keyed_table.upsert(table(SCHEMA, changes.items()))
        expected |= changes
    assert_same_rows(keyed_table.read(), list(expected.items()))
    assert_same_rows(
        keyed_table.read(F.col("id") < 3, table("id int", [(1,), (1,), (7,)])),
        [(1, expected[1])],
    )
    assert large_run_files <= set(keyed_table.read().inputFiles())
    assert (
        len(keyed_table.commits.latest()) < MAX_RUNS
        and keyed_table.superseded_folders()
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("bigint", int),
        ("string", "it's é{:09}".format),
        ("timestamp", lambda n: timestamp_at(n + 1e-6)),
    ],
)
def test_ranges_cover_all_values_and_exclude_large_gaps(table, kind, value):
    included_keys = [value(n) for n in (*range(0, 12_000, 61), 9_000_000)]
    ranges = Ranges.of(
        table(f"key {kind}", [(key,) for key in (*included_keys, None)]), "key"
    )
    df = table(f"key {kind}", [(key,) for key in (*included_keys, value(5_000_000))])
    assert len(ranges.bounds) == MAX_RANGES
    assert_same_rows(df.filter(ranges.hold("key")), [(key,) for key in included_keys])
    assert df.filter(Ranges.of(df.limit(0), "key").hold("key")).count() == 0


def test_event_table_expires_rows_between_appends(spark, table, folder):
    schema = "id int, ts timestamp, log_date date"
    event_table = EventTable(spark, folder, schema, "ts")

    def append_and_read_ids(*offsets_s):
        event_table.add_new(
            table(
                schema,
                [
                    (offset_s, timestamp_at(offset_s), timestamp_at(offset_s).date())
                    for offset_s in offsets_s
                ],
            ),
            ["id"],
        )
        return sorted(row.id for row in event_table.read().collect())

    assert append_and_read_ids(-90_000, -5, 10, 20) == [-90_000, -5, 10, 20]
    assert (
        event_table.expire(timestamp_at(20))
        == event_table.expire(timestamp_at(-9))
        == [f"{folder}/log_date=2025-03-{day}" for day in (29, 30)]
    )
    assert append_and_read_ids(-5, 15, 20, 30) == [20, 30]


def test_single_file_is_split_into_batches_without_data_loss(spark, small_data):
    batches = read_in_batches(spark, small_data, "order_requests", batches=4)
    assert len(batches) == 4
    combined_rows = [row for batch_df in batches for row in to_sorted_rows(batch_df)]
    assert_same_rows(combined_rows, read_table(spark, small_data, "order_requests"))


def test_feature_store_ingest_is_idempotent_and_order_independent(
    spark, odd_data, folder
):
    store = FeatureStore(spark, folder)
    batches = [
        to_records(batch_df)
        for batch_df in read_in_batches(spark, odd_data, "card_transactions")
    ]
    for batch_id, batch_index in [(0, 2), (1, 0), (1, 0), (2, 1)]:
        store.ingest(batches[batch_index], WriterBatch("test", batch_id))
    store.ingest(batches[2], history=False)
    history = to_sorted_rows(store.history())
    assert_same_rows(history, run_sql(FEATURE_STORE_INGEST, odd_data))
    assert_same_rows(store.online(), run_sql(ONLINE_FEATURES_UPSERT, odd_data))
    reject_reasons = [row.reject_reason for row in store.refused().collect()]
    assert set(reject_reasons) == {"missing:transaction_id", "missing:event_time"}
    assert len(history) + len(reject_reasons) == len(odd_rows()["card_transactions"])
    with pytest.raises(ValueError, match="must have the fields"):
        store.ingest(batches[0].drop("hour_sin"))


def test_log_ingest_is_idempotent(spark, odd_data, folder):
    logs_path = table_path(odd_data, "container_logs")
    ingest_logs(spark, f"{logs_path}/part-1.parquet", folder)
    assert_same_rows(
        ingest_logs(spark, logs_path, folder).drop("log_date"),
        run_sql(CONTAINER_LOG_INGEST, odd_data),
    )
    matches_df = search_log_table(
        spark, folder, "ERROR", namespace="production"
    ).select("entry_id")
    assert_same_rows(
        matches_df, run_sql(f"SELECT entry_id FROM ({SEARCH_LOGS})", odd_data)
    )


def test_predictions_expire_just_after_ttl(spark, odd_data, folder):
    retained_df = retention.expire_predictions(
        spark, folder, PREDICTION_CLEANUP_TIME, table_path(odd_data, "prediction_log")
    )
    assert_same_rows(
        retention.expire_predictions(spark, folder, PREDICTION_CLEANUP_TIME),
        retained_df,
    )
    after_expiry_df = retention.expire_predictions(
        spark, folder, PREDICTION_CLEANUP_TIME + timedelta(seconds=0.5)
    )
    assert_same_rows(
        after_expiry_df,
        [row for row in odd_rows()["prediction_log"] if row[2] in (None, 1745744401)],
    )
    assert_same_rows(read_log(spark, folder), after_expiry_df)


def test_telemetry_retention_is_applied_in_place(spark, odd_data, folder):
    source_paths = table_path(odd_data, "metric_samples"), table_path(
        odd_data, "container_logs"
    )
    retention.expire_telemetry(spark, folder, timestamp_at(0), *source_paths)
    metrics_table = retention.METRICS_RETENTION.table(spark, folder)
    retained_files = metrics_table.read([date(2025, 3, 31)]).inputFiles()

    cleanup_time = timestamp_at(15 * 86400 - 120)
    retention.expire_telemetry(spark, folder, cleanup_time)
    retained_rows = [
        row for row in odd_rows()["metric_samples"] if row[9] >= timestamp_at(-120)
    ]
    assert_same_rows(metrics_table.read().drop("data_date"), retained_rows)
    assert metrics_table.read([date(2025, 3, 31)]).inputFiles() == retained_files
    assert [
        path[-10:] for path in metrics_table.superseded_folders(keep_versions=1)
    ] == ["2025-03-30"]
    assert retention.LOGS_RETENTION.table(spark, folder).read().count() == 0
    assert {
        row.dropped_rows
        for row in retention.expire_telemetry(spark, folder, cleanup_time).collect()
    } == {0}
