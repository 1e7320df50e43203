import pyarrow.parquet as pq
import pytest

from fraudlens.operators import tasks
from fraudlens.operators.tasks import (
    TASK_SCHEMA,
    assign_task_numbers,
    parse_requests,
    request_outcomes,
    build_changelog,
)
from fraudlens.plans.tasks import TaskStore, apply_task_requests, merge_days
from fraudlens.queries.tasks_sql import TASK_DAILY_MERGE
from fraudlens.schemas import TABLES
from fraudlens.sources.commits import LoadCoordinator
from fraudlens.sources.tables import table_path
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.failures import Outage, fail_once
from tests.odd_tables import timestamp_at, odd_rows, write_table
from tests.task_model import replay_requests


def collect_live_tasks(changelog_df):
    return to_sorted_rows(tasks.states_after(changelog_df).filter("live").drop("live"))


def log(table, requests):
    return table(
        TABLES["task_requests"],
        [
            (request_id, timestamp_at(0), 1, *request)
            for request_id, request in enumerate(requests)
        ],
    )


def test_applies_requests_to_list_with_existing_tasks(table):
    steps = [
        (("GET", 1, None), (200, 1, "one", False)),
        (("GET", 999, None), (404, 999, None, None)),
        (("DELETE", 3, None), (404, 3, None, None)),
        (
            ("POST", None, '{"title": " three ", "done": true}'),
            (201, 3, "three", False),
        ),
        (("POST", 1, "{}"), (400, None, None, None)),
        (("PUT", 1, '{"done": true}'), (200, 1, "one", True)),
        (("PUT", 999, '{"done": true}'), (404, 999, None, None)),
        (("PUT", 2, '{"done": "yes"}'), (400, 2, "two", False)),
        (("DELETE", 1, None), (204, 1, None, None)),
        (("GET", 1, None), (404, 1, None, None)),
        (("DELETE", 999, None), (404, 999, None, None)),
        (("POST", None, '{"title": "four"}'), (201, 4, "four", False)),
    ]
    existing_df = table(TASK_SCHEMA, [(1, 1, "one", False), (1, 2, "two", False)])
    counters_df = table("list_id bigint, next_task_no bigint", [(1, 3)])
    changelog_df = build_changelog(
        assign_task_numbers(
            parse_requests(log(table, [request for request, _ in steps])), counters_df
        ),
        existing_df,
    )
    assert [row[2:] for row in to_sorted_rows(request_outcomes(changelog_df))] == [
        outcome for _, outcome in steps
    ]
    assert to_sorted_rows(
        tasks.states_after(changelog_df).select("task_no", "title", "live")
    ) == [
        (1, "one", False),
        (3, "three", True),
        (4, "four", True),
    ]


@pytest.mark.parametrize(("atomic", "title"), [(False, "new"), (True, "old")])
def test_patch_with_invalid_done_updates_title_unless_atomic(table, atomic, title):
    requests_df = log(
        table,
        [
            ("POST", None, '{"title": "old"}'),
            ("PUT", 1, '{"title": "new", "done": "yes"}'),
        ],
    )
    assert collect_live_tasks(
        build_changelog(assign_task_numbers(parse_requests(requests_df, atomic)))
    ) == [(1, 1, title, False)]


def test_rebuild_matches_sequential_replay(spark, odd_data, folder, many_tasks):
    expected_outcomes, expected_tasks = replay_requests(odd_rows()["task_requests"])
    assert_same_rows(
        apply_task_requests(spark, table_path(odd_data, "task_requests"), folder),
        expected_tasks,
    )
    assert_same_rows(spark.read.parquet(f"{folder}/outcomes"), expected_outcomes)
    for task_list in TaskStore(spark, folder).lists().collect():
        assert task_list.next_task_no == 1 + sum(
            outcome[1:3] == (task_list.list_id, 201) for outcome in expected_outcomes
        )


def test_merge_writes_only_changed_rows(spark, table, odd_data, tmp_path, folder):
    apply_task_requests(spark, table_path(odd_data, "task_requests"), folder)
    existing_files = set(tmp_path.rglob("*.parquet"))
    request_df = table(
        TABLES["task_requests"],
        [(10**6, timestamp_at(10**6), 1, "POST", None, '{"title": "new"}')],
    )
    TaskStore(spark, folder).merge(parse_requests(request_df))
    new_file_row_counts = [
        pq.read_metadata(path).num_rows
        for path in set(tmp_path.rglob("*.parquet")) - existing_files
    ]
    assert new_file_row_counts == [1, 1, 1]


def test_daily_merges_resume_after_failure_and_apply_late_requests(
    spark, odd_data, tmp_path, folder, monkeypatch
):
    rows = odd_rows()["task_requests"]
    full_log_path = table_path(odd_data, "task_requests")
    on_time_rows = [row for row in rows if row[1] >= timestamp_at(-86400) or row[0] % 5]
    on_time_path = write_table(tmp_path / "punctual", "task_requests", on_time_rows)
    fail_once(monkeypatch, LoadCoordinator, "finish", call=2, afterwards=False)
    with pytest.raises(Outage):
        merge_days(spark, on_time_path, folder)
    store = TaskStore(spark, folder)
    assert {row.merge_date for row in tasks.daily_totals(store.trail()).collect()} == {
        timestamp_at(-86401).date()
    }
    merge_days(spark, on_time_path, folder)

    assert_same_rows(
        merge_days(spark, full_log_path, folder), run_sql(TASK_DAILY_MERGE, odd_data)
    )
    assert_same_rows(store.tasks(), replay_requests(rows)[1])
    last_load = store.loads.last()
    merge_days(spark, full_log_path, folder)
    assert store.loads.last() == last_load
