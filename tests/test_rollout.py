import math
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from fraudlens.plans.rollout import apply_registry_actions, history_path, record_verdict
from fraudlens.plans.serving import RolloutScoringService
from fraudlens.queries.scoring import stream_rollout_serving
from fraudlens.queries.scoring_sql import SCORE_TYPED_REQUESTS
from fraudlens.queries.selection import registry_rollout, rollout_audit
from fraudlens.sources.deliveries import read_as_stream
from fraudlens.sources.tables import EventTable, read_table, table_path
from fraudlens.streaming.ingest import start_rollout_serving
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.failures import fail_once, fail_and_resume
from tests.odd_tables import timestamp_at, odd_rows, write_table

NO_DEPLOYMENT_RESPONSE = (None, None, None, None, "no_deployment", None)


def replay_actions(actions, registry):
    """Replay registry actions sequentially and return the serving periods and applied action IDs."""
    created_at = {row[1:3]: row[3] for row in registry}
    actions_by_deployment = defaultdict(list)
    for action in sorted(set(actions), key=lambda action: (action[1], action[0])):
        actions_by_deployment[action[2:4]].append(action)
    periods, applied_ids = [], set()
    for deployment_key, deployment_actions in actions_by_deployment.items():
        approved_versions, stable, canary, states = set(), None, None, {}
        for action_id, ts, _, group, version, action_type in deployment_actions:
            if (group, version) not in created_at or created_at[group, version] > ts:
                continue
            if action_type == "approve":
                approved_versions.add(version)
            elif action_type == "reject":
                approved_versions.discard(version)
                stable, canary = (
                    None if slot == version else slot for slot in (stable, canary)
                )
            elif action_type == "deploy_canary" and version in approved_versions:
                canary = version
            elif action_type in ("promote", "roll_back") and version == canary:
                stable, canary = version if action_type == "promote" else stable, None
            else:
                continue
            applied_ids.add(action_id)
            states[ts] = stable, canary
        start_times = [
            next(timestamps) for _, timestamps in groupby(states, states.get)
        ]
        for start, end in zip(start_times, [*start_times[1:], None]):
            if any(slots := states[start]):
                weights = (
                    (80, 20)
                    if all(slots)
                    else tuple(100 * bool(slot) for slot in slots)
                )
                periods.append((*deployment_key, start, end, *slots, *weights))
    return periods, applied_ids


def test_rollout_history_matches_sequential_replay(spark, small_data):
    tables = [
        to_sorted_rows(read_table(spark, small_data, name))
        for name in ("registry_actions", "model_registry")
    ]
    periods, _ = replay_actions(*tables)
    assert_same_rows(registry_rollout(spark, small_data), periods)


def test_incremental_run_with_late_actions_matches_full_replay(
    spark, odd_data, folder, many_tasks
):
    actions_path = table_path(odd_data, "registry_actions")
    registry_path = table_path(odd_data, "model_registry")
    apply_registry_actions(
        spark, f"{actions_path}/part-0.parquet", registry_path, folder
    )
    periods, applied_ids = replay_actions(
        odd_rows()["registry_actions"], odd_rows()["model_registry"]
    )
    assert len(periods) > 50
    assert_same_rows(
        apply_registry_actions(
            spark, f"{actions_path}/part-[12].parquet", registry_path, folder
        ),
        periods,
    )

    audit_rows = spark.read.parquet(f"{folder}/audit_trail").collect()
    assert (
        len(audit_rows) == 900
        and {row.action_id for row in audit_rows if row.refusal is None} == applied_ids
    )
    open_periods = [period for period in periods if period[3] is None]
    expected_deployments = [
        (*period[:2], version, "x")
        for period in open_periods
        for version in period[4:6]
        if version
    ]
    deployments_df = spark.read.parquet(f"{folder}/deployments")
    assert_same_rows(
        deployments_df.select(
            "site_id", "model_group", "model_version", "artifact_path"
        ),
        expected_deployments,
    )


def test_audit_records_reason_for_each_refused_action(spark, tmp_path):
    created_at = next(
        row[3] for row in odd_rows()["model_registry"] if row[1:3] == ("card-fraud", 2)
    )
    steps = [
        (2, "approve", "version_not_made_yet", None, None),
        (2, "deploy_canary", "not_approved", None, None),
        (2, "Approve", "unknown_action", None, None),
        (2, "approve", None, None, None),
        (2, "deploy_canary", None, None, 2),
        (None, "promote", "unknown_version", None, 2),
        (2, "promote", None, 2, None),
        (2, "roll_back", "not_the_canary", 2, None),
        (2, "reject", None, None, None),
    ]
    audit_rows = [
        (index, created_at + timedelta(seconds=index - 1), 1, "card-fraud", *step)
        for index, step in enumerate(steps)
    ]
    write_table(
        tmp_path / "registry_actions.parquet",
        "registry_actions",
        [row[:6] for row in audit_rows] * 2,
    )
    write_table(
        tmp_path / "model_registry.parquet",
        "model_registry",
        odd_rows()["model_registry"],
    )
    assert_same_rows(rollout_audit(spark, str(tmp_path)), audit_rows)


def test_verdicts_other_than_hold_are_recorded_as_actions(
    spark, odd_data, tmp_path, folder
):
    actions = [
        (action_id, timestamp_at(10), 1, "card-fraud", 2, action_type)
        for action_id, action_type in enumerate(["approve", "deploy_canary"])
    ]
    assert record_verdict(spark, folder, "hold", 1, 2, timestamp_at(20)).count() == 0
    for _ in range(2):
        record_verdict(spark, folder, "promote", 1, 2, timestamp_at(30))
    with pytest.raises(ValueError):
        record_verdict(spark, folder, "approve", 1, 2, timestamp_at(40))
    actions_path = write_table(tmp_path / "log", "registry_actions", actions)
    history_df = apply_registry_actions(
        spark, actions_path, table_path(odd_data, "model_registry"), folder
    )
    assert [row[2:] for row in to_sorted_rows(history_df)] == [
        (timestamp_at(10), timestamp_at(30), None, 2, 0, 100),
        (timestamp_at(30), None, 2, None, 100, 0),
    ]
    assert spark.read.parquet(f"{folder}/audit_trail").count() == 3
    assert_same_rows(
        spark.read.parquet(f"{folder}/approvals"), [(1, "card-fraud", 2, "Approved")]
    )


def test_serving_resumes_and_quarantines_requests_for_version_without_model(
    spark, odd_data, tmp_path, monkeypatch
):
    actions = [
        (action_id, timestamp_at(0), 7, "group1", 22, action_type)
        for action_id, action_type in enumerate(["approve", "deploy_canary"])
    ]
    job_dir = f"{tmp_path}/job"
    registry_path = table_path(odd_data, "model_registry")
    apply_registry_actions(
        spark,
        write_table(tmp_path / "log", "registry_actions", actions),
        registry_path,
        job_dir,
    )
    requests_df = read_as_stream(spark, odd_data, "score_requests")
    fail_once(monkeypatch, EventTable, "add_new", call=5, afterwards=True)
    fail_and_resume(
        lambda: start_rollout_serving(
            requests_df, history_path(job_dir), registry_path, 7, "group1", job_dir
        )
    )

    service = RolloutScoringService(spark, job_dir)
    request_times = {row[0]: row[1] for row in odd_rows()["score_requests"]}
    reject_reasons = {
        row[0]: row[1] or "no_model"
        for row in to_sorted_rows(run_sql(SCORE_TYPED_REQUESTS, odd_data))
    }
    expected = [
        (
            (request_id, 22, reason)
            if request_times[request_id] >= timestamp_at(0)
            else (request_id, None, "no_deployment")
        )
        for request_id, reason in reject_reasons.items()
    ]
    assert_same_rows(
        service.rejected.read().select("request_id", "served_version", "reject_reason"),
        expected,
    )
    assert service.log.read().count() == 0


def test_requests_are_served_by_versions_deployed_at_request_time(spark, odd_data):
    actions = [
        action
        for action in odd_rows()["registry_actions"]
        if action[2:4] == (1, "card-fraud")
    ]
    periods, _ = replay_actions(actions, odd_rows()["model_registry"])
    request_times = {
        row[0]: row[1] for row in odd_rows()["score_requests"] if row[2] == "/predict"
    }

    def get_expected_responses(variant):
        statement = SCORE_TYPED_REQUESTS.replace(
            "r.model_variant = 'canary'", f"'{variant}' = 'canary'"
        )
        return {
            row[0]: row[1:3] for row in to_sorted_rows(run_sql(statement, odd_data))
        }

    responses_by_version = {
        1: get_expected_responses("stable"),
        2: get_expected_responses("canary"),
    }
    actual = to_sorted_rows(stream_rollout_serving(spark, odd_data))
    expected = []
    for (request_id, ts), (*_, variant, _, _, _) in zip(
        sorted(request_times.items()), actual, strict=True
    ):
        slots = next(
            (
                row[4:6]
                for row in periods
                if row[2] <= ts and (row[3] is None or ts < row[3])
            ),
            None,
        )
        version = slots and slots[variant == "canary"]
        response = (
            (*slots, variant, version, *responses_by_version[version][request_id])
            if slots
            else NO_DEPLOYMENT_RESPONSE
        )
        expected.append((request_id, *response))
    assert_same_rows(actual, expected)
    split_variants = [row[3] for row in actual if row[1] and row[2]]
    assert len(split_variants) > 10 and abs(
        split_variants.count("canary") - len(split_variants) / 5
    ) <= 2 * math.sqrt(len(split_variants))
