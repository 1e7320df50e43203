"""Physical plan tests for predicate pushdown, column pruning and shuffle counts."""

import re

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.ordered import compute_running_aggregates, running_sum
from fraudlens.operators.sampling import stratified_split
from fraudlens.operators.scaling import Scaler
from fraudlens.operators.training import TrainingSet
from fraudlens.queries import (
    drift,
    feature_store,
    health,
    logs,
    metrics,
    quality,
    selection,
    transactions,
)


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (drift.recent_predictions, "GreaterThanOrEqual(logged_at,2025-03-31T00:00:00)"),
        (metrics.select_series, "EqualTo(metric,http_requests_total)"),
        (metrics.variant_dashboard, "EqualTo(route,/predict)"),
        (metrics.pod_counts, "In(kube_namespace, [dev,production,staging])"),
        (health.cpu_alarms, "EqualTo(metric,CPUUtilization)"),
        (logs.search_logs, "StringContains(raw_line,ERROR)"),
        (quality.classification_metrics, "In(is_fraud, [0,1])"),
    ],
)
def test_filters_are_pushed_down(plan_of, query, pushed):
    assert pushed in "".join(re.findall("PushedFilters: .*", plan_of(query)))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (transactions.label_summary, "is_fraud:bigint"),
        (drift.score_histogram, "logged_at:string,fraud_probability:string"),
        (
            health.latency_percentiles_approx,
            "request_id:bigint,ts:timestamp,job:string,duration_s:double",
        ),
    ],
)
def test_unused_columns_are_pruned(plan_of, query, columns):
    assert set(re.findall("ReadSchema: struct<(.*)>", plan_of(query))) == {columns}


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (drift.recent_predictions, 0),
        (transactions.standard_scale, 0),
        (quality.classification_metrics, 1),
        (selection.candidate_runs, 1),
        (drift.daily_drift_empirical, 1),
        (metrics.counter_rates, 1),
        (metrics.pod_counts, 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, query, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(query), re.MULTILINE)) == shuffles
    )


@pytest.mark.parametrize(
    "query",
    [metrics.service_dashboard, metrics.latency_quantiles, metrics.flagged_rate],
)
def test_dashboards_scan_once_and_shuffle_samples_once_without_unused_labels(
    plan_of, query
):
    plan = plan_of(query)
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert (
        plan.count("ReadSchema")
        == len([exchange for exchange in exchanges if "series_high" in exchange])
        == 1
    )
    assert "Join" not in plan and "pod" not in "".join(exchanges)


@pytest.mark.parametrize(
    "query",
    [metrics.latency_quantiles, metrics.service_dashboard, metrics.counter_rates],
)
def test_no_aggregation_groups_by_both_series_and_tick(plan_of, query):
    series_keys = re.findall(r"^Keys .*series_high.*", plan_of(query), re.MULTILINE)
    assert series_keys and not [keys for keys in series_keys if "tick" in keys]


def test_sample_grouping_keys_exclude_labels(plan_of):
    keys = re.findall(
        r"^Keys \[\d+\]: (.*)", plan_of(metrics.counter_rates), re.MULTILINE
    )
    assert {tuple(re.findall(r"(\w+)#", key)) for key in keys} == {
        ("series_high", "series_low", "stretch")
    }


def test_running_aggregates_shuffle_input_rows_once(spark, many_tasks, capsys):
    df = spark.range(1000).withColumns(
        {"owner": F.col("id") % 7, "payload": F.lit("x")}
    )
    compute_running_aggregates(
        df, ["owner"], ["id"], number=running_sum(F.lit(1))
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"^\(\d+\) Exchange\nInput .*payload", plan, re.MULTILINE)) == 1
    )
    assert "from_json" not in plan and "ExistingRDD" not in plan


def test_point_in_time_read_prunes_later_partitions(plan_of):
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ <= 2025-03-15",
        plan_of(feature_store.features_as_of),
    )


def test_recent_runs_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(selection.candidate_runs))


def test_json_is_parsed_once_per_row(plan_of):
    assert plan_of(logs.search_logs).count("parseJson") == 1


@pytest.fixture
def wide_examples(spark):
    features = [F.sin(F.col("id") + index).alias(f"x{index}") for index in range(16)]
    return spark.range(200).select((F.col("id") % 2).alias("is_fraud"), *features)


def test_stratified_split_hashes_once_for_whole_buckets_and_once_for_boundary_buckets(
    wide_examples, capsys
):
    stratified_split(wide_examples).explain()
    plan = capsys.readouterr().out
    assert plan.count("xxhash64(") == 2 and "Join" not in plan


def test_training_rows_are_not_rehashed_during_sort(wide_examples, capsys):
    TrainingSet(wide_examples, Scaler((), (), ()), 100, 100).spread(
        wide_examples, "is_fraud"
    ).explain()
    assert capsys.readouterr().out.count("xxhash64(") == 1
