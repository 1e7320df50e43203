import math
import random
from datetime import timedelta
from itertools import pairwise

import pytest

from fraudlens.operators import alarms, logs, series
from fraudlens.plans.telemetry import notifications_table, watch_error_rate
from fraudlens.queries import metrics
from fraudlens.queries.health import latency_percentiles_approx
from fraudlens.queries.health_sql import STREAM_ERROR_ALARM
from fraudlens.schemas import TABLES
from fraudlens.session import get_shuffle_partitions
from fraudlens.sources import tables
from fraudlens.sources.tables import table_path
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.odd_tables import timestamp_at, write_table

SAMPLE_SCHEMA = TABLES["metric_samples"]
ERROR_COUNT_SCHEMA = (
    "job string, period_start timestamp, requests bigint, errors bigint"
)


def sample(offset_s, value, namespace=None):
    return (
        "counter",
        "job",
        namespace,
        "pod",
        None,
        None,
        None,
        None,
        None,
        timestamp_at(offset_s),
        value,
    )


def test_rate_handles_counter_reset_and_extrapolates_to_window(table):
    points = zip([60, 120, 180, 240, 300], [100.0, 160.0, 30.0, 90.0, 150.0])
    rates_df = series.counter_rates(
        table(SAMPLE_SCHEMA, [sample(*point) for point in points])
    )
    assert (timestamp_at(300), 210.0, 0.875) in to_sorted_rows(
        rates_df.select("eval_time", "increase", "rate")
    )


def reference_rate(points, window_end, window_length):
    window_points = [
        (offset_s, value)
        for offset_s, value in points
        if window_end - window_length < offset_s <= window_end
    ]
    if len(window_points) < 2:
        return None
    increase = sum(
        current - previous if current >= previous else current
        for (_, previous), (_, current) in pairwise(window_points)
    )
    sampled_duration = window_points[-1][0] - window_points[0][0]
    avg_interval = sampled_duration / (len(window_points) - 1)
    boundary_gaps = (
        window_points[0][0] - window_end + window_length,
        window_end - window_points[-1][0],
    )
    start_extension, end_extension = (
        avg_interval / 2 if gap >= 1.1 * avg_interval else gap for gap in boundary_gaps
    )
    if increase > 0 and window_points[0][1] >= 0:
        start_extension = min(
            start_extension, sampled_duration * window_points[0][1] / increase
        )
    return (
        timestamp_at(window_end),
        increase,
        increase
        * (sampled_duration + start_extension + end_extension)
        / sampled_duration
        / window_length,
    )


@pytest.mark.parametrize("minutes", [1, 5, 15])
def test_rates_match_reference_implementation(table, minutes):
    rng = random.Random(minutes)
    counter_value = 0.0
    points = []
    for offset_us in sorted(rng.sample(range(-6_000_000_000, 6_000_000_000), 300)):
        counter_value = rng.choice([counter_value + rng.random()] * 8 + [0.0, -1.0])
        points.append((offset_us / 1e6, counter_value))
    rates_df = series.counter_rates(
        table(SAMPLE_SCHEMA, [sample(*point) for point in points * 2]),
        timedelta(minutes=minutes),
    )
    expected = filter(
        None,
        (
            reference_rate(points, window_end, 60 * minutes)
            for window_end in range(-6000, 7200, 60)
        ),
    )
    assert_same_rows(rates_df.select("eval_time", "increase", "rate"), list(expected))


@pytest.mark.parametrize("query", [metrics.service_dashboard, metrics.counter_rates])
def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch, query):
    def get_partition_counts(num_jobs):
        label_sets = [
            ("http_requests_total", f"job-{job:02}", None, "pod", *[None] * 5)
            for job in range(num_jobs)
        ]
        rows = [
            (*labels, timestamp_at(60 * minute), float(minute))
            for labels in label_sets
            for minute in range(5)
        ]
        path = tmp_path / str(num_jobs) / "metric_samples.parquet"
        write_table(path, "metric_samples", rows, parts=num_jobs)
        expected_df = query(spark, str(path.parent))
        with monkeypatch.context() as patch:
            patch.setattr(
                tables,
                "DENSE_BYTES_PER_TASK",
                max(file.stat().st_size for file in path.iterdir()),
            )
            result_df = query(spark, str(path.parent))
        assert_same_rows(result_df, expected_df)
        session = result_df.sparkSession
        return session.read.parquet(
            str(path)
        ).rdd.getNumPartitions(), get_shuffle_partitions(session)

    original_conf = spark.conf.getAll
    assert [get_partition_counts(6), get_partition_counts(24)] == [(6, 6), (24, 24)]
    assert spark.conf.getAll == original_conf


def test_quantiles_interpolate_within_buckets(table):
    default_bounds = [0.1, 0.5, 1.0, math.inf]
    cases = [
        (default_bounds, [50, 90, 98, 100], (0.1, 0.8125, 1.0)),
        (default_bounds, [0.3, 0.3, 0.3, 2 * (0.1 + 0.2)], (0.1, 1.0, 1.0)),
        (default_bounds, [100, 90, 90, 90], (0.05, 0.095, 0.099)),
        (default_bounds, [0, 0, 0, 0], (None,) * 3),
        ([0.1, 0.5], [1, 2], (None,) * 3),
        ([math.inf], [5], (None,) * 3),
        ([], [], (None,) * 3),
    ]
    rows = [
        (case_id, list(zip(bounds, counts)))
        for case_id, (bounds, counts, _) in enumerate(cases)
    ]
    histograms_df = table(
        "number int, buckets array<struct<bound: double, count: double>>", rows
    )
    quantiles_df = series.with_quantiles(
        histograms_df, {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )
    assert_same_rows(
        quantiles_df,
        [(case_id, *expected) for case_id, (*_, expected) in enumerate(cases)],
    )


def test_label_matchers_require_full_match_and_treat_null_as_empty(table):
    samples_df = table(
        SAMPLE_SCHEMA,
        [
            sample(0, 1.0, namespace)
            for namespace in ("dev", "dev-tools", "dev\n", "", None)
        ],
    )

    def select_namespaces(**matchers):
        return {
            row.kube_namespace
            for row in series.select_series(samples_df, "counter", **matchers).collect()
        }

    assert select_namespaces(matches={"kube_namespace": "dev|tools"}) == {"dev"}
    assert select_namespaces(matches={"kube_namespace": "|dev-.*"}) == {
        None,
        "",
        "dev-tools",
    }
    assert select_namespaces(equals={"kube_namespace": "", "job": "job"}) == {None, ""}


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_latency_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    requests_pdf = run_sql(
        "SELECT DISTINCT * FROM http_requests WHERE isfinite(duration_s)", data_dir
    ).to_pandas()
    hours = requests_pdf.ts.dt.tz_convert("UTC").dt.floor("h")
    durations_by_job_hour = {
        key: group.duration_s for key, group in requests_pdf.groupby(["job", hours])
    }
    for job, hour, count, *percentiles in to_sorted_rows(
        latency_percentiles_approx(spark, data_dir)
    ):
        durations = durations_by_job_hour.pop((job, hour))
        assert count == len(durations)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert (durations == value).any()
            assert (durations < value).sum() <= (quantile + 0.001) * count + 1
            assert (durations <= value).sum() >= (quantile - 0.001) * count - 1
    assert not durations_by_job_hour


def collect_error_states(table, error_percentages, rule):
    error_counts = [
        ("job", timestamp_at(300 * period), 100, errors)
        for period, errors in enumerate(error_percentages)
    ]
    states_df = alarms.evaluate_error_alarms(
        table(ERROR_COUNT_SCHEMA, [row for row in error_counts if row[3] is not None]),
        rule,
    )
    return [
        (period_start, state)
        for _, period_start, *_, state, _ in to_sorted_rows(states_df)
    ]


def test_missing_data_clears_alarm_and_one_percent_error_rate_does_not_breach(table):
    expected = [
        (timestamp_at(300 * period), state)
        for period, state in enumerate(["OK", "ALARM", "OK", "OK", "OK"])
    ]
    assert (
        collect_error_states(table, [2, 2, None, 2, 1], alarms.ErrorRule()) == expected
    )


def test_alarm_supports_m_out_of_n_breaching_periods(table):
    states = collect_error_states(
        table,
        [9, 0, 9, 9, None, None, None, 0],
        alarms.ErrorRule(breaches=2, periods_seen=3),
    )
    expected_states = {0: "OK", 1: "OK", 2: "ALARM", 3: "ALARM", 5: "OK", 7: "OK"}
    assert states == [
        (timestamp_at(300 * period), state) for period, state in expected_states.items()
    ]


def test_each_alarm_and_recovery_is_notified_once(spark, odd_data, folder):
    for _ in range(2):
        watch_error_rate(spark, table_path(odd_data, "http_requests"), folder)
    assert_same_rows(
        notifications_table(spark, folder).read().drop("subject"),
        run_sql(STREAM_ERROR_ALARM, odd_data),
    )


@pytest.mark.parametrize(
    ("text", "found"),
    [("a/b", [1]), ('"q"', [2]), ("é", [3]), ("x\ny", [3]), ("log", [4])],
)
def test_search_matches_unescaped_message_and_ignores_json_envelope(table, text, found):
    # Synthetic log lines for this test.
    lines = [
        r'{"log": "a\/b"}',
        r'{"log": "\"q\""}',
        r'{"log": "\u00e9 x\ny"}',
        '{"log": cut off',
    ]
    rows = [
        (entry_id, timestamp_at(0), "job", "dev", "pod", line)
        for entry_id, line in enumerate(lines, start=1)
    ]
    assert [
        row.entry_id
        for row in logs.search_logs(
            table(TABLES["container_logs"], rows), text
        ).collect()
    ] == found
