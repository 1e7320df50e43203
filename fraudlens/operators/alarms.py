"""Alarms on a service's error rate and CPU utilization.

Each alarm has two steps: aggregate events per job and tumbling period, then evaluate the aggregates.
The aggregates are additive, which lets the streaming jobs handle late events. Evaluation uses a window
partitioned by job. It has at most one row per period, so high-traffic jobs do not cause skew.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fraudlens.functions.numbers import is_finite
from fraudlens.functions.times import (
    MINUTE,
    period_index_to_timestamp,
    period_index,
    period_start,
)
from fraudlens.operators.traffic import request_count_aggs
from fraudlens.session import checkpoint_dataframe

CPU_METRIC = "CPUUtilization"

# Takes a condition name and a number of trailing periods, and counts the periods that met the condition.
ConditionCounter = Callable[[str, int], Column]


def _error_percent() -> Column:
    return F.try_divide(F.col("errors") * 100, "requests")


def _mean_cpu() -> Column:
    return F.col("cpu_sum") / F.col("samples")


@dataclass(frozen=True)
class ErrorRule:
    """Alarm while the error rate exceeds ``percent`` in at least ``breaches`` of the last ``periods_seen`` periods."""

    period: timedelta = timedelta(minutes=5)
    percent: float = 1
    breaches: int = 2
    periods_seen: int = 2

    def conditions(self) -> dict[str, Column]:
        """Return the named conditions to evaluate for each period."""
        return {"breach": F.col("errors") * 100 > F.col("requests") * self.percent}

    def state(self, count_matches: ConditionCounter) -> Column:
        """Return the alarm state: ``ALARM`` or ``OK``."""
        return F.when(
            count_matches("breach", self.periods_seen) >= self.breaches, "ALARM"
        ).otherwise("OK")


@dataclass(frozen=True)
class CpuRule:
    """Scale out after ``high_periods`` in a row above ``high`` percent, and in after ``low_periods`` below ``low``."""

    period: timedelta = MINUTE
    high: float = 70
    high_periods: int = 2
    low: float = 20
    low_periods: int = 3

    @property
    def periods_seen(self) -> int:
        """The number of periods in the evaluation window."""
        return max(self.high_periods, self.low_periods)

    def conditions(self) -> dict[str, Column]:
        """Return the per-period conditions. The mean is rounded so summation order cannot change the result."""
        avg_cpu = F.round(_mean_cpu(), 6)
        return {"high": avg_cpu > self.high, "low": avg_cpu < self.low}

    def state(self, count_matches: ConditionCounter) -> Column:
        """Return the CPU state: ``HIGH``, ``LOW`` or ``OK``."""
        return (
            F.when(
                count_matches("high", self.high_periods) == self.high_periods, "HIGH"
            )
            .when(count_matches("low", self.low_periods) == self.low_periods, "LOW")
            .otherwise("OK")
        )


Rule = ErrorRule | CpuRule


def _job_period_window() -> WindowSpec:
    return Window.partitionBy("job").orderBy("period")


def _state(rule: Rule, ago: int = 0) -> Column:
    """Return the state ``ago`` periods before each row. Missing periods do not meet any condition."""

    def count_matches(condition: str, num_periods: int) -> Column:
        return F.count_if(condition).over(
            _job_period_window().rangeBetween(1 - num_periods - ago, -ago)
        )

    return rule.state(count_matches)


def _with_conditions(tallies: DataFrame, rule: Rule) -> DataFrame:
    return tallies.withColumns(
        {
            "period": period_index(F.col("period_start"), rule.period),
            **rule.conditions(),
        }
    )


def _with_state_transitions(tallies: DataFrame, rule: Rule) -> DataFrame:
    """Add ``old_state`` and ``new_state``, filling the first periods of each gap with null aggregates.

    Those are the only empty periods in which the state can change. Trailing gaps extend to the
    latest period seen across all jobs.
    """
    period = F.col("period")
    active_period = F.col("active_period")
    evaluated = _with_conditions(tallies, rule)
    max_period = evaluated.agg(F.max(period)).scalar()
    measure_cols = [
        name
        for name in evaluated.columns
        if name not in ("job", "period", "period_start")
    ]
    return (
        evaluated.withColumn("next_period", F.lead(period).over(_job_period_window()))
        .withColumnRenamed("period", "active_period")
        .withColumn(
            "until",
            F.least(
                F.col("next_period") - 1, active_period + rule.periods_seen, max_period
            ),
        )
        .withColumn("period", F.explode(F.sequence(active_period, "until")))
        .select(
            "job",
            period,
            period_index_to_timestamp(period, rule.period).alias("period_start"),
            *[
                F.when(period == active_period, F.col(name)).alias(name)
                for name in measure_cols
            ],
        )
        .withColumns({"old_state": _state(rule, ago=1), "new_state": _state(rule)})
    )


def tally_errors(requests: DataFrame, rule: ErrorRule = ErrorRule()) -> DataFrame:
    """Count requests and server errors per job and period. Expects deduplicated requests."""
    return requests.groupBy(
        "job", period_start(F.col("ts"), rule.period).alias("period_start")
    ).agg(*request_count_aggs())


def evaluate_error_alarms(
    tallies: DataFrame, rule: ErrorRule = ErrorRule()
) -> DataFrame:
    """Return ``alarm_state`` for each period with requests or a state change. Empty periods do not breach."""
    return (
        _with_state_transitions(tallies, rule)
        .fillna(0, ["requests", "errors"])
        .select(
            "job",
            "period_start",
            "requests",
            "errors",
            _error_percent().alias("error_pct"),
            F.col("new_state").alias("alarm_state"),
            (F.col("old_state") != F.col("new_state")).alias("changed"),
        )
        .filter((F.col("requests") > 0) | F.col("changed"))
    )


def error_state_changes(states: DataFrame) -> DataFrame:
    """Return the periods in which an alarm was raised or cleared, given the output of ``evaluate_error_alarms``."""
    return states.filter("changed").select(
        "job", "period_start", F.col("alarm_state").alias("new_state"), "error_pct"
    )


def error_incidents(
    tallies: DataFrame, stderr_logs: DataFrame, rule: ErrorRule = ErrorRule()
) -> DataFrame:
    """Return one incident per run of consecutive breaches long enough to alarm, with the job's stderr counts.

    Incidents align with period boundaries, so log entries are pre-aggregated per period and pod and
    then equi-joined. A range join would compare all pairs within a job.
    """
    breach_periods = checkpoint_dataframe(
        _with_conditions(tallies, rule)
        .filter("breach")
        .withColumn("run", F.col("period") - F.row_number().over(_job_period_window()))
        .withColumn("length", F.count("*").over(Window.partitionBy("job", "run")))
        .filter(F.col("length") >= rule.breaches)
    )
    incidents = breach_periods.groupBy("job", "run").agg(
        F.min("period_start").alias("started_at"),
        period_index_to_timestamp(F.max("period") + 1, rule.period).alias("ended_at"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.max(_error_percent()).alias("peak_error_pct"),
    )
    stderr_counts = (
        stderr_logs.groupBy(
            "job", period_index(F.col("ts"), rule.period).alias("period"), "pod"
        )
        .count()
        .join(breach_periods, ["job", "period"])
        .groupBy("job", "run")
        .agg(
            F.sum("count").alias("stderr_lines"),
            F.count_distinct("pod").alias("stderr_pods"),
        )
    )
    return (
        incidents.join(stderr_counts, ["job", "run"], "left")
        .fillna(0, ["stderr_lines", "stderr_pods"])
        .drop("run")
    )


def cpu_samples(samples: DataFrame) -> DataFrame:
    """Filter to CPU samples with a finite value."""
    return samples.filter(
        (F.col("metric") == CPU_METRIC) & is_finite(F.col("sample_value"))
    )


def cpu_aggregates() -> list[Column]:
    """Return the aggregate expressions for the ``samples`` count and ``cpu_sum``."""
    return [F.count("*").alias("samples"), F.sum("sample_value").alias("cpu_sum")]


def tally_cpu(samples: DataFrame, rule: CpuRule = CpuRule()) -> DataFrame:
    """Count and sum samples per job and period. Expects deduplicated ``cpu_samples`` output."""
    return samples.groupBy(
        "job", period_start(F.col("ts"), rule.period).alias("period_start")
    ).agg(*cpu_aggregates())


def evaluate_cpu_scaling(tallies: DataFrame, rule: CpuRule = CpuRule()) -> DataFrame:
    """Return each input period's mean CPU and ``scale_signal``: 1 to scale out, -1 to scale in, otherwise 0."""
    signal = (
        F.when(F.col("state") == "HIGH", 1)
        .when(F.col("state") == "LOW", -1)
        .otherwise(0)
    )
    states = _with_conditions(tallies, rule).withColumn("state", _state(rule))
    return states.select(
        "job",
        "period_start",
        "samples",
        _mean_cpu().alias("avg_cpu"),
        signal.alias("scale_signal"),
    )


def cpu_state_changes(tallies: DataFrame, rule: CpuRule = CpuRule()) -> DataFrame:
    """Return each job's transitions between ``OK``, ``HIGH`` and ``LOW``. A period with no samples is ``OK``."""
    changes = _with_state_transitions(tallies, rule).filter(
        F.col("old_state") != F.col("new_state")
    )
    return changes.select(
        "job", "period_start", "old_state", "new_state", _mean_cpu().alias("avg_cpu")
    )
