"""Streaming health and alarm tables that stay exact despite late or duplicate events.

Each rollup maintains three tables, all partitioned by event hour: the deduplication keys of processed events,
additive aggregates per job and period, and the report derived from those aggregates. A batch is deduplicated only
against its own time ranges and rewrites only the affected partitions, so its cost does not grow with history.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.times import HOUR, period_index
from fraudlens.operators import alarms, traffic
from fraudlens.schemas import SERIES_LABELS
from fraudlens.session import persisted, run_concurrently
from fraudlens.sources.commits import WriterBatch, LoadSnapshot, LoadCoordinator
from fraudlens.sources.ranges import Ranges
from fraudlens.sources.snapshots import SnapshotTable
from fraudlens.sources.tables import (
    LoadTable,
    collect_partition_values,
    exclude_existing_keys,
)
from fraudlens.streaming.runner import start_foreach_batch

EVENT_HOUR = "event_hour"
AGGREGATION_KEY = ["job", "period_start"]

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Rollup:
    """Definition of a report table that is incrementally maintained from events.

    ``narrow`` selects the relevant rows and columns, and ``identity`` is the deduplication key.
    The aggregation period must divide an hour evenly, and a report row may depend only on aggregates
    within an hour of its ``report_time``.
    """

    narrow: Transform
    identity: Sequence[str]
    tally: Transform
    report: Transform
    report_schema: str
    report_time: str = "period_start"

    def table(
        self, spark: SparkSession, output_dir: str, load: LoadSnapshot
    ) -> SnapshotTable:
        """Return the report table in a stream's output directory."""
        schema = f"{self.report_schema}, {EVENT_HOUR} bigint"
        return SnapshotTable(
            spark, f"{output_dir}/report", schema, EVENT_HOUR, load=load
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the report table as of the last committed batch."""
        return (
            self.table(spark, output_dir, LoadCoordinator(spark, output_dir).last())
            .read()
            .drop(EVENT_HOUR)
        )

    def update(
        self, batch_df: DataFrame, output_dir: str, load: LoadSnapshot
    ) -> set[int]:
        """Merge a batch of ``narrow`` output into all three tables and return the report hours that were recomputed."""
        spark = batch_df.sparkSession
        with persisted(_with_event_hour(batch_df.distinct(), "ts")) as events_df:
            hours = collect_partition_values(events_df, EVENT_HOUR)
            keys_df = events_df.select(*self.identity, EVENT_HOUR)
            seen_table = LoadTable(
                spark, f"{output_dir}/seen", keys_df.schema, load, EVENT_HOUR, time="ts"
            )
            in_batch_ranges = (
                F.lit(False) if load.is_first else Ranges.of(events_df, "ts").hold("ts")
            )
            new_events_df = exclude_existing_keys(
                events_df, seen_table.read(hours).filter(in_batch_ranges), self.identity
            )
            increments_df = _with_event_hour(self.tally(new_events_df), "period_start")
            aggregate_table = SnapshotTable(
                spark,
                f"{output_dir}/tallies",
                increments_df.schema,
                EVENT_HOUR,
                load=load,
            )
            # Include the latest stored hour: as event time advances, jobs last seen there turn out to have stopped reporting.
            affected_hours = _include_adjacent_hours(
                hours.union(sorted(map(int, aggregate_table.partitions()))[-1:])
            )

            def update_aggregates_and_report() -> None:
                _merge_aggregates(aggregate_table, increments_df, hours)
                report_df = self.report(
                    aggregate_table.read(_include_adjacent_hours(affected_hours)).drop(
                        EVENT_HOUR
                    )
                )
                affected_df = _with_event_hour(report_df, self.report_time).filter(
                    F.col(EVENT_HOUR).isin(affected_hours)
                )
                self.table(spark, output_dir, load).commit(
                    affected_df, replacing=affected_hours
                )

            run_concurrently(
                spark, update_aggregates_and_report, lambda: seen_table.add(keys_df)
            )
        return affected_hours


SERVICE_HEALTH = Rollup(
    narrow=lambda requests_df: requests_df.select(
        "request_id", "job", "ts", "status_code", "duration_s"
    ),
    identity=["request_id", "ts"],
    tally=traffic.tally_health,
    report=traffic.sliding_health,
    report_schema="""
        job string, window_start timestamp, requests bigint, request_rate double, error_pct double, p95_s double""",
    report_time="window_start",
)
ERROR_ALARM = Rollup(
    narrow=lambda requests_df: requests_df.select(
        "request_id", "job", "ts", "status_code"
    ),
    identity=["request_id", "ts"],
    tally=alarms.tally_errors,
    report=lambda aggregates_df: alarms.error_state_changes(
        alarms.evaluate_error_alarms(aggregates_df)
    ),
    report_schema="job string, period_start timestamp, new_state string, error_pct double",
)
CPU_ALARMS = Rollup(
    narrow=alarms.cpu_samples,
    identity=[*SERIES_LABELS, "ts"],
    tally=alarms.tally_cpu,
    report=alarms.cpu_state_changes,
    report_schema="job string, period_start timestamp, old_state string, new_state string, avg_cpu double",
)


def _with_event_hour(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(EVENT_HOUR, period_index(F.col(time_col), HOUR))


def _include_adjacent_hours(hours: set[int]) -> set[int]:
    return {hour + offset for hour in hours for offset in (-1, 0, 1)}


def _merge_aggregates(
    aggregate_table: SnapshotTable, increments_df: DataFrame, hours: set[int]
) -> None:
    key_cols = [*AGGREGATION_KEY, EVENT_HOUR]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in key_cols
    ]
    aggregate_table.commit(
        aggregate_table.read(hours)
        .unionByName(increments_df)
        .groupBy(*key_cols)
        .agg(*sum_exprs),
        replacing=hours,
    )


def start_rollup(
    rollup: Rollup,
    events_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains a rollup. Late events count toward their own period and remove rows they invalidate."""

    def process_batch(batch_df: DataFrame, writer_batch: WriterBatch) -> None:
        coordinator = LoadCoordinator(batch_df.sparkSession, output_dir)
        if load := coordinator.begin(writer_batch):
            rollup.update(batch_df, output_dir, load)
            coordinator.finish(load)

    return start_foreach_batch(
        rollup.narrow(events_df), process_batch, output_dir, trigger_interval
    )
