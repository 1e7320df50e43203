"""Send pages for state changes in a streaming alarm table, and retract pages invalidated by late events.

Pages are delayed so that most late events have time to arrive. The delay never causes events to be dropped.
Messages are committed together with the alarm table, so a restart does not send duplicates.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.times import HOUR, MICROSECOND
from fraudlens.operators.alarms import CpuRule, ErrorRule
from fraudlens.sources.commits import WriterBatch, LoadSnapshot, LoadCoordinator
from fraudlens.sources.tables import LoadTable
from fraudlens.streaming.rollups import CPU_ALARMS, ERROR_ALARM, EVENT_HOUR, Rollup
from fraudlens.streaming.runner import start_foreach_batch

PAGE, RETRACTION = "page", "retraction"
WATERMARK_DELAY = timedelta(minutes=10)

_STATE_CHANGE_KEY = ["job", "period_start", "new_state"]
MESSAGE_SCHEMA = f"""
    message_id string, kind string, job string, period_start timestamp, new_state string, alarm_name string,
    {EVENT_HOUR} bigint"""


def _message_counts() -> list[Column]:
    return [
        F.count_if(F.col("kind") == kind).alias(f"{kind}s")
        for kind in (PAGE, RETRACTION)
    ]


def get_active_pages(messages_df: DataFrame) -> DataFrame:
    """Return the state changes that have more pages than retractions, along with both counts."""
    counts_df = messages_df.groupBy(*_STATE_CHANGE_KEY, "alarm_name").agg(
        *_message_counts()
    )
    return counts_df.withColumn(
        "standing_pages", F.col("pages") - F.col("retractions")
    ).filter("standing_pages <> 0")


@dataclass(frozen=True)
class PagerConfig:
    """Pager settings: a rollup of alarm state changes, its period, and the alarm name suffix appended to the job."""

    alarm: Rollup
    period: timedelta
    name_suffix: str

    def _table(
        self, spark: SparkSession, output_dir: str, load: LoadSnapshot
    ) -> LoadTable:
        return LoadTable(
            spark, f"{output_dir}/messages", MESSAGE_SCHEMA, load, EVENT_HOUR
        )

    def messages(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return all pages and retractions sent so far."""
        return (
            self._table(spark, output_dir, LoadCoordinator(spark, output_dir).last())
            .read()
            .drop(EVENT_HOUR)
        )

    def _send(
        self,
        spark: SparkSession,
        output_dir: str,
        load: LoadSnapshot,
        changed_hours: set[int],
        is_due: Column,
    ) -> None:
        """Reconcile sent messages with the alarm table for hours that changed or were not yet fully due."""
        alarm_table = self.alarm.table(spark, output_dir, load)
        message_table = self._table(spark, output_dir, load)
        previous_due_until = load.facts.get("due_until", -math.inf)
        pending_hours = {
            hour
            for hour in map(int, alarm_table.partitions())
            if (hour + 1) * (HOUR // MICROSECOND) > previous_due_until
        }
        hours = changed_hours | pending_hours
        combined_df = (
            alarm_table.read(hours)
            .select(*_STATE_CHANGE_KEY, EVENT_HOUR)
            .unionByName(message_table.read(hours), allowMissingColumns=True)
        )
        changes_df = combined_df.groupBy(*_STATE_CHANGE_KEY, EVENT_HOUR).agg(
            *_message_counts(), F.bool_or(F.isnull("kind")).alias("holds")
        )

        has_active_page = F.col("pages") > F.col("retractions")
        in_alarm_table = F.col("holds")
        message_key = F.concat_ws(
            "/",
            "pages",
            "retractions",
            F.unix_micros("period_start"),
            "new_state",
            "alarm_name",
        )
        message_table.add(
            changes_df.withColumn(
                "kind",
                F.when(in_alarm_table & ~has_active_page & is_due, PAGE).when(
                    has_active_page & ~in_alarm_table, RETRACTION
                ),
            )
            .filter(F.col("kind").isNotNull())
            .withColumn("alarm_name", F.concat("job", F.lit(self.name_suffix)))
            .withColumn("message_id", F.sha2(message_key, 256))
        )

    def start(
        self,
        events_df: DataFrame,
        output_dir: str,
        delay: timedelta = WATERMARK_DELAY,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Maintain the alarm table and page each state change once event time is ``delay`` past the end of its period."""

        def process_batch(batch_df: DataFrame, writer_batch: WriterBatch) -> None:
            spark = batch_df.sparkSession
            coordinator = LoadCoordinator(batch_df.sparkSession, output_dir)
            max_event_micros = batch_df.agg(F.unix_micros(F.max("ts"))).first()[0]
            if max_event_micros is not None and (
                load := coordinator.begin(writer_batch)
            ):
                batch_due_until = (
                    max_event_micros - (self.period + delay) // MICROSECOND
                )
                due_until = max(
                    batch_due_until, load.facts.get("due_until", batch_due_until)
                )
                changed_hours = self.alarm.update(batch_df, output_dir, load)
                self._send(
                    spark,
                    output_dir,
                    load,
                    changed_hours,
                    F.unix_micros("period_start") <= due_until,
                )
                coordinator.finish(load, due_until=due_until)

        return start_foreach_batch(
            self.alarm.narrow(events_df), process_batch, output_dir, trigger_interval
        )

    def flush(self, spark: SparkSession, output_dir: str) -> None:
        """Page all pending state changes once the input has ended."""
        coordinator = LoadCoordinator(spark, output_dir)
        load = coordinator.begin()
        self._send(spark, output_dir, load, set(), F.lit(True))
        coordinator.finish(load)


ERROR_PAGER = PagerConfig(
    ERROR_ALARM, ErrorRule().period, f"-error-rate-over-{ErrorRule().percent:g}pct"
)
CPU_PAGER = PagerConfig(CPU_ALARMS, CpuRule().period, "-cpu")
