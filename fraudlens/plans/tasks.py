"""Task jobs: merge a request log into the stored task lists, in a single batch or in daily batches."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.frames import create_empty_df
from fraudlens.functions.times import utc_date
from fraudlens.operators import tasks
from fraudlens.operators.lookups import join_dimension
from fraudlens.operators.tasks import TASK_KEY
from fraudlens.session import new_temp_path, run_concurrently, stage_as_parquet
from fraudlens.sources.commits import WriterBatch, LoadSnapshot, LoadCoordinator
from fraudlens.sources.ranges import Ranges
from fraudlens.sources.snapshots import KeyedTable
from fraudlens.sources.tables import collect_partition_values, read_input, replace_table


class _Tables(NamedTuple):
    tasks: KeyedTable
    lists: KeyedTable
    trail: KeyedTable


class TaskStore:
    """Stores the tasks, list counters and request changelog in one folder.

    After every merge, the tables match the result of applying all requests so far in order. A merge reads
    and writes only the lists and tasks that its requests reference. A late-arriving request can renumber all
    later tasks, so its list is first rolled back using the changelog. That cost grows with its lateness.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.loads = LoadCoordinator(spark, folder)

    def _tables(self, load: LoadSnapshot) -> _Tables:
        def open_table(
            name: str, schema: str, key_cols: list[str], order_cols: list[str]
        ) -> KeyedTable:
            return KeyedTable(
                self.spark,
                f"{self.folder}/{name}",
                schema,
                key_cols,
                order_cols,
                load=load,
            )

        return _Tables(
            open_table(
                "tasks", f"{tasks.TASK_SCHEMA}, live boolean", TASK_KEY, TASK_KEY
            ),
            open_table("lists", tasks.LIST_SCHEMA, ["list_id"], ["list_id"]),
            open_table(
                "trail", tasks.CHANGELOG_SCHEMA, ["request_id"], ["received_at"]
            ),
        )

    def tasks(self) -> DataFrame:
        """Return the live tasks."""
        return self._tables(self.loads.last()).tasks.read().filter("live").drop("live")

    def lists(self) -> DataFrame:
        """Return each list's next task number and latest request timestamp."""
        return self._tables(self.loads.last()).lists.read()

    def trail(self) -> DataFrame:
        """Return the changelog: one row per request, including the task's previous state."""
        return self._tables(self.loads.last()).trail.read()

    def unseen(self, changes: DataFrame) -> DataFrame:
        """Return the changes not merged yet. Duplicates share a timestamp, so only matching time ranges are read."""
        time_filter = Ranges.of(changes, "received_at").hold("received_at")
        merged = self._tables(self.loads.last()).trail.read(
            time_filter, changes.select("request_id")
        )
        return changes.join(merged, "request_id", "left_anti")

    def _overtaken(
        self, changelog: KeyedTable, changes: DataFrame, lists: DataFrame
    ) -> DataFrame:
        """Return the merged requests to replay: those received at or after an incoming change to the same list."""
        replay_points = stage_as_parquet(
            tasks.find_replay_points(changes, lists), "rewind-points"
        )
        if (
            min_micros := replay_points.agg(F.unix_micros(F.min("since"))).first()[0]
        ) is None:
            return create_empty_df(self.spark, tasks.CHANGELOG_SCHEMA)
        recent = changelog.read(
            F.col("received_at") >= F.timestamp_micros(F.lit(min_micros)),
            replay_points.select("list_id"),
        )
        to_replay = join_dimension(recent, replay_points, "list_id").filter(
            F.col("received_at") >= F.col("since")
        )
        return stage_as_parquet(to_replay.drop("since"), "overtaken")

    def merge(
        self,
        changes: DataFrame,
        batch: WriterBatch | None = None,
        are_unseen: bool = False,
    ) -> None:
        """Merge parsed requests, however late. Already merged requests are dropped; ``are_unseen`` skips that check."""
        if not (load := self.loads.begin(batch)):
            return
        tables = self._tables(load)
        affected_tasks, lists, to_replay = (
            create_empty_df(self.spark, table.schema) for table in tables
        )
        if not load.is_first:
            changes = (
                changes
                if are_unseen
                else stage_as_parquet(
                    self.unseen(stage_as_parquet(changes, "changes")), "unseen"
                )
            )
            list_filter = Ranges.of(changes, "list_id").hold("list_id")
            lists = stage_as_parquet(
                tables.lists.read(list_filter, changes.select("list_id")), "lists"
            )
            to_replay = self._overtaken(tables.trail, changes, lists)
            changes = changes.unionByName(tasks.to_unnumbered_changes(to_replay))
            affected_tasks = tables.tasks.read(list_filter, changes.select(*TASK_KEY))

        lists, restored = tasks.roll_back_list_counters(
            lists, to_replay
        ), tasks.states_before(to_replay)
        prior_states = (
            affected_tasks.join(restored, TASK_KEY, "left_anti")
            .unionByName(restored)
            .filter("live")
            .drop("live")
        )
        changelog = stage_as_parquet(
            tasks.build_changelog(
                tasks.assign_task_numbers(changes, lists), prior_states
            ),
            "trail",
        )
        run_concurrently(
            self.spark,
            lambda: tables.trail.upsert(changelog),
            lambda: tables.tasks.upsert(tasks.states_after(changelog, restored)),
            lambda: tables.lists.upsert(tasks.advance_list_counters(lists, changelog)),
        )
        self.loads.finish(load)


def apply_task_requests(
    spark: SparkSession, requests_path: str, folder: str
) -> DataFrame:
    """Merge a request log into the stored tasks, write every request's outcome, and return the live tasks."""
    store = TaskStore(spark, folder)
    store.merge(tasks.parse_requests(read_input(spark, requests_path, "task_requests")))
    replace_table(tasks.request_outcomes(store.trail()), f"{folder}/outcomes")
    return store.tasks()


def merge_days(spark: SparkSession, requests_path: str, folder: str) -> DataFrame:
    """Merge new requests one UTC day at a time, and return the daily totals for each list.

    Late requests for an already merged day are accepted, and correct that day and all later days.
    """
    store = TaskStore(spark, folder)
    changes = tasks.parse_requests(
        store.unseen(read_input(spark, requests_path, "task_requests"))
    )
    dated_changes = changes.withColumn("day", utc_date(F.col("received_at")))
    pending = replace_table(
        dated_changes, new_temp_path(spark, "changes"), partition_by="day"
    )
    for day in sorted(collect_partition_values(pending, "day")):
        store.merge(pending.filter(F.col("day") == day).drop("day"), are_unseen=True)
    return tasks.daily_totals(store.trail())
