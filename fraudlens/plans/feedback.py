"""Ledger of live predictions and their labels, with daily metrics per model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import feedback
from fraudlens.operators.feedback import LEDGER_KEY, LEDGER_SCHEMA, DAILY_METRICS_SCHEMA
from fraudlens.operators.scoring import Model
from fraudlens.session import run_concurrently, stage_as_parquet
from fraudlens.sources.commits import WriterBatch, LoadSnapshot, LoadCoordinator
from fraudlens.sources.ranges import Ranges
from fraudlens.sources.snapshots import KeyedTable, SnapshotTable


class DecisionLedger:
    """Ledger and daily metrics tables in one directory, committed together atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.loads = LoadCoordinator(spark, folder)

    def _entries(self, load: LoadSnapshot) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/ledger",
            LEDGER_SCHEMA,
            LEDGER_KEY,
            LEDGER_KEY,
            load=load,
        )

    def _record(self, load: LoadSnapshot) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.folder}/daily_record", DAILY_METRICS_SCHEMA, load=load
        )

    def entries(self) -> DataFrame:
        """Return each transaction's current label and its score per model (null until it can be scored)."""
        return self._entries(self.loads.last()).read()

    def daily_record(self) -> DataFrame:
        """Return the count of unlabelled decisions and the outcomes of labelled ones, per model and decision date."""
        return self._record(self.loads.last()).read()

    def take(
        self,
        transactions: DataFrame,
        models: Mapping[str, Model],
        batch: WriterBatch | None = None,
    ) -> None:
        """Score new transactions and record new labels. Only the affected ledger entries are read and upserted."""
        if not (load := self.loads.begin(batch)):
            return
        ledger = self._entries(load)
        metrics_table = self._record(load)
        updates = stage_as_parquet(
            feedback.build_ledger_entries(transactions, models), "news"
        )
        key_range_filter = Ranges.of(updates, "transaction_id").hold("transaction_id")
        existing_entries = stage_as_parquet(
            ledger.read(key_range_filter, updates.select("transaction_id")),
            "old-entries",
        )
        merged_entries = feedback.merge_ledger_entries(
            existing_entries.unionByName(updates)
        )
        updated_metrics = feedback.update_daily_metrics(
            metrics_table.read(), existing_entries, merged_entries
        )
        run_concurrently(
            self.spark,
            lambda: ledger.upsert(merged_entries),
            lambda: metrics_table.commit(updated_metrics),
        )
        self.loads.finish(load)
