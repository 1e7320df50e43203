"""Feature store with an append-only history for training and an online table of the latest records."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.feature_group import (
    RECORD_TYPES,
    validate_records,
    get_latest_records,
    get_records_as_of,
    build_training_sets,
)
from fraudlens.schemas import NUMERIC_FEATURES
from fraudlens.session import run_concurrently
from fraudlens.sources.commits import WriterBatch, LoadSnapshot, LoadCoordinator
from fraudlens.sources.exchange import read_transactions
from fraudlens.sources.snapshots import KeyedTable
from fraudlens.sources.tables import LoadTable, replace_table

_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)


class FeatureStore:
    """Feature store tables in one directory. Loads are atomic, and each writer batch is ingested only once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.loads = LoadCoordinator(spark, folder)

    def _history(self, load: LoadSnapshot) -> LoadTable:
        schema = f"{_RECORD_SCHEMA}, event_date date"
        return LoadTable(
            self.spark,
            f"{self.folder}/history",
            schema,
            load,
            "event_date",
            gather=False,
        )

    def _refused(self, load: LoadSnapshot) -> LoadTable:
        return LoadTable(
            self.spark,
            f"{self.folder}/refused",
            f"{_RECORD_SCHEMA}, reject_reason string",
            load,
        )

    def _online(self, load: LoadSnapshot) -> KeyedTable:
        rank_columns = ["event_time", *NUMERIC_FEATURES]
        return KeyedTable(
            self.spark,
            f"{self.folder}/online",
            _RECORD_SCHEMA,
            ["transaction_id"],
            rank=rank_columns,
            load=load,
        )

    def history(self) -> DataFrame:
        """Return all accepted records, including duplicates. The table is partitioned by ``event_date``."""
        return self._history(self.loads.last()).read()

    def refused(self) -> DataFrame:
        """Return the quarantined records with their ``reject_reason``."""
        return self._refused(self.loads.last()).read()

    def online(self) -> DataFrame:
        """Return the latest record for each transaction."""
        return self._online(self.loads.last()).read()

    def ingest(
        self,
        records: DataFrame,
        delivery: WriterBatch | None = None,
        history: bool = True,
        online: bool = True,
    ) -> None:
        """Append records to the history and upsert them into the online table, without reading either table."""
        valid_df, rejected_df = validate_records(records)
        if not (load := self.loads.begin(delivery)):
            return
        writes: list[Callable[[], None]] = []
        if history:
            writes += [
                partial(self._history(load).add, valid_df),
                partial(self._refused(load).add, rejected_df),
            ]
        if online:
            writes.append(
                partial(self._online(load).upsert, get_latest_records(valid_df))
            )
        run_concurrently(self.spark, *writes)
        self.loads.finish(load)


def read_features_as_of(
    spark: SparkSession, folder: str, moment: datetime
) -> DataFrame:
    """Return each transaction's record as of ``moment``. Later history partitions are pruned."""
    return get_records_as_of(FeatureStore(spark, folder).history(), moment)


def write_training_sets(
    spark: SparkSession,
    folder: str,
    labels_path: str,
    as_of_times: Mapping[str, datetime],
    output_path: str,
) -> DataFrame:
    """Write a point-in-time training set for each named timestamp, partitioned by ``training_set``.

    Features come from the store's history and labels from the transactions at ``labels_path``.
    """
    training_sets = build_training_sets(
        FeatureStore(spark, folder).history(),
        read_transactions(spark, labels_path),
        as_of_times,
    )
    return replace_table(
        training_sets, output_path, partition_by="training_set"
    ).select(*training_sets.columns)
