"""Plain Parquet tables and idempotent appends."""

import math
import secrets
from collections.abc import Collection, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fraudlens.frames import Schema, to_struct_type, create_empty_df
from fraudlens.functions.columns import all_of
from fraudlens.functions.times import DAY, MICROSECOND, epoch_micros
from fraudlens.schemas import TABLES
from fraudlens.session import clone_session, get_shuffle_partitions
from fraudlens.sources import files
from fraudlens.sources.commits import CommitLog, LoadSnapshot
from fraudlens.sources.ranges import SMALL_PARQUET_PAGE_OPTIONS, Ranges

LOAD_ID = "load_id"
DENSE_BYTES_PER_TASK = 8 * 2**20

PartitionValue = date | int


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data using the schema of the named input table."""
    return spark.read.schema(TABLES[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data folder."""
    return read_input(spark, table_path(data_dir, name), name)


def read_dense_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a highly compressed input table, such as metric samples.

    Spark sizes tasks by compressed bytes, but these rows take a few bytes in Parquet and hundreds in memory.
    A separate session uses small scan and shuffle partitions, so task count grows with the table, not task size.
    """
    num_tasks = math.ceil(
        files.get_folder_size_bytes(spark, table_path(data_dir, name))
        / DENSE_BYTES_PER_TASK
    )
    conf = {
        "spark.sql.files.maxPartitionBytes": str(DENSE_BYTES_PER_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(DENSE_BYTES_PER_TASK),
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
    }
    return read_table(clone_session(spark, conf), data_dir, name)


def collect_partition_values(rows: DataFrame, column: str) -> set[PartitionValue]:
    """Collect distinct partition values to the driver. The result is bounded by the table's partition count."""
    return {row[0] for row in rows.select(column).distinct().collect()}


def partitioned_writer(
    rows: DataFrame, *columns: str | None, gather: bool = True, order: str | None = None
) -> DataFrameWriter:
    """Build a writer that partitions by ``columns`` and optionally sorts each file by ``order`` for lookups.

    ``gather`` first rebalances by the partition columns, coalescing small partitions and splitting skewed ones
    to produce well-sized files. This shuffle is unnecessary if each task already writes to only a few partitions.
    """
    partition_cols = [name for name in columns if name]
    df = rows.hint("rebalance", *partition_cols) if gather and partition_cols else rows
    writer = (
        df.sortWithinPartitions(*partition_cols, order).write.options(
            **SMALL_PARQUET_PAGE_OPTIONS
        )
        if order
        else df.write
    )
    return writer.partitionBy(*partition_cols)


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table with ``rows`` and read it back."""
    with files.replacing(rows.sparkSession, path) as write_path:
        partitioned_writer(rows, partition_by).parquet(write_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class _AppendOnlyTable:
    """A single-writer, append-only Parquet table. Files are sorted by the ``time`` column, if given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
        gather: bool = True,
        time: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.partition_by = partition_by
        self.gather = gather
        self.time = time

    def _counts(self) -> Column:
        """Return a predicate selecting the stored rows that are visible to readers."""
        return F.lit(True)

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the visible rows. If ``partitions`` is given, others are pruned without listing their files."""
        names = files.list_names(self.spark, self.path)
        if partitions is None:
            folders = [self.path] if names else []
        else:
            partition_names = {f"{self.partition_by}={value}" for value in partitions}
            folders = [
                f"{self.path}/{name}" for name in names if name in partition_names
            ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return (
            reader.parquet(*folders).filter(self._counts()).select(*self.schema.names)
        )

    def _append(self, rows: DataFrame, *extra_partition_cols: str) -> None:
        # With the default attempt ID, Hadoop would also commit task output left behind by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        output_df = rows.select(*self.schema.names, *extra_partition_cols)
        writer = partitioned_writer(
            output_df,
            self.partition_by,
            *extra_partition_cols,
            gather=self.gather,
            order=self.time,
        )
        writer.options(**attempt_options).mode("append").parquet(self.path)


class AppendTable(_AppendOnlyTable):
    """An append-only table with unique keys, intended for modest data volumes."""

    def add_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append rows with new keys. Deduplicate ``rows`` first, and cache it if it is expensive to compute."""
        self._append(exclude_existing_keys(rows, self.read(), key))


class EventTable(_AppendOnlyTable):
    """A deduplicated event table with retention, partitioned by UTC date. Duplicates must have the same ``time``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        time: str,
        gather: bool = False,
    ):
        super().__init__(spark, path, schema, "log_date", gather, time)
        self._sweeps = CommitLog(spark, f"{path}/_sweeps")

    def _horizon(self) -> int | None:
        return self._sweeps.latest().get("horizon")

    def _counts(self) -> Column:
        cutoff_micros = self._horizon()
        return (
            F.lit(True)
            if cutoff_micros is None
            else F.col(self.time) >= F.timestamp_micros(F.lit(cutoff_micros))
        )

    def _dates(self) -> dict[date, tuple[int, int]]:
        """Map each partition date to its ``[start, end)`` bounds in epoch microseconds."""
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        dates = [
            date.fromisoformat(value)
            for column, _, value in name_parts
            if column == self.partition_by
        ]
        starts = [
            epoch_micros(datetime.combine(day, time(), timezone.utc)) for day in dates
        ]
        return {
            day: (start, start + DAY // MICROSECOND)
            for day, start in zip(dates, starts)
        }

    def read_times(self, time_ranges: Ranges) -> DataFrame:
        """Read events within ``time_ranges``, using partition pruning and Parquet page skipping."""
        dates = [
            day for day, bounds in self._dates().items() if time_ranges.overlap(*bounds)
        ]
        return self.read(dates).filter(time_ranges.hold(self.time))

    def add_new(
        self, rows: DataFrame, key: Sequence[str], time_ranges: Ranges | None = None
    ) -> None:
        """Append unexpired rows with new keys. Deduplicate ``rows`` first, and cache it if it is expensive to compute.

        Existing keys are checked only within the batch's ``time_ranges``, so the cost does not grow with the table.
        """
        existing_df = (
            self.read_times(time_ranges or Ranges.of(rows, self.time))
            if self._dates()
            else self.read([])
        )
        self._append(
            exclude_existing_keys(rows.filter(self._counts()), existing_df, key)
        )

    def expire(self, cutoff: datetime) -> list[str]:
        """Atomically soft-delete all events before ``cutoff``, without affecting a concurrent writer.

        Records and returns the folders of fully expired date partitions for storage cleanup.
        """
        last_sweep = self._sweeps.latest()
        cutoff_micros = max(
            epoch_micros(cutoff), last_sweep.get("horizon", epoch_micros(cutoff))
        )
        expired_dates = (
            day for day, (_, end) in self._dates().items() if end <= cutoff_micros
        )
        expired_folders = [
            f"{self.path}/{self.partition_by}={day}" for day in expired_dates
        ]
        if (
            sweep := {"horizon": cutoff_micros, "expired_folders": expired_folders}
        ) != last_sweep:
            self._sweeps.add(sweep)
        return expired_folders


class LoadTable(_AppendOnlyTable):
    """An append-only table that retains duplicate rows and is read as of its store's load snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        load: LoadSnapshot,
        *layout,
        **options,
    ):
        super().__init__(spark, path, schema, *layout, **options)
        self.load = load

    def _counts(self) -> Column:
        return (F.col(LOAD_ID) <= self.load.number) & ~F.col(LOAD_ID).isin(
            self.load.void
        )

    def add(self, rows: DataFrame) -> None:
        """Append rows, which become visible to other readers once the load commits."""
        self._append(rows.withColumn(LOAD_ID, F.lit(self.load.number)), LOAD_ID)


def exclude_existing_keys(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``stored``, using a null-safe anti join.

    A semi join first narrows the stored keys to those present in ``rows``. Spark can broadcast a small
    batch for that join, so a large table is scanned but not shuffled.
    """
    stored_keys_df = stored.select(
        *[F.col(name).alias(f"_stored_{name}") for name in key]
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in key
    )
    return rows.join(
        stored_keys_df.join(rows.select(*key), join_condition, "left_semi"),
        join_condition,
        "left_anti",
    )
