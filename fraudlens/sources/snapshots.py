"""Versioned Parquet tables. Each commit writes to a new folder, so readers never see a partial write."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.frames import Schema, to_struct_type, create_empty_df
from fraudlens.sources import files
from fraudlens.sources.commits import CommitLog, LoadSnapshot, LoadCommitLog
from fraudlens.sources.ranges import SMALL_PARQUET_PAGE_OPTIONS
from fraudlens.sources.tables import PartitionValue, partitioned_writer

# Placeholder partition value for the single folder of an unpartitioned table.
_UNPARTITIONED = ""

# Number of runs that triggers compaction of a keyed table.
MAX_RUNS = 8

_SNAPSHOT_PREFIX = "snapshot=v"


def _snapshot_folder_prefix(version: int) -> str:
    return f"{_SNAPSHOT_PREFIX}{version:012}"


def is_versioned_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a versioned table, which must not be read as plain Parquet."""
    return files.exists(spark, f"{path}/_commits")


class _VersionedTable:
    """A single-writer table whose commit log lists the data folders of each version.

    Nothing is overwritten or deleted: an interrupted write leaves an orphaned folder, and the previous
    version stays readable. A table that belongs to a store is read and written through a ``LoadSnapshot``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, load: LoadSnapshot | None
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.commits = (
            LoadCommitLog(spark, f"{path}/_commits", load)
            if load
            else CommitLog(spark, f"{path}/_commits")
        )

    def _new_folder(self) -> str:
        return f"{_snapshot_folder_prefix(self.commits.next_version())}-{uuid.uuid4().hex[:8]}"

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders with a ``snapshot`` column whose values sort in version order."""
        if not folders:
            return create_empty_df(self.spark, self.schema).withColumn(
                "snapshot", F.lit("")
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(
            *self.schema.names, "snapshot"
        )

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders eligible for cleanup: those referenced only by expired versions or orphaned by older writes."""
        versions = self.commits.versions()[::-1]
        version_folders = [set(self.commits[version].values()) for version in versions]
        superseded = (
            set()
            .union(*version_folders[keep_versions:])
            .difference(*version_folders[:keep_versions])
        )
        referenced = {
            folder.partition("/")[0]
            for folders in version_folders
            for folder in folders
        }
        oldest_retained = _snapshot_folder_prefix(
            min(versions[:keep_versions], default=0)
        )
        orphaned = {
            name
            for name in files.list_names(self.spark, self.path)
            if _SNAPSHOT_PREFIX < name < oldest_retained
        } - referenced
        return [f"{self.path}/{folder}" for folder in sorted(superseded | orphaned)]


class SnapshotTable(_VersionedTable):
    """A table that supports full and partition overwrites. Unchanged partitions are shared between versions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
        gather: bool = True,
        load: LoadSnapshot | None = None,
    ):
        super().__init__(spark, path, schema, load)
        self.partition_by = partition_by
        self.gather = gather

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SnapshotTable":
        """Open an existing unpartitioned table, inferring the schema from its latest version."""
        if not (folders := CommitLog(spark, f"{path}/_commits").latest()):
            raise FileNotFoundError(f"There is no snapshot at {path}")
        return cls(
            spark, path, spark.read.parquet(f"{path}/{folders[_UNPARTITIONED]}").schema
        )

    def partitions(self) -> list[str]:
        """Return the partition values of the latest version as strings."""
        return list(self.commits.latest())

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to the given partitions."""
        folders = self.commits.latest()
        selected_partitions = (
            folders.keys()
            if partitions is None
            else folders.keys() & set(map(str, partitions))
        )
        return self._read_folders(
            [folders[value] for value in sorted(selected_partitions)]
        ).drop("snapshot")

    def commit(
        self, df: DataFrame, replacing: Collection[PartitionValue] | None = None
    ) -> None:
        """Commit ``df`` as a new version, replacing the whole table or only the partitions in ``replacing``."""
        folder = self._new_folder()
        writer = partitioned_writer(
            df.select(*self.schema.names), self.partition_by, gather=self.gather
        )
        writer.parquet(f"{self.path}/{folder}")
        if self.partition_by is None:
            folders = {_UNPARTITIONED: folder}
        else:
            names = files.list_names(self.spark, f"{self.path}/{folder}")
            folders = {name.partition("=")[2]: f"{folder}/{name}" for name in names}
        if replacing is not None:
            target_partitions = set(map(str, replacing))
            if unexpected_partitions := folders.keys() - target_partitions:
                raise ValueError(
                    f"Rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
                )
            folders |= {
                value: path
                for value, path in self.commits.latest().items()
                if value not in target_partitions
            }
        self.commits.add(folders)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key. Upserts append a run of files, so cost scales with batch size.

    Rows are deduplicated by key, keeping the highest ``rank`` (by default, the latest write). Runs of similar
    size are periodically compacted, which keeps both the run count and write amplification low.
    Runs are sorted by ``order`` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        order: Sequence[str] = (),
        rank: Sequence[str] = ("snapshot",),
        load: LoadSnapshot | None = None,
    ):
        super().__init__(spark, path, schema, load)
        self.key = list(key)
        self.order = list(order)
        self.rank = list(rank)

    def _winners(self, df: DataFrame) -> DataFrame:
        values = F.struct(*[name for name in self.schema.names if name not in self.key])
        deduplicated_df = df.groupBy(*self.key).agg(
            F.max_by(values, F.struct(*self.rank)).alias("winner")
        )
        return deduplicated_df.select(*self.key, "winner.*").select(*self.schema.names)

    def read(
        self, predicate: Column | None = None, lookup_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current row per key, optionally filtered by ``predicate`` and semi-joined with ``lookup_df``.

        Both filters run before the deduplication shuffle, so they must keep or drop all rows of a key together.
        """
        runs = self.commits.latest()
        df = self._read_folders(runs.values()).filter(
            F.lit(True) if predicate is None else predicate
        )
        if lookup_df is not None:
            df = df.join(lookup_df.distinct(), lookup_df.columns, "left_semi")
        return self._winners(df) if len(runs) > 1 else df.select(*self.schema.names)

    def _write_run(self, df: DataFrame) -> str:
        folder = self._new_folder()
        sorted_df = df.orderBy(*self.order) if self.order else df
        sorted_df.select(*self.schema.names).write.options(
            **SMALL_PARQUET_PAGE_OPTIONS
        ).parquet(f"{self.path}/{folder}")
        return folder

    def _compacted(self, runs: list[str]) -> list[str]:
        """Find the oldest run that is no larger than all newer runs combined, and compact it with them."""
        sizes = [
            files.get_folder_size_bytes(self.spark, f"{self.path}/{run}")
            for run in runs
        ]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        if (start := next(candidate_indices, None)) is None:
            return runs
        return [
            *runs[:start],
            self._write_run(self._winners(self._read_folders(runs[start:]))),
        ]

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys, and compact runs if needed."""
        runs = [*self.commits.latest().values(), self._write_run(df)]
        self.commits.add(
            dict(enumerate(self._compacted(runs) if len(runs) >= MAX_RUNS else runs))
        )
