"""Commit logs that make jobs safe to interrupt and retry."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from fraudlens.sources import files


class CommitLog:
    """A directory of versioned JSON entries. A job commits a step by adding an entry after all other writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version}.json"

    def __getitem__(self, version: int) -> dict[str, Any]:
        return files.read_json(self.spark, self._path(version))

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(
            int(name.removesuffix(".json"))
            for name in files.list_names(self.spark, self.folder)
        )

    def next_version(self) -> int:
        """Return the version for the next entry."""
        return max(self.versions(), default=-1) + 1

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the log is empty."""
        versions = self.versions()
        return self[versions[-1]] if versions else {}

    def add(self, entry: Mapping[str, Any]) -> int:
        """Append an entry and return its version."""
        version = self.next_version()
        files.write_json(self.spark, self._path(version), entry)
        return version


class WriterBatch(NamedTuple):
    """A writer ID and that writer's monotonically increasing batch ID."""

    writer: str
    batch: int


@dataclass(frozen=True)
class LoadSnapshot:
    """A snapshot of a store up to and including this load, excluding the aborted loads listed in ``void``."""

    number: int = -1
    void: list[int] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    @property
    def is_first(self) -> bool:
        """Whether the store was empty when this load began."""
        return self.number == len(self.void)


class LoadCommitLog(CommitLog):
    """A table's commit log scoped to a load snapshot. Each commit's version is the number of the load that wrote it."""

    def __init__(self, spark: SparkSession, folder: str, load: LoadSnapshot):
        super().__init__(spark, folder)
        self.load = load

    def versions(self) -> list[int]:
        """Return the versions visible in this snapshot, in ascending order."""
        return [
            version
            for version in super().versions()
            if version <= self.load.number and version not in self.load.void
        ]

    def next_version(self) -> int:
        """Return the current load number."""
        return self.load.number


class LoadCoordinator:
    """Assigns load numbers for a multi-table store so that each load commits atomically across all tables.

    Batch and streaming jobs may share a store, but only one may write at a time. Every attempt gets a new number,
    so nothing is overwritten, and a batch is skipped as a retry only if it has already been committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._begun = CommitLog(spark, f"{folder}/_loads/begun")
        self._finished = CommitLog(spark, f"{folder}/_loads/finished")

    def last(self) -> LoadSnapshot:
        """Return the last committed snapshot, which is the one visible to readers."""
        return LoadSnapshot(**self._finished.latest())

    def begin(self, writer_batch: WriterBatch | None = None) -> LoadSnapshot | None:
        """Start a new load, or return None if this batch has already been committed."""
        last_load = self.last()
        if writer_batch and writer_batch.batch <= last_load.last_batches.get(
            writer_batch.writer, -1
        ):
            return None
        version = self._begun.add({"delivery": writer_batch})
        last_batches = last_load.last_batches | dict(
            [writer_batch] if writer_batch else []
        )
        return LoadSnapshot(
            version,
            [*last_load.void, *range(last_load.number + 1, version)],
            last_batches,
            last_load.facts,
        )

    def finish(self, load: LoadSnapshot, **metadata: Any) -> None:
        """Commit a load and save metadata, such as counters, for the next one."""
        self._finished.add(asdict(replace(load, facts=load.facts | metadata)))
