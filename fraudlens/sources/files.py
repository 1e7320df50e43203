"""Directory listing, JSON I/O and directory replacement using Spark's Hadoop file systems."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _get_jvm_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Complete any pending replacement, then check the folder for a ``_SUCCESS`` marker."""
    complete_pending_replace(spark, folder)
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Concatenate in the JVM, because iterating over a Java array from Python costs one Py4J call per entry.
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("/\n")
    )
    names = (path.rpartition("/")[2] for path in listing.split("/\n"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata hash that changes whenever a file at or under the path is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.agg(
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))))
    ).first()[0]


def _resolve_json_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the file system and path, bypassing local checksum files, which would prevent an atomic rename."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getRawFileSystem() if fs.getScheme() == "file" else fs, hadoop_path


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a small JSON document."""
    fs, hadoop_path = _resolve_json_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _locate(spark, source), _locate(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def _hidden_sibling_path(path: str, prefix: str, unique: bool = True) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{prefix}-{name}" + (
        f"-{uuid.uuid4().hex[:8]}" if unique else ""
    )


def _rename_with_overwrite(
    spark: SparkSession, system: Any, draft: Any, target: Any
) -> None:
    """Rename a file, overwriting the target. This is the default locally, but HDFS needs the OVERWRITE option."""
    if not system.rename(draft, target):
        rename_enum = _get_jvm_class(spark, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = _get_jvm_class(
            spark, "org.apache.hadoop.fs.FileContext"
        ).getFileContext(system.getUri(), system.getConf())
        context.rename(draft, target, options)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document atomically. An interruption leaves either the old or the new document intact."""
    (fs, target_path), (_, staging_path) = _resolve_json_path(spark, path), _locate(
        spark, _hidden_sibling_path(path, "draft")
    )
    stream = fs.create(staging_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    _rename_with_overwrite(spark, fs, staging_path, target_path)


def complete_pending_replace(spark: SparkSession, folder: str) -> None:
    """Move any fully staged replacement into place. This also recovers from a failure between the two renames."""
    ready_path = _hidden_sibling_path(folder, "ready", unique=False)
    if exists(spark, ready_path):
        if exists(spark, folder):
            _move(spark, folder, _hidden_sibling_path(folder, "replaced"))
        _move(spark, ready_path, folder)
        spark.catalog.refreshByPath(folder)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces the folder on success, or the folder itself if it does not exist yet.

    Existing content stays readable until the swap, and is then retained in a sibling ``_replaced-*`` folder.
    """
    complete_pending_replace(spark, folder)
    if not exists(spark, folder):
        yield folder
        return
    staging_path = _hidden_sibling_path(folder, "draft")
    yield staging_path
    _move(spark, staging_path, _hidden_sibling_path(folder, "ready", unique=False))
    complete_pending_replace(spark, folder)
