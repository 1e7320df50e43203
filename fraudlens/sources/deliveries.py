"""Replay a stored table in batches of files to backfill incremental jobs."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from fraudlens.schemas import TABLES
from fraudlens.session import new_temp_path
from fraudlens.sources import files
from fraudlens.sources.tables import read_table, table_path

DEFAULT_NUM_BATCHES = 3


def _prepare_batch_files(
    spark: SparkSession, data_dir: str, table_name: str, batches: int
) -> tuple[str, list[str]]:
    """Return the table's directory and file names. If it has too few files, stage a split copy preserving row order."""
    table_dir = table_path(data_dir, table_name)
    file_names = files.list_names(spark, table_dir)
    if len(file_names) < max(batches, 2):
        df = read_table(spark, data_dir, table_name)
        table_dir = new_temp_path(spark, table_name)
        row_count = df.count()
        rows_per_file = math.ceil(row_count / batches) if row_count >= batches**2 else 1
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(table_dir)
        file_names = files.list_names(spark, table_dir)
    return table_dir, file_names


def read_in_batches(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batches: int = DEFAULT_NUM_BATCHES,
) -> list[DataFrame]:
    """Read an input table as a list of DataFrames, with each row in exactly one batch."""
    table_dir, file_names = _prepare_batch_files(spark, data_dir, table_name, batches)
    paths = [f"{table_dir}/{file_name}" for file_name in file_names]
    boundaries = sorted({len(paths) * batch // batches for batch in range(batches + 1)})
    return [
        spark.read.schema(TABLES[table_name]).parquet(*paths[start:end])
        for start, end in pairwise(boundaries)
    ]


def read_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Read an input table as a file stream of at least ``batches`` micro-batches, if it has that many rows."""
    table_dir, file_names = _prepare_batch_files(spark, data_dir, table_name, batches)
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxFilesPerTrigger", max(len(file_names) // batches, 1)
    )
    return reader.parquet(table_dir)
