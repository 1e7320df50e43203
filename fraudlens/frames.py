"""Helpers for creating small metadata DataFrames and empty DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = StructType | str


def to_struct_type(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession,
    schema: Schema,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
) -> DataFrame:
    """Create a small DataFrame from sequences or mappings. Uses Arrow to avoid starting Python workers."""
    struct = to_struct_type(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(to_struct_type(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )
