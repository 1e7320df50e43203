"""Exchange transactions and features with external tools as CSV (with a header) or Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fraudlens.frames import Schema, to_struct_type
from fraudlens.functions.columns import named
from fraudlens.schemas import FEATURE_TYPES, LABEL, MERCHANT_PREFIX, TABLES
from fraudlens.sources import files

TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# RFC 4180, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size because multiline CSV is not splittable: each file is read by a single task.
CSV_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory of CSV files. Null, NaN and the empty string all become empty fields."""
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    cleaned_df = df.withColumns(
        {name: F.nanvl(named(name), F.lit(None)) for name in double_cols}
    )
    writer = cleaned_df.write.options(**CSV_OPTIONS, **TIMESTAMP_OPTIONS)
    with files.replacing(df.sparkSession, path) as target:
        writer.options(emptyValue="", maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(target)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory. Without a schema, types are inferred in an extra pass.

    A header or value that does not match the schema fails the job instead of producing nulls. Set
    ``single_line`` if no field contains a line break, so that large files can be split across tasks.
    """
    strict_reader = spark.read.options(
        **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    reader = strict_reader.options(timeZone="UTC", multiLine=not single_line)
    return (
        reader.csv(path, inferSchema=True)
        if schema is None
        else reader.csv(path, schema=schema)
    )


def _is_parquet_path(spark: SparkSession, path: str) -> bool:
    files.complete_pending_replace(spark, path)
    names = files.list_names(spark, path)
    return path.endswith(".parquet") or any(
        name.endswith(".parquet") or "=" in name for name in names
    )


def _read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, single_line: bool = False
) -> DataFrame:
    """Read the columns in the CSV header, using types from ``schema`` and defaulting to string."""
    header = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).columns
    fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in header
    ]
    # transaction_id is never null, so an empty field represents the empty string.
    return read_csv(spark, path, StructType(fields), single_line).fillna(
        {"transaction_id": ""}
    )


def read_transactions(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Read raw transactions from CSV or Parquet. The label and event time columns are optional."""
    if _is_parquet_path(spark, path):
        return spark.read.parquet(path)
    return _read_csv_by_header(
        spark, path, to_struct_type(TABLES["card_transactions"]), single_line
    )


def _parse_numeric_or_boolean(column: Column) -> Column:
    return F.coalesce(
        column.try_cast("double"), column.try_cast("boolean").cast("double")
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read every file of a feature table from Parquet or CSV. Flags stored as booleans become 1 and 0."""
    df = (
        spark.read.parquet(path)
        if _is_parquet_path(spark, path)
        else _read_csv_by_header(spark, path, StructType())
    )
    merchant_cols = {
        name for name in df.columns if name.startswith(MERCHANT_PREFIX)
    } - {"merchant_category"}
    target_types = {
        **FEATURE_TYPES,
        **dict.fromkeys(merchant_cols, "int"),
        LABEL: "bigint",
    }
    cols_to_cast = [
        name
        for name, dtype in df.dtypes
        if name in target_types and dtype in ("string", "boolean")
    ]
    return df.withColumns(
        {
            name: _parse_numeric_or_boolean(named(name)).try_cast(target_types[name])
            for name in cols_to_cast
        }
    )


def register_features(spark: SparkSession, path: str, view_name: str) -> DataFrame:
    """Register a feature directory as a temporary view for ``spark.sql``, using the schema of its files.

    Call this again after overwriting the directory to pick up the new files and columns.
    """
    read_features(spark, path).createOrReplaceTempView(view_name)
    spark.catalog.refreshTable(view_name)
    return spark.table(view_name)


def write_json_report(report_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the report as JSON Lines, including null fields, and read it back."""
    with files.replacing(report_df.sparkSession, path) as target:
        report_df.write.options(**TIMESTAMP_OPTIONS, ignoreNullFields=False).json(
            target
        )
    return (
        report_df.sparkSession.read.options(**TIMESTAMP_OPTIONS)
        .schema(report_df.schema)
        .json(path)
    )
