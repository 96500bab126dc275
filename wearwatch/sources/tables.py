"""Resolve a job's input tables and validate them against their declared schemas.

A job's `source` is a data directory that holds tables as `<table>.parquet`, the output directory of an upstream job,
or the direct path of a single input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wearwatch.errors import InvalidInputError, MissingInputError
from wearwatch.schema import TABLE_SCHEMAS
from wearwatch.sources import files
from wearwatch.sources.releases import resolve_data_folder, table_path

PARQUET_MAGIC = b"PAR1"


def resolve_table_path(spark: SparkSession, source: str, table: str) -> str:
    """Return the path of a table, where `source` either contains the table or points directly to it."""
    folder = resolve_data_folder(spark, source)
    for path in (table_path(folder, table), files.join(folder, f"{table}.csv")):
        if files.exists(spark, path):
            return path
    is_data_folder = folder != str(source) or any(
        files.exists(spark, table_path(folder, name)) for name in TABLE_SCHEMAS
    )
    if is_data_folder or files.find_data_file(spark, folder) is None:
        raise MissingInputError(f"No {table} input at {source}.")
    return folder


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds Parquet rather than text, based on its extension or magic bytes."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (
        files.read_leading_bytes(
            spark, files.find_data_file(spark, path), len(PARQUET_MAGIC)
        )
        == PARQUET_MAGIC
    )


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a Parquet table and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(resolve_table_path(spark, source, table)),
        TABLE_SCHEMAS[table],
        table,
    )


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the schema's columns by name and cast them, raising if any is missing or has an incompatible type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}"
        + (
            f", not {actual_types[field.name].simpleString()}"
            if field.name in actual_types
            else " but is missing"
        )
        for field in schema
        if field.name not in actual_types
        or not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if errors:
        raise InvalidInputError(
            f"The {table} input does not match its {len(schema)} columns: {'; '.join(errors)}."
        )
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, DoubleType):
        return isinstance(actual, NumericType)
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, TimestampNTZType):
        return isinstance(actual, TimestampNTZType | TimestampType)
    return actual.simpleString() == expected.simpleString()
