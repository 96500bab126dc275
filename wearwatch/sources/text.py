"""Read and write raw telemetry: headerless text files with 26 numeric fields per line."""

import warnings

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from wearwatch.errors import MissingInputError
from wearwatch.operators.keyed import broadcast_if_small
from wearwatch.operators.parsing import (
    get_latest_delivered_readings,
    get_invalid_lines,
    validate_lines,
    parse_valid_readings,
)
from wearwatch.runtime import checkpoint
from wearwatch.schema import CHANNELS, READING_KEY
from wearwatch.sources import files
from wearwatch.sources.tables import is_parquet, resolve_table_path, read_table

# A carriage return is a field separator, not a line terminator.
LINE_END = "\n"

_FILE_SPLIT_KEY = ["file_path", "file_block_start"]


def write_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write the `line_text` column as UTF-8 text files to a new directory."""
    lines_df.select("line_text").write.text(output_dir, lineSep=LINE_END)


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read the files under a path as `line_text`, with each line's file path and split offset."""
    lines_df = reader.schema("line_text string").text(
        path, lineSep=LINE_END, recursiveFileLookup=True
    )
    return lines_df.select(
        "line_text", *(f"_metadata.{field}" for field in _FILE_SPLIT_KEY)
    )


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        raise MissingInputError(f"No telemetry text at {path}.")
    return scan_lines(spark.read, path)


def read_text_readings(spark: SparkSession, path: str) -> DataFrame:
    """Parse each valid line of a text file or directory into a typed row, without deduplicating or shuffling."""
    return parse_valid_readings(validate_lines(_scan_text(spark, path)))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a table of lines, with `line_id` increasing by file name and then line number."""
    return number_lines(_scan_text(spark, path))


def number_lines(scanned_df: DataFrame, after: int = 0) -> DataFrame:
    """Add `file_name`, `line_no` and a `line_id` starting at `after + 1` to whole files read by `scan_lines`.

    Files are read in splits of bounded size. Only one row per split is sorted, to compute that split's line offset,
    so even a very large file is numbered in parallel.
    """
    lines_df = checkpoint(scanned_df.withColumn("place", monotonically_increasing_id()))
    splits_df = lines_df.groupBy(*_FILE_SPLIT_KEY).agg(
        expr(
            "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B')) AS file_name"
        ),
        expr("count(*) AS lines"),
        expr("max(place) AS last_place"),
    )
    cumulative_window = Window.orderBy("file_name", *_FILE_SPLIT_KEY)
    offsets_df = splits_df.select(
        *_FILE_SPLIT_KEY,
        "file_name",
        (F.sum("lines").over(cumulative_window) - col("last_place") + after).alias(
            "id_offset"
        ),
        (
            F.sum("lines").over(cumulative_window.partitionBy("file_path"))
            - col("last_place")
        ).alias("number_offset"),
    )
    return lines_df.join(broadcast_if_small(offsets_df), _FILE_SPLIT_KEY).selectExpr(
        "place + id_offset AS line_id",
        "file_name",
        "int(place + number_offset) AS line_no",
        "line_text",
    )


def read_telemetry_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw lines from a `telemetry_lines` table or from text files."""
    path = resolve_table_path(spark, source, "telemetry_lines")
    return (
        read_table(spark, source, "telemetry_lines")
        if is_parquet(spark, path)
        else read_numbered_lines(spark, path)
    )


def read_histories(spark: SparkSession, source: str) -> DataFrame:
    """Read run-to-failure histories from a `telemetry` table or text files. Rows sharing a key are exact duplicates."""
    path = resolve_table_path(spark, source, "telemetry")
    if is_parquet(spark, path):
        return read_table(spark, source, "telemetry")
    validated_df = validate_lines(read_numbered_lines(spark, path))
    if invalid_count := get_invalid_lines(validated_df).count():
        warnings.warn(
            f"Skipping {invalid_count} invalid lines in {path}; the rejected_lines job lists them.",
            stacklevel=2,
        )
    return checkpoint(
        get_latest_delivered_readings(validated_df).select(*READING_KEY, *CHANNELS)
    )
