"""Streaming ingestion of raw telemetry lines and live messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wearwatch.functions.columns import finite_columns
from wearwatch.operators.features import KEY_NOT_NULL
from wearwatch.operators.keyed import get_latest_per_key
from wearwatch.operators.parsing import (
    count_lines,
    get_invalid_lines,
    validate_lines,
    parse_valid_readings,
)
from wearwatch.runtime import (
    cached,
    run_concurrently,
    create_local_df,
    new_scratch_path,
)
from wearwatch.schema import CHANNELS, READING_KEY, MESSAGE_ORDER, TABLE_SCHEMAS
from wearwatch.sources import files
from wearwatch.sources.stored_table import StoredTable
from wearwatch.sources.tables import is_parquet, resolve_table_path
from wearwatch.sources.text import number_lines
from wearwatch.streaming.feed import (
    StreamSpec,
    StreamingTable,
    Pace,
    deduplicate_stream,
    maintain_tables,
    read_table_stream,
    read_text_stream,
    run_streams,
)

# Each text micro-batch gets its own range of line IDs, so numbering needs no state from earlier batches.
_LINE_IDS_PER_BATCH = 10**11


def _route_lines(validated_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "readings": parse_valid_readings(validated_df, "line_id", "file_name"),
        "quarantine": get_invalid_lines(validated_df),
        "line_counts": count_lines(validated_df),
    }


def stream_ingest_lines(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append valid lines to `readings` and invalid lines to `quarantine`, and return the line counts per file.

    The source is a `telemetry_lines` table or raw text files, whose lines are numbered as they arrive.
    """
    output, path = output or new_scratch_path(spark, "output"), resolve_table_path(
        spark, source, "telemetry_lines"
    )
    is_text = not is_parquet(spark, path)
    stream_df = (
        read_text_stream(spark, path, pace)
        if is_text
        else read_table_stream(spark, source, "telemetry_lines", pace)
    )
    empty_dfs = _route_lines(
        validate_lines(create_local_df(spark, [], TABLE_SCHEMAS["telemetry_lines"]))
    )
    tables = {
        name: StoredTable(spark, files.join(output, name), df.schema)
        for name, df in empty_dfs.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered_df = (
            number_lines(batch_df, after=batch_id * _LINE_IDS_PER_BATCH)
            if is_text
            else batch_df
        )
        with cached(validate_lines(numbered_df)) as validated_df:
            merge_tasks = (
                partial(tables[name].merge, df, batch_id)
                for name, df in _route_lines(validated_df).items()
            )
            run_concurrently(spark, *merge_tasks)

    run_streams(pace, StreamSpec(stream_df, write_batch, output))
    counts_df = tables["line_counts"].read()
    return counts_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )


def stream_upsert_readings(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert current readings from a feed that contains duplicates, corrections and late messages.

    The most recently received message is kept for each reading, and `versions` counts that reading's distinct messages.
    Messages with a null unit ID or cycle go to `quarantine`.
    """
    stream_df = read_table_stream(spark, source, "live_readings", pace)
    valid_df = deduplicate_stream(
        stream_df.filter(KEY_NOT_NULL).drop("recorded_at"), ["message_id"]
    )
    null_key_df = deduplicate_stream(
        stream_df.filter(f"NOT ({KEY_NOT_NULL})"), ["message_id"]
    )
    latest_df = get_latest_per_key(
        valid_df, READING_KEY, MESSAGE_ORDER, count("*").alias("versions")
    )
    readings_df = latest_df.selectExpr(
        *READING_KEY, "message_id", "versions", *finite_columns(CHANNELS)
    )
    return maintain_tables(
        output,
        pace,
        StreamingTable("readings", readings_df, READING_KEY),
        StreamingTable("quarantine", null_key_df),
    )
