"""Read a table's files as a stream and write streams to stored tables."""

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wearwatch.errors import InvalidInputError
from wearwatch.runtime import new_scratch_path
from wearwatch.schema import TABLE_SCHEMAS
from wearwatch.sources import files
from wearwatch.sources.stored_table import StoredTable
from wearwatch.sources.tables import is_parquet, resolve_table_path
from wearwatch.sources.text import scan_lines

STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings. With an `interval`, such as '1 minute', the stream runs until stopped."""

    files_per_batch: int | None = None
    interval: str | None = None


class StreamSpec(NamedTuple):
    """A stream, the `foreachBatch` function that writes its new or updated rows, and its checkpoint root directory."""

    stream: DataFrame
    store: Callable[[DataFrame, int], None]
    folder: str


class StreamingTable(NamedTuple):
    """A stream that is materialized to the stored table `name`. Without a key, the table is append-only."""

    name: str
    stream: DataFrame
    key: Sequence[str] = ()


def read_table_stream(
    spark: SparkSession, source: str, table: str, trigger_config: Pace
) -> DataFrame:
    """Read a table's Parquet files as a stream with its declared schema."""
    path = resolve_table_path(spark, source, table)
    if not is_parquet(spark, path):
        raise InvalidInputError(
            f"A stream of {table} takes Parquet files, but {path} holds others."
        )
    return (
        _create_stream_reader(spark, trigger_config)
        .schema(TABLE_SCHEMAS[table])
        .parquet(_resolve_stream_path(spark, path))
    )


def read_text_stream(spark: SparkSession, path: str, trigger_config: Pace) -> DataFrame:
    """Read text files as a stream using `scan_lines`. Each micro-batch contains whole files."""
    return scan_lines(
        _create_stream_reader(spark, trigger_config), _resolve_stream_path(spark, path)
    )


def _create_stream_reader(
    spark: SparkSession, trigger_config: Pace
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
        if trigger_config.files_per_batch
        else reader
    )


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob matching only that file, as Spark streams only directories and globs."""
    return re.sub(r"(\w)$", r"[\1]", path) if files.is_file(spark, path) else path


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep one row per key, however late or often it is redelivered.

    On a stream, `dropDuplicates` shuffles every duplicate to the task that owns the key. Deduplicating each Arrow
    batch first keeps a burst of redeliveries from causing skew on that task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = (
                batch.select(list(key_columns)).to_pandas().duplicated().to_numpy()
            )
            yield batch.filter(~is_duplicate)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def run_streams(trigger_config: Pace, *specs: StreamSpec) -> None:
    """Run the streams concurrently, each resuming from its checkpoint. If one fails, all are stopped."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        active_queries = []
        for stream_df, write_batch, folder in specs:
            writer = (
                stream_df.writeStream.outputMode("update")
                .trigger(**trigger_kwargs)
                .foreachBatch(write_batch)
            )
            with _use_rocksdb_state_store(stream_df.sparkSession):
                active_queries.append(
                    writer.start(checkpointLocation=files.join(folder, "_progress"))
                )
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


def maintain_tables(
    output: str | None,
    trigger_config: Pace,
    main: StreamingTable,
    *others: StreamingTable,
) -> DataFrame:
    """Merge each stream's results into its stored table and return the main table."""
    spark = main.stream.sparkSession
    table_specs = (main, *others)
    output = output or new_scratch_path(spark, "output")
    tables = [
        StoredTable(spark, files.join(output, name), stream_df.schema, key)
        for name, stream_df, key in table_specs
    ]
    run_streams(
        trigger_config,
        *(
            StreamSpec(spec.stream, table.merge, table.folder)
            for spec, table in zip(table_specs, tables)
        ),
    )
    return tables[0].read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session configures a provider.

    A duplicate can arrive at any time, so every ID seen stays in state, which the default store would keep on the heap.
    """
    with _start_lock:
        if spark.conf.get(STATE_STORE_CONFIG_KEY, None):
            yield
            return
        spark.conf.set(STATE_STORE_CONFIG_KEY, ROCKSDB_STATE_STORE)
        try:
            yield
        finally:
            spark.conf.unset(STATE_STORE_CONFIG_KEY)
