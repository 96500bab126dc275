"""Helpers for checkpointing, bounded collection to the driver and concurrent Spark actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearwatch.errors import SetupError

MAX_CONCURRENT_ACTIONS = 12

# The JVM does not JIT-compile methods over 8,000 bytes, and methods close to that limit also run slowly.
MAX_COMPILED_METHOD_BYTES = 4000
METHOD_LIMIT_CONFIG_KEY = "spark.sql.codegen.hugeMethodLimit"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which outlives any executor.

    Only a session on a single machine may leave it unset; it then gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                configured_dir or _create_local_checkpoint_dir(sc.master)
            )
    return configured_dir or sc.getCheckpointDir()


def _create_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise SetupError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="wearwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Stage the DataFrame as Parquet in the checkpoint directory, so later scans benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def compilable_stages(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap whole-stage codegen method size, so stages over wide rows can still be JIT-compiled."""
    with _setup_lock:
        previous_limit = int(spark.conf.get(METHOD_LIMIT_CONFIG_KEY))
        spark.conf.set(
            METHOD_LIMIT_CONFIG_KEY, min(previous_limit, MAX_COMPILED_METHOD_BYTES)
        )
    try:
        yield
    finally:
        if previous_limit > MAX_COMPILED_METHOD_BYTES:
            with _setup_lock:
                spark.conf.set(METHOD_LIMIT_CONFIG_KEY, previous_limit)


def collect_bounded(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table, or return None if it has more than `max_rows` rows."""
    arrow_table = rows.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], object],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
