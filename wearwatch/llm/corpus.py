"""Shared helpers for the corpus operators: document keys, and joining results back to documents.

A document is a distinct (`doc_id`, `text`) pair. Rows that match on both count as one document and get the same
results. Documents are ordered by `doc_key` (the id, with nulls last) and then by `text_key` (a hash of the text).
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wearwatch.llm.arrays import slice_by_weight

KEY_COLUMNS = ("doc_key", "text_key")
NULL_ID_SENTINEL = 2**63 - 1

# Maximum number of entries to broadcast, where each entry holds a few numbers.
MAX_BROADCAST_ENTRIES = 1_000_000
# Keys with more than HOT_KEY_ROWS rows are salted in joins. The threshold rises as needed to stay under MAX_HOT_KEYS.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 100_000
# Bytes of text that a task processes at a time.
SLICE_BYTES = 1 << 20


def key_columns() -> list[Column]:
    """Return the `doc_key` and `text_key` columns that together identify a document."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), xxhash64("text").alias("text_key")]


def doc_key_to_id(doc_key: str | Column) -> Column:
    """Convert a `doc_key` back to its `doc_id`, mapping the sentinel to null."""
    return nullif(doc_key, lit(NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns and the text, replacing null text with an empty string."""
    return docs.select(*key_columns(), coalesce("text", lit("")).alias("text"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    rows: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute `value` once per row and add the columns derived from it, replacing any with the same name."""
    temp_col = unique_column_name(rows, "derived")
    return (
        rows.withColumn(temp_col, value)
        .withColumns(derive(col(temp_col)))
        .drop(temp_col)
    )


def fits_broadcast(df: DataFrame, entries: Column | None = None) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast. Each row counts as `entries` (default 1)."""
    total = df.agg(F.sum(lit(1) if entries is None else entries)).first()[0]
    return (total or 0) <= MAX_BROADCAST_ENTRIES


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
    entries: Column | None = None,
) -> DataFrame:
    """Left join materialized `results` to `docs` and add the columns derived from them.

    `results` must be unique on `KEY_COLUMNS`. `derive` receives the matching row as a struct, or null if there is none.

    Small results are broadcast to avoid shuffling the texts. Otherwise this is a regular shuffle join, and adaptive
    query execution splits skewed partitions. Join keys are computed first, so texts are shuffled only if used later.
    """
    result_col = unique_column_name(docs, "findings")
    join_keys = [unique_column_name(docs, key) for key in KEY_COLUMNS]
    struct_df = results.select(struct("*").alias(result_col))
    if fits_broadcast(results, entries):
        struct_df = broadcast(struct_df)
    keyed_df = docs.withColumns(dict(zip(join_keys, key_columns())))
    joined_df = keyed_df.join(
        struct_df,
        [
            col(join_key) == col(result_col)[key]
            for join_key, key in zip(join_keys, KEY_COLUMNS)
        ],
        "left",
    )
    return (
        joined_df.drop(*join_keys).withColumns(derive(col(result_col))).drop(result_col)
    )


def salted_join(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join `rows` with `groups`, salting hot keys to reduce skew.

    `groups` must be materialized and have one row per `key`, with that key's row count in a `count` column, which is
    dropped from the output. Hot keys are salted in proportion to their count, and the group row is replicated for each
    salt. Only the hot keys are broadcast. There are fewer than `MAX_HOT_KEYS` of them, since each accounts for more
    than 1 / `MAX_HOT_KEYS` of all rows.
    """
    total = groups.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(HOT_KEY_ROWS, math.ceil(total / MAX_HOT_KEYS))
    num_salts = ceil(col("count") / rows_per_salt)
    hot_keys_df = broadcast(
        groups.filter(col("count") > rows_per_salt).select(
            key, num_salts.alias("salts")
        )
    )
    salt = coalesce(pmod(xxhash64(*rows.columns), "salts"), lit(0))
    salted_df = (
        rows.join(hot_keys_df, key, "left").withColumn("salt", salt).drop("salts")
    )
    replicated_df = groups.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("count")
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")


def bounded_sample(rows: DataFrame, sample_hash: Column, size: int) -> DataFrame:
    """Sample at most `size` rows by `sample_hash`. Filtering first keeps each task from sending `size` rows."""
    modulus = max(1, rows.count() // (2 * size))
    return (
        rows.filter(pmod(sample_hash, lit(modulus)) == 0)
        .orderBy(sample_hash)
        .limit(size)
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def shard_count(rows: DataFrame, total: float, max_per_shard: int) -> int:
    """Return enough shards to hold `total` at about `max_per_shard` each, and at least one per shuffle partition."""
    return max(math.ceil(total / max_per_shard), _get_shuffle_partitions(rows))


def group_by_shard(rows: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by the integer `shard` column. Shards go to tasks round-robin, as hashing would spread them unevenly."""
    return rows.repartitionById(
        min(num_shards, 4 * _get_shuffle_partitions(rows)), "shard"
    ).groupBy("shard")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `select_keyed_texts` batches into slices of about `size` bytes of text to limit task memory usage."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch.column("text")).to_numpy(), size
        ):
            yield batch[row_slice]
