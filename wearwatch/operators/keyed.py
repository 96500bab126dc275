"""Skew-resistant deduplication and lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from wearwatch.runtime import collect_bounded

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 1_000_000


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with `aggregates` computed over all of the key's rows.

    Map-side partial aggregation means that even a hot key shuffles only one row per task.
    """
    value_cols_sql = ", ".join(name for name in df.columns if name not in key)
    latest_row = expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)})) AS newest"
    )
    aggregated_df = df.groupBy(*key).agg(latest_row, *aggregates)
    return aggregated_df.selectExpr(
        *("newest.*" if name == "newest" else name for name in aggregated_df.columns)
    )


def broadcast_if_small(lookup_df: DataFrame, width: int = 1) -> DataFrame:
    """Mark the table for broadcast if it is within the row limit, counting each row as `width` narrow rows."""
    collected = collect_bounded(lookup_df, MAX_BROADCAST_ROWS // width)
    return (
        lookup_df
        if collected is None
        else broadcast(
            lookup_df.sparkSession.createDataFrame(collected, lookup_df.schema)
        )
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the join key with `salt` to mitigate skew.

    Lookup rows are replicated only for the salt values that occur with their key, so only hot keys incur the cost.
    """
    salted_df = df.withColumn("salt", salt)
    replicated_df = salted_df.select(*key, "salt").distinct().join(lookup_df, list(key))
    return salted_df.join(replicated_df, [*key, "salt"], how).drop("salt")


class Lookup:
    """A lookup table with one row per key. Uses a broadcast join if it is small and a salted join otherwise."""

    def __init__(self, lookup_df: DataFrame, key: Sequence[str], width: int = 1):
        self._table = broadcast_if_small(lookup_df, width)
        self._key = list(key)
        self._is_small = self._table is not lookup_df

    def join(self, df: DataFrame, salt: Column, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table. See `join_salted` for `salt`."""
        if self._is_small:
            return df.join(self._table, self._key, how)
        return join_salted(df, self._table, self._key, salt, how)
