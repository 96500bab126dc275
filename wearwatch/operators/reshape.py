"""Reshaping helpers for computing summary statistics over many columns at once.

Columns are melted into (ordinal, value) rows within each task and grouped by ordinal, so only partial aggregates are
shuffled. A single wide aggregation would do the same work, but above 100 fields Spark disables whole-stage code
generation and runs many times slower.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, get, posexplode

from wearwatch.functions.columns import array_of, finite_columns, name_array
from wearwatch.runtime import create_local_df


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, the column's `ordinal` and its `value` (null if not finite)."""
    melted_df = df.select(
        *id_cols, posexplode(array_of(columns)).alias("ordinal", "value")
    )
    return melted_df.selectExpr(*id_cols, "ordinal", *finite_columns(["value"]))


def stack_rows(row_exprs: Sequence[Sequence], *col_names: str) -> Column:
    """Build a `stack` expression that emits one row, with columns `col_names`, per tuple of SQL expressions."""
    expressions = ", ".join(str(expr) for row in row_exprs for expr in row)
    return F.expr(f"stack({len(row_exprs)}, {expressions}) AS ({', '.join(col_names)})")


def column_name_at(columns: Sequence[str], ordinal_col: str = "ordinal") -> Column:
    """Return an expression that maps an ordinal to its column name."""
    return get(name_array(columns), ordinal_col)


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: str,
    by: Sequence[str] = (),
    name: str = "sensor",
) -> DataFrame:
    """Compute SQL aggregates of `value` per column and non-empty group. The `name` column holds the source column name."""
    grouped = melt(
        df, columns, [col_name for col_name in df.columns if col_name not in columns]
    ).groupBy(*by, "ordinal")
    summary_df = grouped.agg(*map(F.expr, aggregates))
    return summary_df.withColumn("ordinal", column_name_at(columns)).withColumnRenamed(
        "ordinal", name
    )


def summarize_all_columns(
    df: DataFrame, columns: Sequence[str], *aggregates: str, name: str
) -> DataFrame:
    """Run `summarize` without grouping, returning every column with its `ordinal`. Aggregates are null for empty input."""
    summary_df = broadcast(summarize(df, columns, *aggregates, name=name))
    ordinals_df = create_local_df(
        df.sparkSession,
        zip(columns, range(len(columns))),
        f"{name} string, ordinal int",
    )
    return ordinals_df.join(summary_df, name, "left")


def collect_summary(
    df: DataFrame, columns: Sequence[str], *aggregates: str
) -> dict[str, Row]:
    """Collect ungrouped `summarize` results into a dict keyed by column name, which is empty for empty input."""
    return {
        row.column: row
        for row in summarize(df, columns, *aggregates, name="column").collect()
    }
