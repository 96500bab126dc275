"""Synthetic documents and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wearwatch.runtime import create_local_df

SYLLABLES = {
    "aa": "ba ke lo mi nu ra se ti vo wa dor fen gal hum".split(),
    "bb": "zhy quo xer püf jög cky plö wüx tsch grä szt yxz".split(),
    "cc": "éau çoi ième ouill ais ette gnè oir eux ance ille".split(),
}


def prose(seed: int, words: int = 40, lang: str = "aa") -> str:
    """Generate deterministic pseudo-random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from `rows`, spread across several partitions."""
    return create_local_df(spark, rows, schema).repartition(3)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def index_by_doc_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by `doc_id`."""
    return {row.doc_id: row[column] for row in df.collect()}


def read_column_by_key(
    data_dir: str, table_name: str, key: str = "doc_id", column: str = "text"
) -> dict:
    """Read a Parquet table into a dict that maps `key` to `column`."""
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[key, column])
            .to_pydict()
            .values()
        )
    )
