"""Compare corpus jobs with their reference SQL, for the jobs that can be expressed in SQL."""

import duckdb
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from wearwatch.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS_SQL),
        (jobs.dedup_substrings, jobs_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["nearest_embeddings", "dedup_substrings"],
)
def test_job_matches_reference_sql(spark, small_corpus, job, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{small_corpus}/{table}.parquet").create_view(
                table
            )
        assert_same_rows(job(spark, small_corpus), pa.table(connection.sql(sql)))
