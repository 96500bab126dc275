"""Test the pivot index against brute-force top-k search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents
from wearwatch.llm.search import AnnulusIndex, PivotIndex, quantise

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(
    vectors: dict, queries: dict, k: int, skip_own: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(x * y for x, y in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in scores.items()
            if not (skip_own and vec_id == query_id)
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


def search(spark, vectors: dict, queries: dict, k: int, **options) -> list[tuple]:
    index = PivotIndex.build(
        documents(spark, vectors.items(), VECTORS_SCHEMA), cell_rows=60, sample_rows=200
    )
    queries_df = documents(spark, queries.items(), VECTORS_SCHEMA).withColumnRenamed(
        "vec_id", "query_id"
    )
    return sorted(index.search(queries_df, k, **options).collect())


@pytest.mark.parametrize(("dimensions", "tile_values"), [(2, 100), (24, 1 << 20)])
def test_top_k_is_exact_with_unequal_norms_ties_and_skew(
    spark, dimensions, tile_values
):
    rng = np.random.default_rng(dimensions)
    points = rng.integers(-9, 10, (900, dimensions)) * rng.integers(1, 6, (900, 1))
    points[::3] = points[0]
    vectors = dict(zip(rng.permutation(900).tolist(), points.tolist()))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 7 == 0}
    assert search(
        spark, vectors, queries, 5, tile_values=tile_values
    ) == reference_top_k(vectors, queries, 5)


def test_handles_scores_beyond_float_precision_short_vectors_and_fewer_than_k_candidates(
    spark,
):
    vectors = {1: [2**30 + 1, 1], 2: [2**30 + 1, 2], 3: [], 4: [0, 0, 7], 5: [-3]}
    queries = {1: vectors[1], 3: [], 99: [1, 1, 1, 1, 1]}
    assert search(spark, vectors, queries, 9, skip_own=False) == reference_top_k(
        vectors, queries, 9, skip_own=False
    )


def test_ignores_invalid_rows_and_removes_duplicates(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
    ]
    invalid_rows = [
        *enumerate(
            [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1e30, 0.0]], start=2
        ),
        (None, [1.0, 1.0]),
    ]
    df = documents(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    ).selectExpr("*", "vec_id AS query_id")
    df = df.withColumns(
        dict.fromkeys(
            ["vector", "id", "pivot", "distance", "score"], quantise("embedding")
        )
    )
    assert sorted(PivotIndex.build(df).search(df, 5).collect()) == [
        (0, 1, 1, 32640),
        (1, 1, 0, 32640),
    ]


@pytest.mark.parametrize(
    ("vectors", "queries"),
    [({}, {}), ({}, {0: [1]}), ({0: [1]}, {}), ({0: [1]}, {0: [1]})],
)
def test_returns_no_rows_without_queries_or_candidates(spark, vectors, queries):
    assert search(spark, vectors, queries, 5) == []


def test_score_bounds_prune_most_annuli():
    angles = np.linspace(0, 3, 8000)
    points = np.rint(10_000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    distances = np.linalg.norm(points - points[0], axis=1)
    index = AnnulusIndex(
        pa.table({"id": range(8000), "vector": points.tolist(), "distance": distances}),
        points[0] * 1.0,
    )
    actual = index.best(
        pa.table({"id": [5000], "vector": [points[5000]], "floor": [-(2**63)]}),
        3,
        skip_own=True,
    )
    expected = reference_top_k(
        dict(enumerate(points.tolist())), {5000: points[5000].tolist()}, 3
    )
    assert actual.T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]
    assert index.scores_computed < 1000
