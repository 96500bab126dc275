"""Exact top-k inner product search using a pivot-distance index (based on Jagadish et al., "iDistance", 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. By the triangle inequality, a vector at
distance d from a pivot is at least |d - e| away from a query at distance e. Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2,
this gives an upper bound on their score. A query searches its home cell first, and then only the cells whose bound is
at least its k-th best score. Within a cell, it scans annuli in both directions from its own distance to the pivot
until the bound drops below that score.

The work is partitioned into tiles, each pairing a bounded part of a cell with a bounded block of the queries that
probe it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from wearwatch.functions.batches import to_vector
from wearwatch.llm.arrays import concat_ranges
from wearwatch.llm.corpus import bounded_sample
from wearwatch.runtime import materialize

CELL_ROWS = 2048
PIVOT_COUNT_RANGE = (8, 1024)
SAMPLE_ROWS = 16_384
TILE_VALUES = 1 << 21
ANNULUS_ROWS = 256

_ROW_BATCH_SIZE = 2048
_SCORE_SENTINEL = np.iinfo(np.int64).min
# Well above the relative rounding error of any bound, so rounding can cause extra work but never a missed result.
_BOUND_TOLERANCE = 1e-6


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Quantise each component x to floor(scale * x). Null and non-finite components become null."""
    return transform(
        embedding, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class VoronoiCells:
    """Pivots and per-cell statistics: row count, minimum and maximum distance to the pivot, and maximum squared norm."""

    pivots: np.ndarray
    rows: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    top_square: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """A materialized table of `entries` (id, vector, pivot, distance) and a bounded-size summary of its `cells`."""

    entries: DataFrame
    cells: VoronoiCells

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        cell_rows: int = CELL_ROWS,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "PivotIndex":
        """Build an index from rows of `vec_id` and integer `vector`, fitting pivots on at most `sample_rows` rows.

        Rows with a null id, vector or component are dropped, as are vectors with a norm of 2^31 or more, whose scores
        could overflow. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
        zero-padded.
        """
        valid_vectors = materialize(_select_valid_vectors(vectors, "vec_id"))
        num_vectors, width = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        sample = bounded_sample(valid_vectors, xxhash64("id"), sample_rows).toArrow()
        num_pivots = int(
            np.clip(math.ceil(num_vectors / cell_rows), *PIVOT_COUNT_RANGE)
        )
        pivots = _fit_pivots(
            _to_matrix(sample["vector"], width or 1).astype(float), num_pivots
        )

        @arrow_udf("pivot int, distance double, square double")
        def assign_pivots(vectors: pa.Array) -> pa.Array:
            points = _to_matrix(vectors, pivots.shape[1]).astype(float)
            pivot = _find_nearest_pivots(points, pivots)
            fields = [
                pivot.astype(np.int32),
                np.sqrt(_squared_norms(points - pivots[pivot])),
                _squared_norms(points),
            ]
            return pa.StructArray.from_arrays(fields, ["pivot", "distance", "square"])

        entries = materialize(
            valid_vectors.withColumn("key", assign_pivots("vector")).select(
                "id", "vector", "key.*"
            )
        )
        cell_stats = np.zeros((4, len(pivots)))
        aggregates = F.count("*"), F.min("distance"), F.max("distance"), F.max("square")
        for pivot, *stats in entries.groupBy("pivot").agg(*aggregates).collect():
            cell_stats[:, pivot] = stats
        return cls(entries.drop("square"), VoronoiCells(pivots, *cell_stats))

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = True,
        tile_values: int = TILE_VALUES,
    ) -> DataFrame:
        """Return the top k inner products for each row of `query_id` and `vector`, as (query_id, rank, vec_id, score).

        Ties are broken by the smaller `vec_id`. With `skip_own`, the vector with the query's own id is excluded. Queries
        are validated and deduplicated like indexed rows. A query with no candidates produces no rows.
        """
        tile_rows = max(1, tile_values // self.cells.pivots.shape[1])
        queries = _select_valid_vectors(queries, "query_id").withColumn(
            "floor", lit(int(_SCORE_SENTINEL))
        )
        home_queries = materialize(self._routed(queries, home=True))
        home_results = materialize(
            _select_top_k(self._scan(home_queries, k, skip_own, tile_rows), k)
        )

        kth_scores = home_results.filter(col("rank") == k).select(
            col("query_id").alias("id"), "score"
        )
        thresholded = home_queries.join(kth_scores, "id", "left").select(
            "id", "vector", coalesce("score", "floor").alias("floor")
        )
        other_results = self._scan(
            materialize(self._routed(thresholded, home=False)), k, skip_own, tile_rows
        )
        return _select_top_k(other_results.unionByName(home_results.drop("rank")), k)

    def _routed(self, queries: DataFrame, home: bool) -> DataFrame:
        """Add a `visits` column listing the cells each query must probe.

        With `home`, this is the nearest non-empty cell. Otherwise it is every other non-empty cell whose upper bound
        is at least the query's score threshold, `floor`.
        """
        cells = self.cells

        @arrow_udf("array<int>")
        def select_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            probes = []
            for batch in _batch_slices(len(vectors)):
                points = _to_matrix(vectors[batch], cells.pivots.shape[1]).astype(float)
                distances = _pairwise_distances(points, cells.pivots)
                probe_mask = (
                    np.arange(len(cells.pivots))
                    == np.where(cells.rows > 0, distances, np.inf).argmin(axis=1)[
                        :, None
                    ]
                )
                if not home:
                    sq_norm_sums = _squared_norms(points)[:, None] + cells.top_square
                    bounds = _score_upper_bound(
                        sq_norm_sums,
                        distances,
                        cells.inner,
                        cells.outer,
                        _squared_norms(cells.pivots),
                    )
                    probe_mask = ~probe_mask & (
                        bounds >= thresholds[batch].to_numpy()[:, None]
                    )
                probes += [np.flatnonzero(row) for row in probe_mask & (cells.rows > 0)]
            return pa.array(probes, pa.list_(pa.int32()))

        return queries.withColumn("visits", select_cells("vector", "floor"))

    def _scan(
        self, routed_queries: DataFrame, k: int, skip_own: bool, tile_rows: int
    ) -> DataFrame:
        """Return each query's top k matches within every tile it probes."""
        probes = routed_queries.select(
            "id", "vector", "floor", explode("visits").alias("pivot")
        )
        query_counts = np.zeros(len(self.cells.pivots))
        pivots = self.cells.pivots
        for pivot, count in probes.groupBy("pivot").count().collect():
            query_counts[pivot] = count
        num_parts, num_blocks = (
            lit(np.ceil(counts / tile_rows).astype(np.int32))[col("pivot")]
            for counts in (self.cells.rows, query_counts)
        )

        def group_by_tile(
            df: DataFrame, hash_by: tuple[str, Column], replicate_by: tuple[str, Column]
        ):
            df = df.filter(replicate_by[1] > 0).withColumn(
                replicate_by[0], explode(sequence(lit(0), replicate_by[1] - 1))
            )
            return df.withColumn(hash_by[0], pmod(F.hash("id"), hash_by[1])).groupBy(
                "pivot", "part", "block"
            )

        cogrouped = group_by_tile(
            self.entries, ("part", num_parts), ("block", num_blocks)
        ).cogroup(group_by_tile(probes, ("block", num_blocks), ("part", num_parts)))
        return cogrouped.applyInArrow(
            lambda entries, queries: _search_tile(
                entries, queries, pivots, k, skip_own
            ),
            "query_id long, vec_id long, score long",
        )


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    df = df.select(
        col(id_column).cast("long").alias("id"), col("vector").cast("array<long>")
    )
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    return (
        df.filter(col("id").isNotNull() & (sq_norm < 2.0**62))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded or truncated to `width`."""
    vectors = pc.list_slice(vectors, 0, width)
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix.ravel()[concat_ranges(np.arange(len(vectors)) * width, lengths)] = (
        np.asarray(pc.list_flatten(vectors))
    )
    return matrix


def _batch_slices(num_rows: int, size: int = _ROW_BATCH_SIZE) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, num_rows, size))


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(points)[:, None]
            - 2 * points @ pivots.T
            + _squared_norms(pivots),
            0,
        )
    )


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    nearest = np.zeros(len(points), np.int64)
    for batch in _batch_slices(len(points)):
        nearest[batch] = _pairwise_distances(points[batch], pivots).argmin(axis=1)
    return nearest


def _fit_pivots(sample: np.ndarray, num_pivots: int, iterations: int = 8) -> np.ndarray:
    """Fit pivots with a few k-means iterations. Pivot quality affects pruning efficiency, never search results."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:num_pivots]
    ]
    for _ in range(iterations):
        nearest = _find_nearest_pivots(sample, pivots)
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        cluster_sizes = np.bincount(nearest, minlength=len(pivots))
        pivots = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return pivots


def _score_upper_bound(
    sq_norm_sum, query_distance, inner_radius, outer_radius, pivot_sq_norm
) -> np.ndarray:
    """Return an upper bound on the score in an annulus for a query at `query_distance` from the pivot.

    `sq_norm_sum` is the query's squared norm plus the maximum squared norm of the candidate vectors.
    """
    min_distance = np.maximum(
        np.maximum(inner_radius - query_distance, query_distance - outer_radius), 0
    )
    return (sq_norm_sum - min_distance**2) / 2 + _BOUND_TOLERANCE * (
        sq_norm_sum + pivot_sq_norm
    )


def _search_tile(
    entries: pa.Table, queries: pa.Table, pivots: np.ndarray, k: int, skip_own: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if entries.num_rows:
        index = AnnulusIndex(entries, pivots[entries["pivot"][0].as_py()])
        results += [
            index.best(queries[batch], k, skip_own)
            for batch in _batch_slices(queries.num_rows)
        ]
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


class AnnulusIndex:
    """A tile's vectors, sorted by distance to their pivot and split into rings. Tracks the number of scores computed."""

    def __init__(self, entries: pa.Table, pivot: np.ndarray):
        entries = entries.sort_by("distance")
        self._pivot = pivot
        self._ids = to_vector(entries, "id")
        self._distance = to_vector(entries, "distance")
        self._points = _to_matrix(entries["vector"], len(pivot)).astype(float)
        self._top_square = _squared_norms(self._points).max()
        self._rings = list(_batch_slices(entries.num_rows, ANNULUS_ROWS))
        self.scores_computed = 0

    def best(self, queries: pa.Table, k: int, skip_own: bool) -> np.ndarray:
        """Return the query ids, vector ids and scores of each query's top k matches that score at least its `floor`.

        Each query scans outward from the ring at its own distance, then inward. In either direction the upper bound
        never increases and the threshold never decreases, so once a ring is pruned, all rings beyond it are too.
        """
        query_ids = to_vector(queries, "id")
        thresholds = to_vector(queries, "floor").copy()
        points = _to_matrix(queries["vector"], len(self._pivot)).astype(float)
        sq_norm_sums = _squared_norms(points) + self._top_square
        distances = np.sqrt(_squared_norms(points - self._pivot))
        start_ring = np.searchsorted(self._distance, distances) // ANNULUS_ROWS
        best_scores = np.full((len(query_ids), k), _SCORE_SENTINEL)
        best_ids = np.zeros((len(query_ids), k), np.int64)

        outward_scan = [(ring, start_ring <= i) for i, ring in enumerate(self._rings)]
        for ring, query_mask in outward_scan + [
            (ring, ~outward_mask) for ring, outward_mask in reversed(outward_scan)
        ]:
            inner_radius, outer_radius = self._distance[ring][[0, -1]]
            bounds = _score_upper_bound(
                sq_norm_sums,
                distances,
                inner_radius,
                outer_radius,
                self._pivot @ self._pivot,
            )
            active = np.flatnonzero(query_mask & (bounds >= thresholds))
            scores = self._scores(
                points[active], ring, exact_in_floats=sq_norm_sums.max() < 2**53
            )
            if skip_own:
                scores[query_ids[active, None] == self._ids[ring]] = _SCORE_SENTINEL
            scores[scores < thresholds[active, None]] = _SCORE_SENTINEL
            has_candidates = (scores != _SCORE_SENTINEL).any(axis=1)
            active = active[has_candidates]
            scores = scores[has_candidates]
            all_ids = np.hstack(
                [best_ids[active], np.broadcast_to(self._ids[ring], scores.shape)]
            )
            all_scores = np.hstack([best_scores[active], scores])
            order = np.lexsort((all_ids, ~all_scores))[:, :k]
            best_ids[active], best_scores[active] = (
                np.take_along_axis(arr, order, 1) for arr in (all_ids, all_scores)
            )
            thresholds[active] = np.maximum(thresholds[active], best_scores[active, -1])

        query_idx, rank_idx = np.nonzero(best_scores != _SCORE_SENTINEL)
        return np.stack(
            [
                query_ids[query_idx],
                best_ids[query_idx, rank_idx],
                best_scores[query_idx, rank_idx],
            ]
        )

    def _scores(
        self, queries: np.ndarray, ring: slice, exact_in_floats: bool
    ) -> np.ndarray:
        self.scores_computed += len(queries) * len(self._ids[ring])
        if exact_in_floats:
            return (queries @ self._points[ring].T).astype(np.int64)
        return queries.astype(np.int64) @ self._points[ring].astype(np.int64).T
