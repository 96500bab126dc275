"""Deterministic sampling and dataset splits with exact sizes.

Rows are ordered by a seeded hash of their key, so results are independent of row order and partitioning. Splits avoid
a global sort: a histogram of hash prefixes locates the boundary row of each split, and every row is then assigned to
a split by comparing it with those boundaries.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, shiftright, when

from wearwatch.policy import (
    EXPLANATION_SAMPLE_SIZE,
    NUM_FOLDS,
    SEED,
    TEST_FRACTION,
    VALIDATION_FRACTION,
)
from wearwatch.runtime import checkpoint
from wearwatch.schema import READING_KEY

HASH_BITS = 64
BITS_PER_PASS = 10

# The rows that share a boundary's hash prefix are collected to the driver once there are at most this many.
MAX_CANDIDATES = 20_000

# Maps the row count of each stratum to its split sizes.
SplitSizesFn = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


def _hash_key_sql(salt: str, seed: int, key: Sequence[str]) -> str:
    return (
        f"xxhash64('{salt}', {seed}L, {', '.join(f'bigint({name})' for name in key)})"
    )


def random_sort_columns(
    salt: str, seed: int = SEED, key: Sequence[str] = READING_KEY
) -> list[Column]:
    """Return sort columns for a pseudo-random total order of unique keys. Different salts give independent orders."""
    return [expr(_hash_key_sql(salt, seed, key)), *map(col, key)]


def sample_rows(
    rows: DataFrame, sample_size: int, salt: str, seed: int = SEED
) -> DataFrame:
    """Sample up to `sample_size` rows from deduplicated readings, numbering them from 1 in the `draw` column."""
    sort_cols = random_sort_columns(salt, seed)
    return (
        rows.orderBy(*sort_cols)
        .limit(sample_size)
        .select(row_number().over(Window.orderBy(*sort_cols)).alias("draw"), "*")
    )


def sample_for_explanation(
    rows: DataFrame, sample_size: int = EXPLANATION_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample the readings used for model explanations, for cases where explaining every prediction adds nothing."""
    return sample_rows(rows, sample_size, "explain", seed)


def allocate_test_counts(
    class_counts: Mapping[int, int], fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate `fraction` of all rows, rounded up, to per-class test counts using the largest remainder method."""
    total = sum(class_counts.values())
    test_size = math.ceil(fraction * total)
    test_counts = {
        label: test_size * count // total for label, count in class_counts.items()
    }
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(test_size * class_counts[label] % total), label),
    )
    for label in by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def split_rows(
    labelled: DataFrame,
    fraction: Fraction = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add a stratified `subset` column ('train' or 'test') and a stratified `fold` for each training row.

    Like the other splits, this scans the keys several times, so the input should be materialised or checkpointed.
    Alternatively, materialise only the keys and labels and pass them as `keys`.
    """

    def compute_split_sizes(class_counts: Mapping[int, int]) -> dict[int, list[int]]:
        # Assign training rows to folds round-robin, with each class continuing where the previous one stopped.
        split_sizes, start = {}, 0
        for label, test_count in sorted(
            allocate_test_counts(class_counts, fraction).items()
        ):
            end = start + class_counts[label] - test_count
            fold_sizes = [
                len(range(fold, end, num_folds)) - len(range(fold, start, num_folds))
                for fold in range(num_folds)
            ]
            split_sizes[label], start = [test_count, *fold_sizes], end
        return split_sizes

    keys = labelled if keys is None else keys
    split_df = labelled.withColumn(
        "part",
        _assign_splits(
            keys, "split", seed, READING_KEY, compute_split_sizes, stratum="failure"
        ),
    )
    return split_df.selectExpr(
        "* EXCEPT (part)",
        "if(part = 0, 'test', 'train') AS subset",
        "if(part = 0, NULL, part - 1) AS fold",
    )


def split_units(
    readings: DataFrame, fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `subset` column split by unit, so an engine's overlapping windows cannot leak between train and test."""
    units_df = checkpoint(readings.select("unit_id").distinct())
    split_index = _assign_splits(
        units_df, "unit split", seed, ["unit_id"], _make_split_sizes_fn(fraction)
    )
    return readings.withColumn(
        "subset", when(split_index == 0, "test").otherwise("train")
    )


def is_sampled(
    rows: DataFrame, fraction: Fraction, salt: str, seed: int = SEED
) -> Column:
    """Return a predicate that selects exactly `fraction` of the rows, rounded up, without stratification."""
    return (
        _assign_splits(rows, salt, seed, READING_KEY, _make_split_sizes_fn(fraction))
        == 0
    )


def is_validation_row(
    train: DataFrame, fraction: Fraction = VALIDATION_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that selects the validation rows from the training set."""
    return is_sampled(train, fraction, "holdout", seed)


def _make_split_sizes_fn(fraction: Fraction) -> SplitSizesFn:
    def compute_split_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            stratum: [math.ceil(fraction * count), math.floor((1 - fraction) * count)]
            for stratum, count in counts.items()
        }

    return compute_split_sizes


@dataclass(frozen=True)
class _Boundary:
    """Position of a split's last row: its 1-based `rank` among the `rows` in `stratum` with hash prefix `prefix`."""

    stratum: int
    rank: int
    prefix: int | None = None
    rows: int = 0

    def narrowed(self, histogram: Sequence[tuple[int, int, int]]) -> "_Boundary":
        """Locate this boundary in a sorted histogram of (stratum, longer prefix, row count) buckets."""
        rank = self.rank
        for stratum, prefix, count in histogram:
            if stratum == self.stratum and self.prefix in (
                None,
                prefix >> BITS_PER_PASS,
            ):
                if rank <= count:
                    return _Boundary(stratum, rank, prefix, count)
                rank -= count
        raise RuntimeError("The rows changed while they were being split.")


def _assign_splits(
    rows: DataFrame,
    salt: str,
    seed: int,
    key: Sequence[str],
    sizes_fn: SplitSizesFn,
    stratum: str = "0",
) -> Column:
    """Return each row's 0-based split index, dividing each stratum in hash order into the sizes from `sizes_fn`."""
    hash_sql = _hash_key_sql(salt, seed, key)
    hashed_df = rows.selectExpr(f"{stratum} AS stratum", f"{hash_sql} AS ticket", *key)
    histogram = _count_hash_prefixes(hashed_df, HASH_BITS - BITS_PER_PASS)
    stratum_counts = Counter()
    for label, _, count in histogram:
        stratum_counts[label] += count

    # A row's split index is the number of boundaries before it. Rank 0 marks an empty split that precedes all rows.
    boundaries = [
        _Boundary(label, rank)
        for label, sizes in sizes_fn(stratum_counts).items()
        for rank in accumulate(sizes[:-1])
    ]
    conditions = [
        f"{stratum} = {boundary.stratum}"
        for boundary in boundaries
        if not boundary.rank
    ]
    for label, *last_row in _find_boundary_rows(
        hashed_df,
        [boundary.narrowed(histogram) for boundary in boundaries if boundary.rank],
    ):
        conditions.append(
            f"{_lexicographic_greater_sql([hash_sql, *key], last_row)} AND {stratum} = {label}"
        )
    return expr(" + ".join(f"int({condition})" for condition in conditions) or "0")


def _find_boundary_rows(
    hashed_df: DataFrame, boundaries: Sequence[_Boundary]
) -> Iterator[tuple]:
    """Yield the row at each boundary, extending the hash prefixes until few enough candidates remain to collect."""
    shift = HASH_BITS - BITS_PER_PASS
    while shift >= BITS_PER_PASS and any(
        boundary.rows > MAX_CANDIDATES for boundary in boundaries
    ):
        histogram = _count_hash_prefixes(
            _filter_boundary_candidates(hashed_df, boundaries, shift),
            shift - BITS_PER_PASS,
        )
        boundaries = [boundary.narrowed(histogram) for boundary in boundaries]
        shift -= BITS_PER_PASS
    candidates = sorted(
        map(tuple, _filter_boundary_candidates(hashed_df, boundaries, shift).collect())
    )
    for boundary in boundaries:
        bucket_rows = [
            row
            for row in candidates
            if (row[0], row[1] >> shift) == (boundary.stratum, boundary.prefix)
        ]
        yield bucket_rows[boundary.rank - 1]


def _count_hash_prefixes(
    hashed_df: DataFrame, shift: int
) -> list[tuple[int, int, int]]:
    return sorted(
        map(
            tuple,
            hashed_df.groupBy("stratum", shiftright("ticket", shift)).count().collect(),
        )
    )


def _filter_boundary_candidates(
    hashed_df: DataFrame, boundaries: Sequence[_Boundary], shift: int
) -> DataFrame:
    conditions = (
        f"stratum = {boundary.stratum} AND shiftright(ticket, {shift}) = {boundary.prefix}L"
        for boundary in boundaries
    )
    return hashed_df.filter(" OR ".join(conditions) or "false")


def _lexicographic_greater_sql(columns: Sequence[str], values: Sequence[int]) -> str:
    """Build a SQL predicate that tests whether `columns` are lexicographically greater than `values`."""
    greater_sql = f"{columns[0]} > {values[0]}L"
    if len(columns) == 1:
        return greater_sql
    return f"({greater_sql} OR {columns[0]} = {values[0]}L AND {_lexicographic_greater_sql(columns[1:], values[1:])})"
