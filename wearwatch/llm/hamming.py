"""Find edges between 64-bit fingerprints within a small Hamming distance.

By the pigeonhole principle, two fingerprints within `radius` bits agree on at least one of any `radius + 1` disjoint
bit masks, so they share a bucket keyed by that mask. Oversized buckets are split recursively on their remaining bits,
which loses no edges and bounds the bucket size regardless of data volume or skew.

Comparison within a bucket is bit-sliced. Blocks of 64 fingerprints are stored as 64 bit planes, so one word operation
updates 64 distance counters, and a block exits early once all of its counters exceed the radius.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    pmod,
    sequence,
    transform,
)

from wearwatch.errors import InvalidInputError
from wearwatch.functions.batches import to_vector
from wearwatch.llm.arrays import group_bounds, concat_ranges, slice_by_weight
from wearwatch.llm.components import local_connected_components
from wearwatch.llm.corpus import group_by_shard, shard_count
from wearwatch.runtime import materialize

BITS = 64
MAX_BUCKET_ROWS = 16_384
SHARD_ROWS = 1_000_000
PROBE_BATCH_SIZE = 16_384
EARLY_EXIT_INTERVAL = 8

_ALL_LANES = np.uint64(2**BITS - 1)
_BUCKET_KEY = ("mask", "masked")


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (left, right) with the same connected components as the graph of all pairs within `radius` bits.

    `fingerprints` must be materialized, with distinct longs in `fingerprint`. A task emits fewer edges than input rows.
    """
    if not 0 <= radius <= math.log2(bucket_rows):
        raise InvalidInputError(
            f"The radius must be from 0 to log2 of the {bucket_rows} rows of a bucket."
        )
    bucketed, max_rows = _assign_buckets(fingerprints, radius, bucket_rows)
    num_shards = shard_count(bucketed, max_rows, SHARD_ROWS)
    bucketed = bucketed.withColumn("shard", pmod(F.hash(*_BUCKET_KEY), lit(num_shards)))
    return group_by_shard(bucketed, num_shards).applyInArrow(
        lambda table: _find_shard_edges(table, radius), "left long, right long"
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> tuple[DataFrame, int]:
    """Return one row per fingerprint and bucket it belongs to, and an upper bound on the row count."""
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    assigned = []
    max_rows = 0
    while True:
        max_rows += pending.count() * (radius + 1)
        masks = (
            _refine_masks(col("mask"), radius + 1)
            if assigned
            else lit(_initial_masks(radius + 1))
        )
        bucketed = pending.select("fingerprint", explode(masks).alias("mask"))
        bucketed = bucketed.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized = materialize(
            bucketed.groupBy(*_BUCKET_KEY).count().filter(col("count") > bucket_rows)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, bucketed), max_rows
        assigned.append(bucketed.join(oversized, list(_BUCKET_KEY), "left_anti"))
        pending = materialize(bucketed.join(oversized, list(_BUCKET_KEY), "left_semi"))


def _initial_masks(num_masks: int) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in range(i, BITS, num_masks)) for i in range(num_masks)],
        np.uint64,
    ).view(np.int64)


def _refine_masks(mask: Column, num_masks: int) -> Column:
    """Return `num_masks` extensions of `mask`, distributing its unset bits among them round-robin."""
    unset_bits = F.filter(
        lit(_initial_masks(BITS)), lambda bit: bit.bitwiseAND(mask) == 0
    )
    return transform(
        sequence(lit(0), lit(num_masks - 1)),
        lambda mask_idx: aggregate(
            F.filter(unset_bits, lambda _, i: i % num_masks == mask_idx),
            mask,
            lambda acc, bit: acc.bitwiseOR(bit),
        ),
    )


def _find_shard_edges(table: pa.Table, radius: int) -> pa.Table:
    """Return the spanning edges of one shard. Rows are fully sorted so that task retries are deterministic."""
    table = table.sort_by(
        [(name, "ascending") for name in (*_BUCKET_KEY, "fingerprint")]
    )
    fingerprints = to_vector(table, "fingerprint")
    starts, lengths = group_bounds(*(to_vector(table, name) for name in _BUCKET_KEY))
    root = np.arange(len(fingerprints))
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64), np.repeat(starts + lengths, lengths), radius
    ):
        roots_differ = root[left] != root[right]
        nodes, component_ids = local_connected_components(
            root[left[roots_differ]], root[right[roots_differ]]
        )
        root[nodes] = component_ids
        root = root[root]
    has_parent = root != np.arange(len(root))
    return pa.table(
        {"left": fingerprints[has_parent], "right": fingerprints[root[has_parent]]}
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit `lane` of `planes[b, block]` is bit b of fingerprint `64 * block + lane`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    planes = [
        np.packbits((padded >> bit).astype(np.uint8) & 1, bitorder="little")
        for bit in range(BITS)
    ]
    return np.stack(planes).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j < ends[i] whose fingerprints differ in at most `radius` bits."""
    planes = to_bit_planes(fingerprints)
    indices = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_block = (indices + 1) // BITS
    block_count = (ends[indices] - 1) // BITS - first_block + 1
    for batch in slice_by_weight(block_count, PROBE_BATCH_SIZE):
        probes = np.repeat(indices[batch], block_count[batch])
        blocks = concat_ranges(first_block[batch], block_count[batch])
        lanes_before = np.maximum(probes + 1 - blocks * BITS, 0).astype(np.uint64)
        lanes_after = np.maximum((blocks + 1) * BITS - ends[probes], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)
        matched, lanes = _match_lanes_within_radius(
            planes, fingerprints[probes], blocks, lanes, radius
        )
        row, lane = np.nonzero(
            np.unpackbits(lanes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        )
        yield probes[matched[row]], blocks[matched[row]] * BITS + lane


def _match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the given lanes of its block; return the matching probe indices and their lane masks.

    The counters are also bit-sliced, and are initialised to overflow exactly when a distance exceeds the radius. A
    carry-save adder sums two planes and the lowest counter bit in one step, so only its carry has to propagate.
    """
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES if initial_count >> i & 1 else 0, np.uint64)
        for i in range(width)
    ]
    active = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[pos][blocks] ^ (probes >> pos & 1) * _ALL_LANES
            for pos in (bit, bit + 1)
        )
        half_sum = diff_a ^ diff_b
        counter_bits[0], carry = (
            counter_bits[0] ^ half_sum,
            diff_a & diff_b | counter_bits[0] & half_sum,
        )
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lanes = lanes & ~carry
        if (bit + 2) % EARLY_EXIT_INTERVAL == 0:
            keep = np.flatnonzero(lanes)
            active, probes, blocks, lanes, *counter_bits = (
                arr[keep] for arr in (active, probes, blocks, lanes, *counter_bits)
            )
    return active, lanes
