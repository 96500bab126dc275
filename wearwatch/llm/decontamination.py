"""Detect benchmark contamination in documents.

For each distinct item size, a SimHash fingerprint is computed for every sliding window of that many word shingles in
every document. A multi-index over four 16-bit blocks returns all items of that size within the Hamming radius, since
at least one block must then be within a quarter of the radius (Norouzi, Punjani and Fleet, "Fast search in Hamming
space with multi-index hashing", 2012). A prefilter discards most windows before the lookup: the sum of their minimum
per-block distances must not exceed the radius. Candidates are verified by frequency-weighted Jaccard similarity.

Documents are scanned without a shuffle. Items are sent to the executors as text, in size-bounded parts with one scan
per part. An index is hundreds of times larger than its items, so each task holds only one index shard at a time.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wearwatch.llm.arrays import is_group_start, concat_ranges, slice_by_weight
from wearwatch.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    rebatch_by_bytes,
    unique_column_name,
    join_document_results,
)
from wearwatch.llm.hamming import BITS
from wearwatch.llm.windows import compute_simhash, hash_shingles, iter_sliding_simhashes
from wearwatch.runtime import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At a similarity of 0.8, fingerprints differ in about 10 +/- 3 bits.
HAMMING_RADIUS = 15
# Size of the items sent to the executors per scan, and the executor memory budget for building one index shard.
PART_BYTES = 32 << 20
MAX_INDEX_BYTES = 48 << 20

_BLOCKS, _BLOCK_BITS = 4, 16
# Memory estimates: per-item overhead excluding text, one index entry during sorting, and the tables per item size.
_ITEM_BYTES = 64
_ENTRY_BYTES = 16
_SIZE_BYTES = 5 << _BLOCK_BITS
# Large enough to amortise rebuilding every index shard for each batch.
_TEXT_BATCH_BYTES = 32 << 20
_WINDOWS_AT_ONCE = 16_384
_CANDIDATE_BATCH_SIZE = 1 << 20
_BLOCK_VALUES = np.arange(2**_BLOCK_BITS, dtype=np.uint16)
_BYTE_VALUES = np.arange(256, dtype=np.uint8)
_LEAKS_SCHEMA = "doc_key long, text_key long, item_id long, first_word long, distance long, similarity double"

BenchmarkItem = tuple[int | None, str]


class BenchmarkIndex:
    """Multi-index of benchmark items, keyed by size and by every block value within a quarter of the radius."""

    def __init__(self, items: Sequence[BenchmarkItem], shingle_words: int, radius: int):
        self._shingles, counts = hash_shingles(
            [text for _, text in items], shingle_words
        )
        self.ids = [item_id for (item_id, _), count in zip(items, counts) if count]
        self.shingle_words = shingle_words
        self.radius = radius
        self.item_sizes = counts[counts > 0]
        self._starts = np.cumsum(self.item_sizes) - self.item_sizes
        self.fingerprints = np.array(
            [compute_simhash(self.shingles(item)) for item in range(len(self.ids))],
            np.uint64,
        )
        self.sizes, size_idx = np.unique(self.item_sizes, return_inverse=True)

        neighbours = _split_into_blocks(self.fingerprints)[
            ..., None
        ] ^ _block_flip_masks(radius)
        keys = _block_key(
            size_idx[:, None, None], np.arange(_BLOCKS)[:, None], neighbours
        ).ravel()
        self._items = (np.argsort(keys) // (_BLOCKS * neighbours.shape[2])).astype(
            np.int32
        )
        keys, key_counts = np.unique(keys, return_counts=True)
        # Bitmap of all possible keys; the number of set bits before a key is its rank among the distinct keys.
        self._key_bits = np.zeros(
            len(self.sizes) * _BLOCKS * 2**_BLOCK_BITS // BITS, np.uint64
        )
        np.bitwise_or.at(
            self._key_bits, keys // BITS, 1 << (keys % BITS).astype(np.uint64)
        )
        self._keys_before = np.searchsorted(keys, np.arange(len(self._key_bits)) * BITS)
        self._bounds = np.append(0, np.cumsum(key_counts)).astype(np.int32)
        self._gaps = np.array(
            [
                _build_block_distance_table(self.fingerprints[self.item_sizes == size])
                for size in self.sizes
            ]
        )

    def shingles(self, item: int) -> np.ndarray:
        """Return the shingle hashes of an item."""
        return self._shingles[
            self._starts[item] : self._starts[item] + self.item_sizes[item]
        ]

    def near_windows(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, shingle offset, item index, distance) for each item-sized window within the radius.

        A text with fewer shingles than an item is compared with that item as a single window.
        """
        if not self.ids:
            return
        ends = np.cumsum(counts)
        starts = ends - counts
        max_size = int(self.sizes[-1])
        step = max(_WINDOWS_AT_ONCE, max_size)
        for chunk_start in range(0, len(shingles), step):
            chunk, probes = (
                shingles[chunk_start : chunk_start + step + max_size - 1],
                [],
            )
            for distance_table, fingerprints in zip(
                self._gaps, iter_sliding_simhashes(chunk, self.sizes.tolist())
            ):
                (offsets,) = (
                    _distance_lower_bound(fingerprints[:step], distance_table)
                    <= self.radius
                ).nonzero()
                probes.append((offsets, fingerprints[offsets]))
            size_idx = np.repeat(
                np.arange(len(probes)), [len(offsets) for offsets, _ in probes]
            )
            for offset, item, distance in self._look_up(
                *map(np.concatenate, zip(*probes)), size_idx
            ):
                text_idx = np.searchsorted(ends, chunk_start + offset, side="right")
                if chunk_start + offset + self.item_sizes[item] <= ends[text_idx]:
                    yield text_idx, chunk_start + offset - starts[
                        text_idx
                    ], item, distance

        short_texts = np.flatnonzero((counts > 0) & (counts < max_size))
        text_fingerprints = np.array(
            [compute_simhash(shingles[starts[i] : ends[i]]) for i in short_texts],
            np.uint64,
        )
        row, size_idx = np.nonzero(counts[short_texts, None] < self.sizes)
        for text_idx, item, distance in self._look_up(
            short_texts[row], text_fingerprints[row], size_idx
        ):
            yield text_idx, 0, item, distance

    def _look_up(
        self, labels: np.ndarray, fingerprints: np.ndarray, size_idx: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (label, item index, distance) for each fingerprint and each item of its size within the radius."""
        keys = _block_key(
            size_idx[:, None], np.arange(_BLOCKS), _split_into_blocks(fingerprints)
        ).ravel()
        hits = np.flatnonzero(self._gaps.take(keys) <= self.radius // _BLOCKS)
        probes, keys = hits // _BLOCKS, keys[hits]
        prefix_bits = self._key_bits[keys // BITS] << (~keys & BITS - 1).view(np.uint64)
        slots = self._keys_before[keys // BITS] + np.bitwise_count(prefix_bits) - 1
        starts = self._bounds[slots]
        counts = self._bounds[slots + 1] - starts
        for batch in slice_by_weight(counts, _CANDIDATE_BATCH_SIZE):
            probe = np.repeat(probes[batch], counts[batch])
            item = self._items[concat_ranges(starts[batch], counts[batch])]
            distance = np.bitwise_count(fingerprints[probe] ^ self.fingerprints[item])
            matches = np.flatnonzero(distance <= self.radius)
            yield from sorted(
                set(
                    zip(
                        labels[probe[matches]].tolist(),
                        item[matches].tolist(),
                        distance[matches].tolist(),
                    )
                )
            )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view("<u2").reshape(-1, _BLOCKS)


def _block_flip_masks(radius: int) -> np.ndarray:
    return _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= radius // _BLOCKS]


def _build_block_distance_table(fingerprints: np.ndarray) -> np.ndarray:
    """Return, for each block and possible value, the minimum Hamming distance to that block of any fingerprint."""
    table = np.full((_BLOCKS, 256, 256), _BLOCK_BITS, np.uint8)
    for byte_distances in np.bitwise_count(
        fingerprints.view(np.uint8).reshape(-1, _BLOCKS, 2, 1) ^ _BYTE_VALUES
    ):
        np.minimum(
            table,
            byte_distances[:, 1, :, None] + byte_distances[:, 0, None, :],
            out=table,
        )
    return table.reshape(_BLOCKS, -1)


def _distance_lower_bound(
    fingerprints: np.ndarray, distance_table: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each fingerprint's distance to those in the table. Wrap mode skips a bounds check."""
    return reduce(
        np.add,
        (
            table.take(block, mode="wrap")
            for table, block in zip(distance_table, _split_into_blocks(fingerprints).T)
        ),
    )


def _block_key(
    size_idx: np.ndarray, block: np.ndarray, value: np.ndarray
) -> np.ndarray:
    return (size_idx * _BLOCKS + block) << _BLOCK_BITS | value


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the multiset Jaccard similarity: the sum of minimum shingle counts over the sum of maximum counts."""
    intersection = (Counter(left.tolist()) & Counter(right.tolist())).total()
    return intersection / (len(left) + len(right) - intersection)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    part_bytes: int = PART_BYTES,
    shelf_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the best matching window for each document row and each benchmark item (item_id, text) it contains.

    The result is materialized and has the document key, item_id, first_word, distance and similarity; ties go to the
    earliest window. Verbatim copies are always found, regardless of case and punctuation; modified copies are found
    if a window is within `radius` bits. Null texts, and texts or items shorter than one shingle, never match.
    Duplicate items count once, and a null item id is reported as null.
    """
    items = materialize(
        benchmark.filter(col("text").isNotNull())
        .select(col("item_id").cast("long"), "text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    num_parts = math.ceil(total_bytes / part_bytes)
    leaks = []
    for part in range(num_parts):
        part_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_parts)) == part
        )
        shards = partition_benchmark_items(
            part_items.toArrow(), shingle_words, radius, shelf_bytes
        )
        leaks.append(
            materialize(_scan(docs, shards, shingle_words, radius, min_similarity))
        )
    return reduce(DataFrame.unionByName, leaks)


def partition_benchmark_items(
    items: pa.Table, shingle_words: int, radius: int, shelf_bytes: int
) -> list[list[BenchmarkItem]]:
    """Split the items that have a shingle into shards whose `BenchmarkIndex` takes at most about `shelf_bytes`.

    Items are sorted by size, so that windows of each size are fingerprinted for as few shards as possible.
    """
    sized_items = []
    for batch in rebatch_by_bytes(items.to_batches()):
        ids, texts = batch.to_pydict().values()
        sized_items += zip(
            hash_shingles(texts, shingle_words)[1].tolist(), zip(ids, texts)
        )
    sized_items = sorted(
        (pair for pair in sized_items if pair[0]), key=lambda pair: pair[0]
    )
    is_new_size = is_group_start(np.array([size for size, _ in sized_items]))
    weights = (
        _ENTRY_BYTES * _BLOCKS * len(_block_flip_masks(radius))
        + _SIZE_BYTES * is_new_size
    )
    return [
        [item for _, item in sized_items[shard]]
        for shard in slice_by_weight(weights, shelf_bytes)
    ]


def _scan(
    docs: DataFrame,
    shards: list[list[BenchmarkItem]],
    shingle_words: int,
    radius: int,
    min_similarity: float,
) -> DataFrame:
    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_index = lru_cache(maxsize=1)(
            lambda shard: BenchmarkIndex(shards[shard], shingle_words, radius)
        )
        for batch in rebatch_by_bytes(batches, _TEXT_BATCH_BYTES):
            hashed = [
                (rows, *hash_shingles(rows["text"].to_pylist(), shingle_words))
                for rows in rebatch_by_bytes([batch])
            ]
            for shard in range(len(shards)):
                for rows, shingles, counts in hashed:
                    if best_windows := _find_best_windows(
                        get_index(shard), shingles, counts, min_similarity
                    ):
                        yield _build_leak_batch(rows, best_windows)

    return select_keyed_texts(docs).mapInArrow(scan_partition, _LEAKS_SCHEMA)


def _find_best_windows(
    index: BenchmarkIndex,
    shingles: np.ndarray,
    counts: np.ndarray,
    min_similarity: float,
) -> dict:
    """Map (text index, item index) to the (item id, first word, distance, similarity) of the best verified window."""
    shingles_by_text = np.split(shingles, np.cumsum(counts))
    best_windows = {}
    for text_idx, start, item, distance in index.near_windows(shingles, counts):
        best_similarity = best_windows.get((text_idx, item), (0.0,))[-1]
        if best_similarity < 1:
            window = shingles_by_text[text_idx][start : start + index.item_sizes[item]]
            similarity = weighted_jaccard(window, index.shingles(item))
            if similarity >= min_similarity and similarity > best_similarity:
                best_windows[text_idx, item] = (
                    index.ids[item],
                    start,
                    distance,
                    similarity,
                )
    return best_windows


def _build_leak_batch(rows: pa.RecordBatch, best_windows: dict) -> pa.RecordBatch:
    keys = rows.select(KEY_COLUMNS).take([text_idx for text_idx, _ in best_windows])
    *int_columns, similarities = zip(*best_windows.values())
    columns = [
        *keys.columns,
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(similarities),
    ]
    return pa.record_batch(
        columns, [*KEY_COLUMNS, "item_id", "first_word", "distance", "similarity"]
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add contamination columns from the output of `find_leaks`, replacing any existing columns with the same names.

    `contaminated` is true if the row contains any item, `n_items` is the number of distinct item ids, and `similarity`
    is the maximum similarity, or 0 if nothing matched.
    """
    aggregates = count_distinct(struct("item_id")).alias("n_items"), F.max(
        "similarity"
    ).alias("similarity")

    def build_flag_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "n_items": coalesce(result["n_items"], lit(0)),
            "similarity": coalesce(result["similarity"], lit(0.0)),
        }

    return join_document_results(
        docs,
        materialize(leaks.groupBy(*KEY_COLUMNS).agg(*aggregates)),
        build_flag_columns,
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows that have no match in the output of `find_leaks`, unchanged."""
    is_clean_col = unique_column_name(docs, "clean")
    flagged = join_document_results(
        docs,
        materialize(leaks.select(*KEY_COLUMNS).distinct()),
        lambda result: {is_clean_col: result.isNull()},
    )
    return flagged.filter(col(is_clean_col)).drop(is_clean_col)
