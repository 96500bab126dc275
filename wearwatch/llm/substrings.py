"""Remove long byte sequences that already occur earlier in the corpus.

This is exact-substring deduplication (Lee et al., "Deduplicating training data makes language models better", 2022)
without a full suffix array: suffixes are sorted only up to the threshold length, and any groups still tied at that
point are duplicate windows. Hashes are used only for partitioning; equality is always checked on the actual bytes.

Windows are shuffled by anchor as compressed runs (see `suffixes`), so the shuffle is about 1.7 times the text size.
Anchors that are frequent within a task are deduplicated map-side, so a group of copies shuffles each window once. To
avoid skewed buckets, the windows of anchors that are hot across the corpus are then partitioned by their own hash.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from wearwatch.errors import InvalidInputError
from wearwatch.functions.batches import to_vector
from wearwatch.llm.arrays import group_bounds, is_group_start, slice_by_weight
from wearwatch.llm.columns import let
from wearwatch.llm.corpus import (
    KEY_COLUMNS,
    group_by_shard,
    select_keyed_texts,
    shard_count,
    rebatch_by_bytes,
    count_text_bytes,
    join_document_results,
)
from wearwatch.llm.suffixes import (
    ANCHOR_BYTES,
    RUN_DTYPE,
    Runs,
    split_into_runs,
    split_duplicate_windows,
)
from wearwatch.runtime import materialize

MIN_BYTES = 100
BUCKET_BYTES = 8 << 20
HOT_ANCHOR_WINDOWS = 500_000
MAX_HOT_ANCHORS = 1_000_000

_TEXT_BATCH_BYTES = 16 << 20
_WINDOWS_AT_ONCE = 65_536
# Anchors with more windows than this in one text batch are deduplicated before the shuffle. Also the expected number
# of sampled windows for an anchor right at the hot threshold, which sets the sampling rate for hot anchor detection.
_FREQUENT_WINDOWS = 4096
_SPAN_DTYPE = np.dtype(
    [("doc_key", "<i8"), ("text_key", "<i8"), ("start", "<i4"), ("end", "<i4")]
)


def drop_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **tuning: int
) -> DataFrame:
    """Add or replace `removed` (the spans from `find_duplicate_spans`), `kept` and `kept_text` columns.

    `kept` holds the exact remaining bytes; `kept_text` is the same as a string, with U+FFFD replacing any multi-byte
    characters that were split. Null texts are treated as empty.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        text_bytes = coalesce("text", lit("")).cast("binary")
        removed = coalesce(result["spans"], array())
        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], F.length(text_bytes))
        segments = let(
            text_bytes,
            lambda data: zip_with(
                starts, ends, lambda start, end: substring(data, start + 1, end - start)
            ),
        )
        remaining = concat_ws("", segments.cast("array<string>"))
        return {
            "removed": removed,
            "kept": remaining.cast("binary"),
            "kept_text": make_valid_utf8(remaining),
        }

    return join_document_results(
        docs,
        materialize(find_duplicate_spans(docs, min_bytes, **tuning)),
        build_output_columns,
        size("spans"),
    )


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    crowded: int = HOT_ANCHOR_WINDOWS,
) -> DataFrame:
    """Return the key and the sorted, maximal `spans` (start, end) of duplicate bytes for each document that has any.

    A byte of the UTF-8 text is a duplicate if it lies in a substring of length `min_bytes` that also starts earlier,
    in a previous document or in the same one. The earlier occurrence may overlap it and may itself be removed.
    Substrings never cross document boundaries. Rows with the same id and text count as one document and are not
    duplicates of each other.
    """
    if min_bytes < ANCHOR_BYTES:
        raise InvalidInputError(f"Repeats must be at least {ANCHOR_BYTES} bytes long.")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    num_buckets = shard_count(docs, count_text_bytes(docs), bucket_bytes)
    hot_anchors = _find_hot_anchors(texts, min_bytes, crowded)
    # Map-side deduplication depends on row order, so sort to keep the output deterministic across task retries.
    bucketed_runs = texts.sortWithinPartitions(*KEY_COLUMNS).mapInArrow(
        lambda batches: _partition_runs(batches, min_bytes, hot_anchors, num_buckets),
        "shard int, records binary, pieces binary, settled binary",
    )
    spans = group_by_shard(bucketed_runs, num_buckets).applyInArrow(
        lambda bucket: _find_bucket_duplicates(bucket, min_bytes),
        "doc_key long, text_key long, start int, end int",
    )
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    # Merge intervals: with starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    sorted_bounds = spans_by_doc.withColumns(
        {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
    )
    merged_starts = F.filter(
        "starts", lambda start, i: coalesce(get("ends", i - 1) < start, lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    return sorted_bounds.select(
        *KEY_COLUMNS,
        arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
            "spans"
        ),
    )


def _iter_run_batches(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[Runs]:
    """Yield a partition's texts as runs, in batches of roughly equal byte size regardless of row length."""

    def to_runs(buffered: list[pa.RecordBatch]) -> Runs:
        table = pa.Table.from_batches(buffered)
        return split_into_runs(
            table["text"].to_pylist(),
            *(to_vector(table, key) for key in KEY_COLUMNS),
            depth,
        )

    buffered, buffered_bytes = [], 0
    for batch in rebatch_by_bytes(batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _TEXT_BATCH_BYTES:
            yield to_runs(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield to_runs(buffered)


def _count_windows_by_anchor(runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct anchors, their window counts, and the index of each run's anchor."""
    anchors, anchor_indices = np.unique(runs.records["anchor"], return_inverse=True)
    return (
        anchors,
        np.bincount(anchor_indices, runs.records["windows"]).astype(np.int64),
        anchor_indices,
    )


def _find_hot_anchors(texts: DataFrame, depth: int, crowded: int) -> np.ndarray:
    """Estimate from a sample which anchors have over `crowded` windows. This affects load balancing only, not results."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _iter_run_batches(batches, depth):
            anchors, window_counts, _ = _count_windows_by_anchor(runs)
            yield pa.record_batch(
                {"anchor": anchors.view(np.int64), "windows": window_counts}
            )

    sample_interval = max(1, crowded // _FREQUENT_WINDOWS)
    counts = texts.filter(
        pmod(xxhash64(*KEY_COLUMNS), lit(sample_interval)) == 0
    ).mapInArrow(count_windows, "anchor long, windows long")
    totals = counts.groupBy("anchor").agg(
        (F.sum("windows") * sample_interval).alias("windows")
    )
    hot_anchors = materialize(totals.filter(col("windows") > crowded))
    while hot_anchors.count() > MAX_HOT_ANCHORS:
        crowded *= 2
        hot_anchors = hot_anchors.filter(col("windows") > crowded)
    return to_vector(hot_anchors.toArrow(), "anchor").view(np.uint64)


def _partition_runs(
    batches: Iterator[pa.RecordBatch], depth: int, crowded: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows of compressed runs for each bucket. Duplicate spans found map-side are passed through in `settled`."""
    compress = zstandard.ZstdCompressor(level=3).compress
    for runs in _iter_run_batches(batches, depth):
        runs, local_spans = _deduplicate_locally(runs, depth)
        runs = _split_hot_anchors(runs, depth, crowded)
        bucket_ids = (runs.records["anchor"] % num_buckets).astype(np.int32)
        # The high 32 bits of the anchor suffice within a bucket: colliding groups are split in the first sort pass.
        runs.records["anchor"] >>= 32
        order = np.argsort(bucket_ids, kind="stable")
        starts, lengths = group_bounds(bucket_ids[order])
        for chunk in slice_by_weight(lengths, _WINDOWS_AT_ONCE):
            runs_by_bucket = [
                runs.take(order[start : start + length])
                for start, length in zip(starts[chunk], lengths[chunk])
            ]
            yield pa.record_batch(
                {
                    "shard": bucket_ids[order[starts[chunk]]],
                    "records": [
                        compress(bucket_runs.records.tobytes())
                        for bucket_runs in runs_by_bucket
                    ],
                    "pieces": [
                        compress(b"".join(bucket_runs.pieces(depth)))
                        for bucket_runs in runs_by_bucket
                    ],
                    "settled": [
                        local_spans[row :: len(starts)].tobytes()
                        for row in range(chunk.start, chunk.stop)
                    ],
                }
            )


def _deduplicate_locally(runs: Runs, depth: int) -> tuple[Runs, np.ndarray]:
    """Deduplicate the windows of frequent anchors map-side. Return the remaining runs and the duplicate spans."""
    _, window_counts, anchor_indices = _count_windows_by_anchor(runs)
    is_frequent = window_counts[anchor_indices] > _FREQUENT_WINDOWS
    frequent = runs.take(is_frequent).in_order()
    rare = runs.take(~is_frequent)
    chunks = slice_by_weight(frequent.records["windows"], 4 * _WINDOWS_AT_ONCE)
    splits = [split_duplicate_windows(frequent.take(chunk), depth) for chunk in chunks]
    return rare.plus(*(first for first, _ in splits)), _merge_into_spans(
        [duplicates for _, duplicates in splits], depth
    )


def _split_hot_anchors(runs: Runs, depth: int, crowded: np.ndarray) -> Runs:
    """Split the runs of the hot anchors in `crowded` into single-window runs, each keyed by its own window hash."""
    is_hot = np.isin(runs.records["anchor"], crowded)
    hot_runs = runs.take(is_hot)
    hot_runs = hot_runs.parts(*hot_runs.windows(), 1)
    for chunk in slice_by_weight(hot_runs.records["windows"], _WINDOWS_AT_ONCE):
        hashes = map(xxhash.xxh3_64_intdigest, hot_runs.take(chunk).pieces(depth))
        hot_runs.records["anchor"][chunk] = np.fromiter(hashes, np.uint64)
    return runs.take(~is_hot).plus(hot_runs)


def _find_bucket_duplicates(bucket: pa.Table, depth: int) -> pa.Table:
    def decompress_column(column: str) -> list[bytes]:
        return [zstandard.decompress(value.as_buffer()) for value in bucket[column]]

    runs = Runs.of_pieces(
        decompress_column("pieces"),
        np.frombuffer(b"".join(decompress_column("records")), RUN_DTYPE),
        depth,
    ).in_order()
    starts, lengths = group_bounds(runs.records["anchor"])
    duplicates = []
    for chunk in slice_by_weight(
        np.add.reduceat(runs.records["windows"], starts, dtype=np.int64),
        _WINDOWS_AT_ONCE,
    ):
        anchor_aligned_slice = slice(
            starts[chunk.start], starts[chunk.stop - 1] + lengths[chunk.stop - 1]
        )
        duplicates.append(
            split_duplicate_windows(runs.take(anchor_aligned_slice), depth)[1]
        )
    spans = np.concatenate(
        [
            _merge_into_spans(duplicates, depth),
            np.frombuffer(b"".join(bucket["settled"].to_pylist()), _SPAN_DTYPE),
        ]
    )
    return pa.table(
        {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}
    )


def _merge_into_spans(duplicate_runs: list[Runs], depth: int) -> np.ndarray:
    """Return the byte spans covered by the runs, merging runs that start within `depth` bytes of each other."""
    records = np.concatenate(
        [np.empty(0, RUN_DTYPE), *(runs.records for runs in duplicate_runs)]
    )
    records = records[
        np.lexsort([records[name] for name in ("start", *reversed(KEY_COLUMNS))])
    ]
    is_span_start = is_group_start(*(records[key] for key in KEY_COLUMNS))
    is_span_start[1:] |= np.diff(records["start"]) > depth
    spans = np.empty(is_span_start.sum(), _SPAN_DTYPE)
    for name in (*KEY_COLUMNS, "start"):
        spans[name] = records[name][is_span_start]
    spans["end"] = (
        np.maximum.reduceat(
            records["start"] + records["windows"], np.flatnonzero(is_span_start)
        )
        + depth
        - 1
    )
    return spans
