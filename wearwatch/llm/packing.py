"""Pack documents into fixed-length rows of token ids using best-fit decreasing.

Only documents longer than a row are split, and no tokens are dropped (Ding et al., "Fewer truncations improve language
modeling", 2024). Segments are hash-partitioned into shards of bounded size, which also randomises their order, and
each shard is packed into one matrix. Token ids are serialised as little-endian bytes for both shuffle and storage.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    substring,
)

from wearwatch.errors import InvalidInputError
from wearwatch.llm.arrays import concat_ranges
from wearwatch.llm.corpus import (
    KEY_COLUMNS,
    group_by_shard,
    doc_key_to_id,
    select_keyed_texts,
    rebatch_by_bytes,
)
from wearwatch.llm.vocabulary import Vocabulary
from wearwatch.sources.releases import publish

ROW_TOKENS = 2048
SHARD_BYTES = 8 << 20

# Per-document overhead in a shard, in addition to the text itself.
_OVERHEAD_BYTES = 64
_SEGMENTS_SCHEMA = pa.schema(
    {
        "doc_key": pa.int64(),
        "text_key": pa.int64(),
        "copy": pa.int64(),
        "part": pa.int32(),
        "ids": pa.binary(),
    }
)
_PACKED_SCHEMA = (
    "shard int, row int, n_tokens int, doc_ids array<long>, parts array<int>, cu_seqlens array<int>, "
    "input_ids binary, position_ids binary"
)


class FreeSpaceIndex:
    """Index of rows by free space, backed by a segment tree that finds the best fit in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_free = [0] * (2 * self._leaves)
        self._rows = [[] for _ in range(self._leaves)]

    def put(self, row: int, free_space: int) -> None:
        """Add a row with the given amount of free space."""
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take(self, required_space: int) -> tuple[int, int] | None:
        """Remove the best-fitting row and return it with its free space, or return None if no row has enough."""
        if self._most_free[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_free[2 * node] < required_space)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_free[node] = free_space if self._rows[free_space] else 0
        while node := node // 2:
            self._most_free[node] = max(
                self._most_free[2 * node], self._most_free[2 * node + 1]
            )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack positive lengths, longest first, each into the fullest row it fits. Return the indices in each row."""
    rows, open_rows = [], FreeSpaceIndex(capacity)
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, free_space = open_rows.take(lengths[index]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(index)
        open_rows.put(row, free_space - lengths[index])
    return rows


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    row_tokens: int = ROW_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append the end token, and pack the tokens. Return one row per matrix row.

    - `shard`, `row`: the matrix and the zero-based row index within it.
    - `input_ids`: `row_tokens` token ids; the first `n_tokens` are content and the rest are end tokens used as padding.
    - `cu_seqlens`: the cumulative lengths of the row's segments, from 0 to `n_tokens`.
    - `position_ids`: each token's position within its segment, reset at every segment; 0 for padding.
    - `doc_ids`, `parts`: each segment's document id and its index within that document.

    Null or empty text produces a single end token. Input rows are not deduplicated, and null ids stay null. Segments
    of equal length are packed in id order. Other input columns are ignored.
    """
    if row_tokens < 1:
        raise InvalidInputError("A row must hold at least one token.")
    codec = vocabulary.load()
    end_id, dtype = codec.end_id, codec.dtype
    total_bytes = (
        docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _OVERHEAD_BYTES)
        ).first()[0]
        or 1
    )
    segments = select_keyed_texts(docs).mapInArrow(
        lambda batches: _tokenize_into_segments(batches, vocabulary, row_tokens),
        "doc_key long, text_key long, copy long, part int, ids binary",
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    shard = pmod(F.hash(*KEY_COLUMNS, "copy", "part"), lit(num_shards))
    sharded = group_by_shard(
        segments.withColumns({"shard": shard, "doc_id": doc_key_to_id("doc_key")}),
        num_shards,
    )
    return sharded.applyInArrow(
        lambda table: _pack_shard(table, row_tokens, end_id, dtype), _PACKED_SCHEMA
    )


def write_packed_dataset(
    docs: DataFrame, vocabulary: Vocabulary, output: str, row_tokens: int = ROW_TOKENS
) -> DataFrame:
    """Write the output of `pack_documents` as `packed`, plus a `manifest` table for data loaders. Return `packed`."""
    codec = vocabulary.load()
    metadata = {
        "row_tokens": row_tokens,
        "id_type": codec.dtype.str,
        "end_id": codec.end_id,
        "vocabulary": codec.size,
    }
    with publish(docs.sparkSession, output) as release:
        packed = release.write("packed", pack_documents(docs, vocabulary, row_tokens))
        totals = packed.selectExpr(
            "count(*) AS rows", "coalesce(sum(n_tokens), 0) AS tokens"
        )
        release.write(
            "manifest",
            totals.withColumns({name: lit(value) for name, value in metadata.items()}),
        )
    return packed


def _tokenize_into_segments(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, row_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into segments of at most `row_tokens` tokens.

    Duplicate rows are numbered in `copy`, which salts the shard hash so that they do not all land in the same shard.
    """
    codec, copy_counts = vocabulary.load(), Counter()
    for batch in rebatch_by_bytes(batches):
        segments = []
        for doc_key, text_key, text in zip(*batch.to_pydict().values()):
            copy_counts[doc_key, text_key] += 1
            token_ids = np.array([*codec.encode(text), codec.end_id], codec.dtype)
            for part, start in enumerate(range(0, len(token_ids), row_tokens)):
                segment = token_ids[start : start + row_tokens].tobytes()
                segments.append(
                    (doc_key, text_key, copy_counts[doc_key, text_key], part, segment)
                )
        yield pa.record_batch(list(zip(*segments)), schema=_SEGMENTS_SCHEMA)


def _pack_shard(
    segments: pa.Table, row_tokens: int, end_id: int, dtype: np.dtype
) -> pa.Table:
    segments = segments.sort_by(
        [(name, "ascending") for name in (*KEY_COLUMNS, "part")]
    )
    token_ids = [
        np.frombuffer(segment, dtype) for segment in segments["ids"].to_pylist()
    ]
    lengths = np.array([len(segment) for segment in token_ids])
    rows = best_fit_decreasing(lengths.tolist(), row_tokens)

    input_ids = np.full((len(rows), row_tokens), end_id, dtype)
    position_ids = np.zeros(input_ids.shape, "<u2" if row_tokens <= 2**16 else "<u4")
    cu_seqlens = [[0, *np.cumsum(lengths[indices]).tolist()] for indices in rows]
    for row, indices in enumerate(rows):
        input_ids[row, : cu_seqlens[row][-1]] = np.concatenate(
            [token_ids[i] for i in indices]
        )
        position_ids[row, : cu_seqlens[row][-1]] = concat_ranges(0, lengths[indices])

    def gather_by_row(column: str) -> pa.Array:
        values = segments[column].to_pylist()
        return pa.array(
            [[values[i] for i in indices] for indices in rows],
            pa.list_(segments[column].type),
        )

    return pa.table(
        {
            "shard": pa.repeat(segments["shard"][0], len(rows)),
            "row": np.arange(len(rows), dtype=np.int32),
            "n_tokens": pa.array([row[-1] for row in cu_seqlens], pa.int32()),
            "doc_ids": gather_by_row("doc_id"),
            "parts": gather_by_row("part"),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "input_ids": [row.tobytes() for row in input_ids],
            "position_ids": [row.tobytes() for row in position_ids],
        }
    )


def unpack_segments(packed: DataFrame, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Return (doc_id, part, ids) per segment. Concatenating a document's `ids` in `part` order restores its tokens."""
    bytes_per_token = expr(f"length(input_ids) div {row_tokens}").cast("int")
    cu_seqlens = col("cu_seqlens")
    start = cu_seqlens[col("at")]
    end = cu_seqlens[col("at") + 1]
    return packed.select("*", posexplode("doc_ids").alias("at", "doc_id")).select(
        "doc_id",
        col("parts")[col("at")].alias("part"),
        substring(
            "input_ids", start * bytes_per_token + 1, (end - start) * bytes_per_token
        ).alias("ids"),
    )


def to_token_matrix(
    column: pa.Array | pa.ChunkedArray, row_tokens: int = ROW_TOKENS
) -> np.ndarray:
    """Decode stored `input_ids` or `position_ids` into a matrix with `row_tokens` columns, for use in a data loader."""
    data = b"".join(column.to_pylist())
    bytes_per_token = len(data) // (len(column) * row_tokens) if data else 2
    return np.frombuffer(data, f"<u{bytes_per_token}").reshape(-1, row_tokens)
