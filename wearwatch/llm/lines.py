"""Remove lines that duplicate an earlier line in the corpus, either exactly or within a small edit distance.

Near duplicates are found with a deletion-neighbourhood join. A variant of a line has k wildcards, each of which either
replaces a character or is inserted. Two lines are within k edits if and only if they share a variant (Bocek, Hunt and
Stiller, "Fast similarity search in large dictionaries", 2007). The wildcards guarantee that all lines sharing a variant
are near duplicates of each other, so each line is paired only with the earliest one, avoiding an all-pairs comparison.

Two lossless steps reduce the input first. Exact duplicates are collapsed to their first occurrence. Then, because k
edits leave at least one of k + 1 segments intact, lines that share no segment with another line are pruned before
variants are generated.
"""

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    inline,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from wearwatch.errors import InvalidInputError
from wearwatch.llm.arrays import group_bounds, mix64
from wearwatch.llm.columns import let
from wearwatch.llm.corpus import (
    KEY_COLUMNS,
    group_by_shard,
    salted_join,
    key_columns,
    shard_count,
    join_document_results,
)
from wearwatch.runtime import materialize

MAX_EDITS = 1
MIN_CHARS = 12
SHARD_VARIANTS = 2_000_000

_LINE_KEY = (*KEY_COLUMNS, "line_no")
_LINE_KEY_TYPE = "struct<doc_key: long, text_key: long, line_no: int>"
_TRIM_CHARS = " \t\r"
_VARIANTS_AT_ONCE = 500_000
# One past the highest Unicode code point, so it cannot collide with a real character.
_WILDCARD_SYMBOL = 0x110000


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove the lines reported by `find_duplicate_lines` from `text` and list their numbers in `removed_lines`.

    An existing `removed_lines` column is overwritten. No rows are dropped: null text stays null, and text with all of
    its lines removed becomes an empty string.
    """
    removals = find_duplicate_lines(docs, max_edits, min_chars).groupBy(*KEY_COLUMNS)
    removals = materialize(
        removals.agg(sort_array(collect_set("line_no")).alias("numbers"))
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            remaining = array_except(
                sequence(lit(0), size(lines) - 1), removal["numbers"]
            )
            return array_join(
                transform(remaining, lambda line_no: lines[line_no]), "\n"
            )

        return {
            "text": when(removal.isNull(), col("text")).otherwise(
                let(split("text", "\n"), join_remaining_lines)
            ),
            "removed_lines": coalesce(removal["numbers"], array()),
        }

    return join_document_results(
        docs, removals, build_output_columns, entries=1 + size("numbers") / 4
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the key (doc_key, text_key, zero-based line_no) of each line that duplicates an earlier line.

    A key may appear more than once. Text is split on line feeds, lines are trimmed before comparison, and blank lines
    are ignored. Two lines match if they are equal, or if both have at least `min_chars` characters and are within
    `max_edits` insertions, deletions or substitutions. Lines are ordered by document and then by line number, and an
    earlier line counts even if it is itself a duplicate. Rows with the same id and text are treated as one document.
    A line of n characters has about (2n)^k / k! variants for k edits.
    """
    if not 0 <= max_edits < min_chars:
        raise InvalidInputError("max_edits must be at least 0 and less than min_chars.")
    line = _trim_line(col("line"))
    lines = docs.select(
        *key_columns(), posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.select(
        struct(*_LINE_KEY).alias("place"),
        line.alias("line"),
        F.length(line).alias("chars"),
    )
    segment_keys = when(
        col("chars") >= min_chars,
        _segment_join_keys(col("line"), col("chars"), max_edits),
    )
    lines = lines.filter(col("line") != "").select(
        "place", unhex(md5("line")), segment_keys
    )
    lines = materialize(lines.toDF("place", "digest", "stretches"))

    aggregates = (
        F.min("place").alias("first"),
        count("*").alias("count"),
        first("stretches").alias("stretches"),
    )
    distinct_lines = materialize(lines.groupBy("digest").agg(*aggregates))
    occurrences = salted_join(
        lines.select("digest", "place"),
        distinct_lines.filter(col("count") > 1),
        "digest",
    )
    duplicates = occurrences.filter(col("place") != col("first")).select("place")
    if max_edits:
        duplicates = duplicates.unionByName(
            _find_near_duplicates(
                _find_candidate_lines(docs, distinct_lines), max_edits
            )
        )
    return duplicates.select("place.*")


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. `btrim` scans the whole line, so it only runs on lines that need trimming."""
    needs_trim = reduce(
        or_,
        (
            check(char)
            for char in _TRIM_CHARS
            for check in (line.startswith, line.endswith)
        ),
    )
    return when(needs_trim, btrim(line, lit(_TRIM_CHARS))).otherwise(line)


def _segment_join_keys(line: Column, num_chars: Column, max_edits: int) -> Column:
    """Build segment hashes such that any two lines within `max_edits` share one (Li et al., "Pass-Join", 2011).

    For each possible length of the longer line, every segment is hashed at each offset where it could occur.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        length = num_chars + length_diff
        for segment in range(max_edits + 1):
            start, end = (
                floor(length * bound / (max_edits + 1)).cast("int")
                for bound in (segment, segment + 1)
            )
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, -length_diff - segments_after),
                min(segment, segments_after - length_diff) + 1,
            ):
                keys.append(
                    xxhash64(
                        length,
                        lit(segment),
                        substring(line, start + shift + 1, end - start),
                    )
                )
    return array_distinct(array(*keys))


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return a materialized (place, line) table of the distinct lines that share a segment key with another line."""
    keys = distinct_lines.select("first", explode("stretches").alias("key"))
    shared_keys = materialize(keys.groupBy("key").count().filter(col("count") > 1))
    candidates = (
        salted_join(keys, shared_keys, "key").select("first.*").groupBy(*KEY_COLUMNS)
    )
    candidates = materialize(candidates.agg(collect_set("line_no").alias("numbers")))
    texts = join_document_results(
        docs.select("doc_id", "text"),
        candidates,
        lambda match: {"found": match},
        size("numbers"),
    )

    def extract_candidates(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda i: struct(i.alias("line_no"), _trim_line(lines[i]).alias("line")),
        )

    texts = texts.filter(col("found").isNotNull()).select("found.*", "text")
    candidate_lines = texts.select(
        *KEY_COLUMNS, inline(let(split("text", "\n"), extract_candidates))
    )
    return materialize(
        candidate_lines.select(struct(*_LINE_KEY).alias("place"), "line").distinct()
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of the distinct lines that are within `max_edits` of an earlier line."""
    num_shards = shard_count(
        lines,
        lines.agg(F.sum(F.pow(2 * F.length("line"), max_edits))).first()[0] or 0,
        SHARD_VARIANTS,
    )
    variants = lines.mapInArrow(
        lambda batches: _partition_variants(batches, max_edits, num_shards),
        f"shard int, lines array<struct<place: {_LINE_KEY_TYPE}, variants: array<long>>>",
    )
    pairs = group_by_shard(variants, num_shards).applyInArrow(
        _pair_with_earliest, f"place {_LINE_KEY_TYPE}, earlier {_LINE_KEY_TYPE}"
    )
    line_pairs = (
        pairs.distinct()
        .join(lines, "place")
        .join(lines.toDF("earlier", "earlier_line"), "earlier")
    )

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                is_within_edit_distance(*map(_to_code_points, pair), max_edits)
                for pair in zip(left, right)
            ],
            pa.bool_(),
        )

    return line_pairs.filter(is_near_duplicate("line", "earlier_line")).select("place")


def _to_code_points(line: pa.Scalar) -> np.ndarray:
    return np.frombuffer(line.as_py().encode("utf-32-le"), "<u4").astype(np.uint64)


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check in linear time that the edit distance is at most `max_edits`; SQL's `levenshtein` is quadratic on long lines."""
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not len(mismatches):
        return abs(len(left) - len(right)) <= max_edits
    suffix_pairs = (
        (left[mismatches[0] + a :], right[mismatches[0] + b :])
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def iter_variant_hashes(
    symbols: np.ndarray, num_wildcards: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield, in chunks, the hashes of all variants with `num_wildcards` wildcards at or after index `start`.

    Each wildcard either replaces a symbol or is inserted. A hash is a sum of one term per (symbol, position), so
    prefix sums cover all placements of the last wildcard in linear time.
    """
    if num_wildcards > 1:
        for i in range(start, len(symbols) + 1):
            for num_deleted in range(1 + (i < len(symbols))):
                variant = np.concatenate(
                    [
                        symbols[:i],
                        [np.uint64(_WILDCARD_SYMBOL)],
                        symbols[i + num_deleted :],
                    ]
                )
                yield from iter_variant_hashes(variant, num_wildcards - 1, i + 1)
        return
    positions = np.arange(1, len(symbols) + 2, dtype=np.uint64) << 32
    zero = np.zeros(1, np.uint64)
    prefix_sums, shifted_sums = (
        np.cumsum(np.append(zero, mix64(symbols | pos)))
        for pos in (positions[:-1], positions[1:])
    )
    prefix_with_wildcard = prefix_sums + mix64(positions | _WILDCARD_SYMBOL)
    yield (prefix_with_wildcard[:-1] + (prefix_sums[-1] - prefix_sums[1:]))[start:]
    yield (prefix_with_wildcard + (shifted_sums[-1] - shifted_sums))[start:]


def _partition_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, num_buffered = [], 0
        for row, line in enumerate(batch.column("line")):
            for hashes in iter_variant_hashes(_to_code_points(line), max_edits):
                if num_buffered >= _VARIANTS_AT_ONCE:
                    yield _build_shard_batch(batch.column("place"), buffer, num_shards)
                    buffer, num_buffered = [], 0
                buffer.append((row, hashes))
                num_buffered += len(hashes)
        if buffer:
            yield _build_shard_batch(batch.column("place"), buffer, num_shards)


def _build_shard_batch(
    line_keys: pa.Array, buffer: list[tuple[int, np.ndarray]], num_shards: int
) -> pa.RecordBatch:
    """Build a batch with one row per shard, holding that shard's variant hashes grouped by line."""
    rows, chunks = zip(*buffer)
    hashes = np.concatenate(chunks).view(np.int64)
    sort_keys = hashes % num_shards * len(line_keys) + np.repeat(
        rows, [len(chunk) for chunk in chunks]
    )
    order = np.argsort(sort_keys)
    line_starts, _ = group_bounds(sort_keys[order])
    shard_ids, row_indices = np.divmod(sort_keys[order[line_starts]], len(line_keys))
    variants = pa.ListArray.from_arrays(
        np.append(line_starts, len(order)), hashes[order]
    )
    lines = pa.StructArray.from_arrays(
        [line_keys.take(row_indices), variants], ["place", "variants"]
    )
    shard_starts, _ = group_bounds(shard_ids)
    lines_by_shard = pa.ListArray.from_arrays([*shard_starts, len(lines)], lines)
    return pa.record_batch(
        {"shard": shard_ids[shard_starts].astype(np.int32), "lines": lines_by_shard}
    )


def _pair_with_earliest(portions: pa.Table) -> pa.Table:
    shard = pa.Table.from_struct_array(
        portions["lines"].combine_chunks().flatten()
    ).flatten()
    shard = shard.sort_by([(f"place.{name}", "ascending") for name in _LINE_KEY])
    key_fields = [shard[f"place.{name}"].to_numpy() for name in _LINE_KEY]
    variants = shard["variants"].combine_chunks()
    line_ids = np.repeat(*group_bounds(*key_fields))[
        variants.value_parent_indices().to_numpy()
    ]
    hashes = variants.flatten().to_numpy()
    order = np.argsort(hashes)
    starts, lengths = group_bounds(hashes[order])
    line_ids = line_ids[order]
    earliest = np.repeat(np.minimum.reduceat(line_ids, starts), lengths)
    later, earlier = np.divmod(
        np.unique((line_ids * shard.num_rows + earliest)[line_ids != earliest]),
        shard.num_rows,
    )
    line_keys = pa.StructArray.from_arrays(key_fields, list(_LINE_KEY))
    return pa.table(
        {"place": line_keys.take(later), "earlier": line_keys.take(earlier)}
    )
