"""Test substring deduplication against a brute-force reference that stores every window."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import documents, numbered, prose
from wearwatch.errors import InvalidInputError
from wearwatch.llm import corpus, substrings, suffixes
from wearwatch.llm.substrings import drop_repeated_substrings


def reference_dedup(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            removed[start : start + min_length] |= (
                data[start : start + min_length] in seen
            )
            seen.add(data[start : start + min_length])
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(data, np.uint8)[~removed].tobytes(),
            )
        )
    return results


def run_dedup(
    spark, texts: list[str | None], min_length: int, **options
) -> list[tuple[list, bytes]]:
    rows = sorted(
        drop_repeated_substrings(
            numbered(spark, texts), min_length, **options
        ).collect()
    )
    return [(row.removed, bytes(row.kept)) for row in rows]


def make_overlapping_texts(seed: int) -> list[str | None]:
    """Build texts from overlapping excerpts of a few passages, plus exact duplicates and self-repeating texts."""
    rng = random.Random(seed)
    passages = [prose(seed, 60, lang) for lang in ("aa", "bb", "cc")]

    def sample_excerpt() -> str:
        start = rng.randrange(200)
        return rng.choice(passages)[start : start + rng.randint(10, 220)] + prose(
            rng.random(), 2
        )

    overlapping_texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(0, 6))) for _ in range(80)
    ]
    return [
        None,
        "",
        "x" * 99,
        "x" * 100,
        *overlapping_texts,
        *[passages[0]] * 40,
        "x" * 9000,
        "\0ab" * 3000,
        prose(1, 15_000) * 2,
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"\xff", b"\0", b"ab" * 6]), max_size=40).map(
        b"".join
    ),
    st.integers(1, 24),
)
def test_radix_sort_orders_and_groups_only_duplicate_windows(data, depth):
    offsets = np.arange(max(len(data) - depth + 1, 0))
    members, groups = suffixes.find_equal_suffixes(
        data + bytes(8), offsets, np.zeros(len(offsets)), depth
    )
    sorted_windows = sorted(
        (data[offset : offset + depth], offset) for offset in offsets
    )
    expected = [
        [offset for _, offset in group]
        for _, group in groupby(sorted_windows, lambda window: window[0])
    ]
    actual = [
        [offset for _, offset in group]
        for _, group in groupby(zip(groups, members), lambda member: member[0])
    ]
    if len(offsets) > 1:
        assert actual == [group for group in expected if len(group) > 1]


@pytest.mark.parametrize("depth", [16, 37, 100])
def test_removes_exactly_the_bytes_of_later_occurrences(spark, depth):
    assert run_dedup(spark, make_overlapping_texts(depth), depth) == reference_dedup(
        make_overlapping_texts(depth), depth
    )


def test_hot_anchors_small_batches_and_shuffle_join_do_not_change_result(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(suffixes, "_PLACES_AT_ONCE", 500)
    monkeypatch.setattr(substrings, "_FREQUENT_WINDOWS", 150)
    monkeypatch.setattr(substrings, "_WINDOWS_AT_ONCE", 700)
    assert run_dedup(
        spark, make_overlapping_texts(5), 100, bucket_bytes=9000, crowded=300
    ) == reference_dedup(make_overlapping_texts(5), 100)


def test_phrase_in_every_document_does_not_skew_buckets(spark):
    texts = [
        f"{prose(seed, 14)} {prose(-1, 13)} {prose(seed + 0.5, 14)}"
        for seed in range(2, 1500)
    ]
    keyed_df = corpus.select_keyed_texts(numbered(spark, texts)).withColumn(
        "text", col("text").cast("binary")
    )

    def max_bucket_fraction(hot_anchors: np.ndarray) -> float:
        batches = substrings._partition_runs(
            keyed_df.toArrow().to_batches(), 100, hot_anchors, 100
        )
        sizes = [len(piece.as_py()) for batch in batches for piece in batch["pieces"]]
        return max(sizes) / sum(sizes)

    assert (
        max_bucket_fraction(substrings._find_hot_anchors(keyed_df, 100, 4096))
        < 0.03
        < 0.15
        < max_bucket_fraction(np.uint64([]))
    )


def test_treats_duplicate_rows_as_one_document_orders_null_ids_last_and_replaces_split_characters(
    spark,
):
    first, second = prose(1)[:120], prose(2)[:120]
    rows = [
        (None, first),
        (4, f"{first}é"),
        (4, f"{first}é"),
        (5, f"<{first}è>"),
        (None, second),
    ]
    actual = (
        drop_repeated_substrings(documents(spark, rows))
        .select("doc_id", "kept_text")
        .collect()
    )
    assert sorted(actual, key=str) == [*rows[1:3], (5, "<�>"), (None, ""), rows[4]]


def test_rejects_threshold_below_anchor_length(spark):
    with pytest.raises(InvalidInputError, match="at least 16"):
        drop_repeated_substrings(numbered(spark, []), 8)
