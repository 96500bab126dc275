"""Test decontamination against a brute-force reference that fingerprints and compares every window."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    numbered,
    prose,
    read_column_by_key,
)
from wearwatch.llm import decontamination, jobs
from wearwatch.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    partition_benchmark_items,
)
from wearwatch.llm.windows import compute_simhash, hash_shingles, iter_sliding_simhashes

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


def reference_similarity(left: list[str], right: list[str]) -> float:
    left_shingles, right_shingles = (
        Counter(zip(*(words[offset:] for offset in range(5))))
        for words in (left, right)
    )
    return (left_shingles & right_shingles).total() / (
        left_shingles | right_shingles
    ).total()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=150),
    st.sets(st.integers(1, 20) | st.integers(1, 200)),
)
def test_sliding_simhashes_match_per_window_simhashes(shingle_indices, window_sizes):
    shingles = np.random.default_rng(0).integers(0, 2**64, 6, np.uint64)[
        shingle_indices * 3
    ]
    for size, actual in zip(
        sorted(window_sizes),
        iter_sliding_simhashes(shingles, sorted(window_sizes)),
        strict=True,
    ):
        assert actual.tolist() == [
            compute_simhash(shingles[start : start + size])
            for start in range(len(shingles) - size + 1)
        ]


@pytest.mark.parametrize("radius", [0, 3, 11, 15, 18, 30])
def test_index_returns_exactly_the_windows_within_hamming_radius(radius, monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", 64)
    rng = random.Random(radius)
    items = [prose(seed, 8 + seed % 5 * 7) for seed in range(12)]
    texts = [
        " ".join(rng.choices(items, k=3)).replace(" ba", " xx", seed % 3)
        for seed in range(12)
    ]
    texts += ["", items[4].rsplit(" ", 2)[0], "too short"]
    index = BenchmarkIndex(list(enumerate(items)), 5, radius)

    expected = []
    for text_idx, (shingles, _) in enumerate(
        hash_shingles([text], 5) for text in texts
    ):
        for item_idx, size in enumerate(index.item_sizes):
            for start in range(max(len(shingles) - size + 1, len(shingles) > 0)):
                distance = np.bitwise_count(
                    compute_simhash(shingles[start : start + size])
                    ^ index.fingerprints[item_idx]
                )
                expected += [(text_idx, start, item_idx, distance)] * int(
                    distance <= radius
                )
    assert (
        sorted(index.near_windows(*hash_shingles(texts, 5))) == sorted(expected) != []
    )


def test_finds_quoted_and_lightly_edited_items_but_not_fragments(spark):
    item, words = prose(1, 120), prose(1, 120).split()
    edited = [*words[:60], "changed", *words[61:]]
    texts = [
        f"{prose(2, 20_000)} {item} {prose(3)}",
        "“" + ", ".join(words).upper() + "”",
        f"{prose(4, 10)} {' '.join(edited)}",
        " ".join(words[:-4]),
        f"{prose(5, 100)} {' '.join(words[:60])}",
        f"{' '.join(words[60:])} {prose(6, 100)}",
        " ".join(reversed(words)),
    ]
    leaks = find_leaks(
        numbered(spark, texts).coalesce(1).sort("doc_id"),
        documents(spark, [(7, item)], BENCHMARK_SCHEMA),
    )
    assert sorted(
        leaks.select("doc_key", "item_id", "first_word", "similarity").collect()
    ) == [
        (0, 7, 20_000, 1.0),
        (1, 7, 0, 1.0),
        (2, 7, 10, reference_similarity(edited, words)),
        (3, 7, 0, reference_similarity(words[:-4], words)),
    ]


def test_recall_is_high_for_single_word_edits(spark):
    items = [prose(seed, 55 + seed % 7).split() for seed in range(300)]
    texts = []
    for i, words in enumerate(items):
        inserted_words, num_deleted = [(["changed"], 1), ([], 1), (["added"], 0)][i % 3]
        edited = [
            *words[:25],
            *inserted_words,
            *words[25 + num_deleted :],
            *prose(1000 + i).split(),
        ]
        assert 0.8 <= reference_similarity(edited[: len(words)], words) < 0.9
        texts.append(" ".join([prose(2000 + i), *edited]))
    benchmark = documents(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    leaks = find_leaks(numbered(spark, texts), benchmark).collect()
    assert all(row.doc_key == row.item_id for row in leaks)
    assert len(leaks) >= 0.97 * len(items)


def test_finds_item_long_enough_to_overflow_int16_counter(spark):
    item = "again and " * 20_000
    docs = numbered(spark, [f"{prose(1)} {item}", prose(2, 50_000)])
    leaks = find_leaks(docs, documents(spark, [(1, item)], BENCHMARK_SCHEMA))
    assert leaks.select("doc_key", "similarity").collect() == [(0, 1.0)]


@pytest.mark.parametrize(
    "limits", [{}, {"part_bytes": 200}, {"shelf_bytes": 1}], ids=str
)
def test_edge_case_flags_are_independent_of_benchmark_partitioning(spark, limits):
    items = [
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(1)),
        (None, prose(2)),
        (3, None),
        (4, ""),
        (5, "too few words"),
    ]
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2)),
        (None, prose(3)),
        (2, None),
        (3, ""),
        (4, "too few words"),
    ]
    docs = documents(spark, rows)
    leaks = find_leaks(docs, documents(spark, items, BENCHMARK_SCHEMA), **limits)
    expected = [
        (*row, bool(count), count, float(bool(count)))
        for row, count in zip(rows, [2, 2, 1, 0, 0, 0, 0])
    ]
    assert Counter(flag_contaminated(docs, leaks).collect()) == Counter(expected)
    assert Counter(drop_contaminated(docs, leaks).collect()) == Counter(rows[3:])


def test_large_benchmark_is_matched_in_single_corpus_scan(spark):
    items = [prose(seed, 20 + seed % 40) for seed in range(3000)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = documents(
        spark, [(i, f"{prose(5000 + i)} {items[i]}") for i in range(0, len(items), 7)]
    ).coalesce(1)
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema),
        documents(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    assert sorted(leaks.select("doc_key", "item_id").collect()) == [
        (i, i) for i in range(0, len(items), 7)
    ]
    assert rows_read.value == docs.count()


def test_benchmark_partitions_contain_each_item_once_and_respect_index_size_limit():
    texts = [prose(seed, 5 + seed % 150) for seed in range(450)]
    partitions = partition_benchmark_items(
        pa.table({"item_id": range(len(texts)), "text": texts}), 5, 15, 4 << 20
    )
    indexes = [BenchmarkIndex(partition, 5, 15) for partition in partitions]
    assert sorted(item for partition in partitions for item in partition) == list(
        enumerate(texts)
    )
    assert sum(len(index.sizes) for index in indexes) < 150 + len(partitions)
    assert all(
        sum(getattr(value, "nbytes", 0) for value in vars(index).values()) < 4.4 * 2**20
        for index in indexes
    )


def test_empty_benchmark_flags_nothing(spark):
    assert find_leaks(
        numbered(spark, [prose(1)]), documents(spark, [], BENCHMARK_SCHEMA)
    ).isEmpty()


def test_job_flags_only_documents_containing_benchmark_items(spark, medium_corpus):
    items = [
        " ".join(split_words(text))
        for text in read_column_by_key(medium_corpus, "benchmark", "item_id").values()
    ]
    texts = {
        doc_id: " ".join(split_words(text))
        for doc_id, text in read_column_by_key(medium_corpus, "documents").items()
    }
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        index_by_doc_id(jobs.flag_contamination(spark, medium_corpus), "n_items")
        == expected
    )
    assert any(expected.values())
