"""Test line deduplication against a brute-force pairwise edit distance reference."""

import random

import numpy as np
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
from wearwatch.llm import jobs, lines
from wearwatch.llm.lines import (
    drop_repeated_lines,
    iter_variant_hashes,
    is_within_edit_distance,
)


def edit_distance(left: str, right: str, cutoff: int = 99) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[i] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
        if min(row) > cutoff:
            break
    return row[-1]


def is_within_distance(left: str, right: str, max_edits: int) -> bool:
    is_candidate = (
        abs(len(left) - len(right)) <= max_edits
        and abs(left.count(" ") - right.count(" ")) <= max_edits
    )
    return is_candidate and edit_distance(left, right, max_edits) <= max_edits


def reference_dedup(texts: dict, max_edits: int = 1, min_chars: int = 12) -> dict:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        output_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            is_near_duplicate = len(stripped) >= min_chars and any(
                len(seen_line) >= min_chars
                and is_within_distance(stripped, seen_line, max_edits)
                for seen_line in seen
            )
            output_lines += [line] * (
                not stripped or not (is_near_duplicate or stripped in seen)
            )
            seen.add(stripped)
        deduplicated[doc_id] = "\n".join(output_lines)
    return deduplicated


@settings(deadline=None)
@given(st.text("ab😀", max_size=6), st.text("ab😀", max_size=6), st.integers(1, 3))
def test_lines_share_variant_hash_iff_within_edit_distance(left, right, max_edits):
    encoded_lines = [
        np.array(list(map(ord, line)), np.uint64) for line in (left, right)
    ]
    left_hashes, right_hashes = (
        set(np.concatenate(list(iter_variant_hashes(code_points, max_edits))).tolist())
        for code_points in encoded_lines
    )
    assert (
        bool(left_hashes & right_hashes)
        == is_within_edit_distance(*encoded_lines, max_edits)
        == (edit_distance(left, right) <= max_edits)
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_drops_exactly_the_later_lines_within_edit_distance(spark, edits, monkeypatch):
    monkeypatch.setattr(lines, "_VARIANTS_AT_ONCE", 300)
    rng = random.Random(edits)
    line_pool = [prose(seed, 1 + seed % 4, "bb") for seed in range(25)]
    for _ in range(250):
        line = rng.choice(line_pool)
        pos = rng.randrange(len(line) + 1)
        line_pool.append(
            line[:pos] + rng.choice(["", "x", "😀"]) + line[pos + rng.randrange(2) :]
        )
    texts = ["\n".join(rng.choices([*line_pool, "", "  "], k=8)) for _ in range(40)]
    deduplicated_df = drop_repeated_lines(numbered(spark, texts), edits, min_chars=8)
    assert index_by_doc_id(deduplicated_df, "text") == reference_dedup(
        dict(enumerate(texts)), edits, 8
    )


def test_handles_edge_case_lines_null_ids_and_duplicate_rows(spark):
    long_line = prose(1, 12_000)
    rows = [
        (None, "no id comes last\nshort"),
        (1, f"short\n\n{long_line}\n"),
        (2, f"shore\r\n\n \tshort\r\n{long_line[:40_000]}!{long_line[40_000:]}"),
        (3, "no id comes last!"),
        (3, "no id comes last!"),
        (4, None),
    ]
    actual = sorted(
        map(tuple, drop_repeated_lines(documents(spark, rows)).collect()),
        key=lambda row: row[0] or 0,
    )
    assert actual == [
        (None, "", [0, 1]),
        (*rows[1], []),
        (2, "shore\r\n", [2, 3]),
        *((*row, []) for row in rows[3:]),
    ]


def test_keeps_only_first_of_many_lines_differing_by_one_character(spark):
    texts = [f"all rights reserved {chr(0x4E00 + i)}" for i in range(1500)]
    assert drop_repeated_lines(numbered(spark, texts)).filter("text != ''").select(
        "doc_id"
    ).collect() == [(0,)]


def test_job_matches_brute_force_reference(spark, small_corpus):
    assert index_by_doc_id(
        jobs.dedup_lines(spark, small_corpus), "text"
    ) == reference_dedup(read_column_by_key(small_corpus, "documents"))
