"""Test sequence packing against a naive best-fit reference and check that it round-trips losslessly."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, numbered, prose, read_column_by_key
from wearwatch.cli import find_module_jobs, main
from wearwatch.errors import InvalidInputError, MissingInputError
from wearwatch.llm import jobs
from wearwatch.llm.packing import (
    to_token_matrix,
    best_fit_decreasing,
    pack_documents,
    unpack_segments,
)
from wearwatch.llm.vocabulary import MAX_CHUNK_CHARS, Vocabulary
from wearwatch.sources.releases import get_current_release


def vocabulary(name: str) -> Vocabulary:
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))


def collect_token_ids_by_document(packed_df, row_tokens: int) -> dict[int, list[int]]:
    token_ids = defaultdict(list)
    for doc_id, _, token_bytes in sorted(
        unpack_segments(packed_df, row_tokens).collect()
    ):
        token_ids[doc_id] += np.frombuffer(token_bytes, "<u2").tolist()
    return token_ids


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    rows = best_fit_decreasing(lengths, capacity)
    assert sorted(sum(lengths[i] for i in row) for row in rows) == sorted(bin_loads)
    assert sorted(i for row in rows for i in row) == list(range(len(lengths)))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_packing_round_trips_all_texts(spark, name):
    texts = [
        None,
        "",
        "a <|endoftext|> b",
        "naïve 😀 中文\n\ttabs",
        prose(1, 900),
        *map(prose, range(20)),
    ]
    tokenizer = vocabulary(name).load()
    token_ids = collect_token_ids_by_document(
        pack_documents(numbered(spark, texts), vocabulary(name), 64, shard_bytes=4000),
        64,
    )
    assert {tokens[-1] for tokens in token_ids.values()} == {tokenizer.end_id}
    assert [
        tokenizer.decode(token_ids[doc_id][:-1]) for doc_id in range(len(texts))
    ] == [text or "" for text in texts]


def test_written_matrices_have_consistent_boundaries_positions_and_padding(
    spark, tmp_path
):
    texts = [prose(seed, 1 + seed % 25) for seed in range(120)]
    tokenizer = Vocabulary.read().load()
    pack_documents(
        numbered(spark, texts), Vocabulary.read(), 48, shard_bytes=9000
    ).write.parquet(f"{tmp_path}/packed")
    table = pq.read_table(f"{tmp_path}/packed")
    input_ids, position_ids = (
        to_token_matrix(table[column], 48) for column in ("input_ids", "position_ids")
    )
    assert input_ids.shape == position_ids.shape == (table.num_rows, 48)

    for row_idx, row in enumerate(table.to_pylist()):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        for doc_id, part, start, end in zip(
            row["doc_ids"], row["parts"], bounds[:-1], bounds[1:], strict=True
        ):
            assert (
                input_ids[row_idx, start:end].tolist()
                == [*tokenizer.encode(texts[doc_id]), tokenizer.end_id][48 * part :][
                    :48
                ]
            )
            assert position_ids[row_idx, start:end].tolist() == list(range(end - start))
        assert set(input_ids[row_idx, bounds[-1] :]) <= {tokenizer.end_id}
        assert not position_ids[row_idx, bounds[-1] :].any()
    assert len(set(zip(table["shard"], table["row"]))) == table.num_rows
    assert len(set(table["shard"])) > 1
    assert sum(table["n_tokens"].to_pylist()) > 0.93 * input_ids.size


def test_duplicate_rows_and_null_ids_are_packed_without_shard_skew(spark):
    rows = [(7, "the same row")] * 300 + [(None, "no id")]
    packed_rows = pack_documents(
        documents(spark, rows), Vocabulary.read(), 16, shard_bytes=2000
    ).collect()
    assert Counter(doc_id for row in packed_rows for doc_id in row.doc_ids) == {
        7: 300,
        None: 1,
    }
    assert (
        max(Counter(row.shard for row in packed_rows for _ in row.doc_ids).values())
        < 75
    )


def test_result_is_independent_of_partitioning(spark):
    docs = numbered(spark, [prose(seed, 5) for seed in range(60)])
    multi_partition_rows, single_partition_rows = (
        sorted(pack_documents(df, Vocabulary.read(), 32).collect())
        for df in (docs, docs.coalesce(1))
    )
    assert multi_partition_rows == single_partition_rows


def test_tokenizer_backends_agree_on_long_texts_and_long_character_runs_round_trip():
    tiktoken_tokenizer, json_tokenizer = (
        vocabulary(f"byte_bpe_50k.{extension}").load()
        for extension in ("tiktoken", "json")
    )
    text = "  \n".join(prose(seed, 30) for seed in range(300))
    assert len(text) > 3 * MAX_CHUNK_CHARS
    assert tiktoken_tokenizer.encode(text) == json_tokenizer.encode(text)
    for char_run in ("a" * 300_000, " " * 2_000_000):
        assert (
            tiktoken_tokenizer.decode(tiktoken_tokenizer.encode(char_run)) == char_run
        )


def test_missing_or_unsupported_tokenizer_files_raise_descriptive_errors(tmp_path):
    with pytest.raises(MissingInputError, match="absent.json"):
        Vocabulary.read(f"{tmp_path}/absent.json")
    with pytest.raises(InvalidInputError, match="must end in"):
        Vocabulary.read(f"{tmp_path}/words.txt")


def test_job_publishes_all_documents_densely_packed(spark, small_corpus, tmp_path):
    assert (
        main(
            ["pack_token_ids", small_corpus, "--output", str(tmp_path)],
            find_module_jobs(jobs),
        )
        == 0
    )
    release = get_current_release(spark, str(tmp_path))
    tokenizer = Vocabulary.read().load()
    token_ids = collect_token_ids_by_document(release.read("packed"), 2048)
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    } == read_column_by_key(small_corpus, "documents")
    num_rows, num_tokens, *layout = release.read("manifest").first()
    assert num_tokens == sum(map(len, token_ids.values())) > 0.98 * 2048 * num_rows
    assert layout == [2048, "<u2", 50_256, 50_257]
