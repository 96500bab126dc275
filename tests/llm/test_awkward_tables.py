"""Test every text operator and pipeline stage with empty tables, edge-case rows and column name collisions."""

import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import documents, prose
from tests.prefetch import prefetch_results, get_selected_params
from wearwatch import llm
from wearwatch.llm import (
    decontamination,
    language,
    lines,
    mixing,
    packing,
    pii,
    secret_scan,
    simhash,
    substrings,
)
from wearwatch.llm.vocabulary import Vocabulary
from wearwatch.runtime import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = re.findall(r"(\w+) \w+", DOCUMENTS_SCHEMA)
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, prose(1), "aa", "web", None),
    (1, "", "aa", "web", 0),
    (2, prose(2, 30_000), "aa", None, 7),
    (3, prose(3, 50, "bb"), "bb", "books", 7),
    (3, prose(3, 50, "bb"), "bb", "books", 7),
    (4, prose(3, 50, "bb"), None, "web", 7),
    (5, prose(5), "aa", "books", 7),
]


def flag_contaminated(docs):
    benchmark = documents(
        docs.sparkSession, [(1, prose(5), 9)], "item_id long, text string, doc_key long"
    )
    return decontamination.flag_contaminated(
        docs, decontamination.find_leaks(docs, benchmark)
    )


OPERATORS = {
    "pack_documents": lambda docs: packing.pack_documents(docs, Vocabulary.read()),
    "near_duplicate_groups": simhash.near_duplicate_groups,
    "drop_repeated_lines": lines.drop_repeated_lines,
    "identify_language": lambda docs: language.identify_language(
        docs, language.train_dictionaries(docs)
    ),
    "find_secrets": lambda docs: secret_scan.find_secrets(
        docs, secret_scan.train_model(secret_scan.build_training_samples(docs))
    ),
    "flag_contaminated": flag_contaminated,
    "mix_sources": mixing.mix_sources,
    "find_pii": pii.find_pii,
    "mask_pii": pii.mask_pii,
    "drop_repeated_substrings": substrings.drop_repeated_substrings,
}
STAGES = dict(corpus_pipeline.STAGES)
parametrize_steps = pytest.mark.parametrize("name", [*OPERATORS, *STAGES])

# Collect every quoted name in the package source, which covers all intermediate and output column names.
LLM_SOURCE_CODE = "".join(
    path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
)
QUOTED_NAMES = set(re.findall(r'"([a-z_]+)"', LLM_SOURCE_CODE))
EXTRA_COLUMNS = sorted((QUOTED_NAMES | {"salt", "count"}) - set(COLUMNS))


@pytest.fixture(scope="module")
def outcomes(request, spark, small_corpus):
    edge_case_df = materialize(documents(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))
    wide_df = edge_case_df.withColumns(dict.fromkeys(EXTRA_COLUMNS, lit("own")))
    tables = {
        "odd": edge_case_df,
        "empty": materialize(edge_case_df.limit(0)),
        "wide": materialize(wide_df),
    }

    def run_step(name: str, docs) -> tuple[list[str], list[dict]]:
        result = (
            OPERATORS[name](docs)
            if name in OPERATORS
            else STAGES[name](spark, docs, small_corpus)
        )
        return result.columns, [row.asDict() for row in result.collect()]

    step_names = dict.fromkeys(
        params["name"] for params in get_selected_params(request)
    )
    yield from prefetch_results(
        {
            (name, kind): partial(run_step, name, docs)
            for name in step_names
            for kind, docs in tables.items()
        }
    )


@parametrize_steps
def test_empty_input_returns_no_rows_and_same_columns(outcomes, name):
    assert outcomes[name, "empty"].result() == (outcomes[name, "odd"].result()[0], [])


@parametrize_steps
def test_extra_columns_do_not_affect_results_and_pass_through_unless_overwritten(
    outcomes, name
):
    (columns, rows), (wide_columns, wide_rows) = (
        outcomes[name, kind].result() for kind in ("odd", "wide")
    )
    assert rows
    assert Counter(
        repr([row[column] for column in columns]) for row in wide_rows
    ) == Counter(repr(list(row.values())) for row in rows)
    assert len(set(wide_columns)) == len(wide_columns)
    if "n_chars" in columns:
        assert {
            row[extra_column]
            for row in wide_rows
            for extra_column in EXTRA_COLUMNS
            if extra_column not in columns
        } == {"own"}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 3, 4, 5, 6, 7]),
        ("simhash_near_dedup", [1, 2, 3, 4, 7]),
        ("decontamination", range(8)),
    ],
)
def test_filter_stages_keep_expected_edge_case_rows(outcomes, name, kept):
    columns, rows = outcomes[name, "odd"].result()
    assert columns == COLUMNS
    assert Counter(tuple(row.values()) for row in rows) == Counter(
        EDGE_CASE_ROWS[i] for i in kept
    )
