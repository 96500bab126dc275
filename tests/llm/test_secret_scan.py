"""Test the secret scan against Python's regex engine and on unseen strings. All credentials here are fake."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    numbered,
    prose,
    read_column_by_key,
)
from wearwatch.llm import jobs
from wearwatch.llm.secret_scan import (
    ALPHABET,
    find_secrets,
    build_training_samples,
    train_model,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, medium_corpus):
    return train_model(
        build_training_samples(jobs.read_table(spark, medium_corpus, "documents"))
    )


def test_pattern_spans_match_leftmost_regex_matches_in_code_points(spark, model):
    rng = random.Random(3)
    fragments = ["Token", "api_key", "SECRET", "paſſword", " ", "=", ": ", '"', "'"]
    fragments += ["AKIA", "ABC123XY", "deadbeef" * 2, "😀", "\n"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        None,
        "",
        "token: secret: abcdefghij",
        "a" * 32,
        "é" + " token=0123456789" * 4000,
    ]
    spans_by_doc = index_by_doc_id(
        find_secrets(numbered(spark, texts), model), "secrets"
    )
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_doc[doc_id] if span.kind != "random"
        ] == reference_spans(text)
    assert {span.kind for spans in spans_by_doc.values() for span in spans} >= set(
        RULES
    )


def test_detects_random_tokens_and_ignores_ordinary_identifiers(spark, model):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits,
        ALPHABET,
        string.ascii_uppercase + string.digits,
    ]
    tokens = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 44)))
        for _ in range(300)
    ]
    identifiers = [
        "getElementsByTagNameInDocument",
        "MAXIMUM_NUMBER_OF_RETRIES",
        "src/main/resources/templates",
        "internationalization-and-localization",
        "calculate_monthly_payment_2024",
        "AbstractSingletonProxyFactoryBean",
        "-" * 40,
        "_" * 40,
    ]
    spans_by_doc = index_by_doc_id(
        find_secrets(
            numbered(spark, [f"é {word} here" for word in identifiers + tokens]), model
        ),
        "secrets",
    )
    assert [
        word for doc_id, word in enumerate(identifiers) if spans_by_doc[doc_id]
    ] == []
    detected = [
        spans_by_doc[doc_id] == [("random", 2, 2 + len(token))]
        for doc_id, token in enumerate(tokens, start=len(identifiers))
    ]
    assert sum(detected) > 0.97 * len(tokens)


def test_score_is_log_ratio_of_smoothed_transition_probabilities(spark):
    rows = [("aab", False), ("ab!b", True), (None, True), ("bbbb", None)]
    model = train_model(
        documents(spark, rows, "sample string, is_random boolean"), smoothing=2
    )
    random_ab = (1 + 2 * 2 / 67) / 3
    ordinary_ab = (1 + 2 * 2 / 68) / 4
    expected = math.log(random_ab / ordinary_ab) + math.log((1 / 67) / (2 / 68))
    assert spark.range(1).select(model.score(lit("aba"))).first()[0] == pytest.approx(
        expected
    )


def test_only_patterns_match_without_training_samples_of_both_classes(spark):
    untrained_model = train_model(
        build_training_samples(numbered(spark, [None, "123"]))
    )
    docs_df = numbered(spark, [f"x9Qz7Lp2Vb8Rk4Tn6Wm1Yc3H {prose(1)} {'ab' * 16}"])
    assert [
        span.kind for span in find_secrets(docs_df, untrained_model).first().secrets
    ] == ["hex"]


def test_job_reports_pattern_spans_without_python_udfs_or_shuffles(
    spark, medium_corpus, capsys
):
    report_df = jobs.scan_secrets(spark, medium_corpus)
    texts = read_column_by_key(medium_corpus, "documents")
    rows = report_df.collect()
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert len(rows) == len(texts)
    assert any(row.spans for row in rows)
    report_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_training_samples_are_bounded_and_spread_across_long_text(spark):
    text = " ".join(
        [
            prose(1, 4000),
            "x" * 200_000,
            *(f"qq{word}" for word in prose(2, 4000).split()),
        ]
    )
    samples = build_training_samples(
        numbered(spark, [text] * 5), documents=2, phrases=50
    ).collect()
    assert len(samples) == 3 * 2 * 50
    assert (
        25
        < sum("qq" in row.sample.lower() for row in samples if not row.is_random)
        < 75
    )
