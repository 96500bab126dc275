"""Test language identification on held-out texts."""

import pytest
from pyspark.sql.functions import col, when

from corpus_pipeline import keep_known_languages
from tests.llm.corpora import (
    SYLLABLES,
    index_by_doc_id,
    documents,
    numbered,
    prose,
    read_column_by_key,
)
from wearwatch.errors import InvalidInputError
from wearwatch.llm import jobs, language
from wearwatch.llm.language import drop_rejected, identify_language, train_dictionaries

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [(prose(seed, 60, lang), lang) for seed in range(60) for lang in SYLLABLES]


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    return train_dictionaries(documents(spark, EXAMPLES, LABELLED_SCHEMA))


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, dictionaries):
    texts = [
        (prose(900 + num_words, num_words, lang).upper(), lang)
        for num_words in (4, 12, 200, 30_000)
        for lang in SYLLABLES
    ]
    for row in identify_language(
        documents(spark, texts, LABELLED_SCHEMA), dictionaries
    ).collect():
        assert (row.lang_pred, row.rejected) == (row.lang, False)
        assert 0.05 < row.score < 1


def test_prediction_uses_full_text_not_just_prefix(spark, dictionaries):
    text = f"{prose(1, 2000, 'aa')} {prose(2, 9000, 'cc')}"
    assert index_by_doc_id(
        identify_language(numbered(spark, [text]), dictionaries), "lang_pred"
    ) == {0: "cc"}


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, dictionaries
):
    docs = numbered(
        spark,
        [
            None,
            "",
            "12 ½ ² _ !?",
            "Совсем другой язык, которого никто не учил",
            prose(99),
        ],
    )
    predictions = sorted(identify_language(docs, dictionaries).drop("text").collect())
    assert predictions[:3] == [(doc_id, "und", 0.0, True) for doc_id in range(3)]
    assert (predictions[3].lang_pred, predictions[3].rejected) == ("aa", True)
    assert drop_rejected(docs, dictionaries).collect() == [(4, prose(99))]


def test_training_limits_dictionary_size_and_ignores_order_duplicates_and_invalid_rows(
    spark, dictionaries
):
    noisy_examples = [
        *EXAMPLES[::-1],
        *[EXAMPLES[0]] * 200,
        (None, "dd"),
        ("123", "ee"),
        (prose(7), None),
    ]
    assert (
        train_dictionaries(documents(spark, noisy_examples, LABELLED_SCHEMA))
        == dictionaries
    )
    small_dictionaries = train_dictionaries(
        documents(spark, EXAMPLES, LABELLED_SCHEMA), excerpts=4, excerpt_chars=50
    )
    for dictionary in small_dictionaries.values():
        assert [
            48 <= len(excerpt.strip()) <= 50
            for excerpt in dictionary.decode().split("\n")
        ] == [True] * 4


def test_handles_zero_one_and_tied_languages(spark, dictionaries):
    docs = numbered(spark, [prose(99)])
    dictionary = dictionaries["aa"]
    predictions = [
        identify_language(docs, candidates).first()
        for candidates in ({}, {"aa": dictionary}, {"y": dictionary, "x": dictionary})
    ]
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", True),
        ("aa", False),
        ("x", True),
    ]


def test_training_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(InvalidInputError, match="more than 2 languages"):
        train_dictionaries(documents(spark, EXAMPLES, LABELLED_SCHEMA))


def test_keeps_short_english_texts_when_dictionaries_are_full(spark, large_corpus):
    texts = read_column_by_key(large_corpus, "documents")
    labels = read_column_by_key(large_corpus, "documents", column="lang")
    short_doc_ids = {
        doc_id
        for doc_id, text in texts.items()
        if labels[doc_id] == "en" and 30 <= len((text or "").split()) <= 60
    }
    filtered_df = keep_known_languages(
        spark, jobs.read_table(spark, large_corpus, "documents"), large_corpus
    )
    assert len(short_doc_ids) > 100
    assert (
        short_doc_ids - {row.doc_id for row in filtered_df.select("doc_id").collect()}
        == set()
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_corpus, tmp_path
):
    predictions = sorted(jobs.identify_languages(spark, medium_corpus).collect())
    labels = read_column_by_key(medium_corpus, "documents", column="lang")
    held_out_rows = [row for row in predictions if row.held_out]
    assert 200 < len(held_out_rows) < 300
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in held_out_rows
    ) > 0.97 * len(held_out_rows)
    assert sum(row.rejected for row in predictions) < 0.02 * len(predictions)

    docs = jobs.read_table(spark, medium_corpus, "documents")
    docs = docs.withColumn("lang", when(jobs.held_out(), "xx").otherwise(col("lang")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        sorted(jobs.identify_languages(spark, str(tmp_path)).collect()) == predictions
    )
