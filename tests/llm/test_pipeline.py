"""End-to-end pipeline test on a corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import documents, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        doc_id: (prose(doc_id, 300, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 40)
    }
    unknown_language = {
        200: ("1234 5678", "aa"),
        201: ("Совсем другой язык, которого никто не учил", None),
    }
    duplicates = {
        300: clean_texts[0],
        301: (clean_texts[1][0].replace(" ", "\n"), "bb"),
    }
    contaminated = {400: (f"{prose(400, 200)} {prose(999)} {prose(401, 200)}", "aa")}
    all_texts = clean_texts | unknown_language | duplicates | contaminated
    rows = [
        (doc_id, text, lang, "rare" if doc_id % 8 == 7 else "web", len(text))
        for doc_id, (text, lang) in all_texts.items()
    ]
    docs = documents(spark, rows, DOCUMENTS_SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [(1, prose(999))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    counts_by_stage = []
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_fn(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert set(docs.collect()) <= set(rows)
        counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    assert counts_by_stage[:3] == [
        Counter(list(ids))
        for ids in (
            clean_texts | duplicates | contaminated,
            clean_texts | contaminated,
            clean_texts,
        )
    ]
    assert {
        counts_by_stage[3][doc_id] for doc_id in clean_texts if doc_id % 8 != 7
    } == {0, 1}
    assert (
        {2}
        <= {counts_by_stage[3][doc_id] for doc_id in clean_texts if doc_id % 8 == 7}
        <= {1, 2}
    )

    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (
        Counter(
            doc_id
            for row in packed_rows
            for doc_id, part in zip(row.doc_ids, row.parts)
            if part == 0
        )
        == counts_by_stage[3]
    )
