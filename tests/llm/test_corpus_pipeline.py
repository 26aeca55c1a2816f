"""The corpus stages on tables with missing labels and ids. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_where_no_language_is_known(spark):
    texts = ["Some words", "日本語", "12 34 !", "", None]
    docs = spark.createDataFrame([(i, text, None, "s", len(text or "")) for i, text in enumerate(texts)], SCHEMA)
    rows = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert {row.doc_id: row.lang for row in rows} == {0: "und", 1: "und"}


def test_rows_with_repeated_and_missing_ids_are_told_apart(spark, tmp_path):
    word = lambda i, j: hashlib.md5(f"{i} {j}".encode()).hexdigest()[:8]
    text = lambda i: " ".join(word(i, j) for j in range(30))
    rows = [(7, text(0))] * 4 + [(7, text(1)), (None, text(2)), (None, text(3)), (None, text(2)), (8, text(4))]
    docs = spark.createDataFrame([(i, t, "x", "s", len(t)) for i, t in rows], SCHEMA)
    tables = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        tables.append(Counter((row.doc_id, row.text) for row in docs.collect()))
    whole = {(7, text(0)), (7, text(1)), (None, text(2)), (None, text(3)), (8, text(4))}
    # The lines of repeated rows are gone, and their empty texts are one group.
    assert {row: n for row, n in tables[2].items() if row[1]} == dict.fromkeys(whole, 1) and sum(tables[2].values()) == 6
    assert {row for row in tables[3] if row[1]} == whole and max(tables[3][row] for row in whole) <= 2


def test_one_row_stays_of_near_copies_with_one_id(spark):
    docs = spark.createDataFrame([(row_id, doc_id, "five words of some text", "x", "s", 23) for row_id, doc_id in enumerate([3, 3, None, 3])], f"row_id long, {SCHEMA}")
    assert [row.row_id for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]
    copies = corpus_pipeline.mix_sources(spark, docs, "").count()
    assert 4 <= copies <= 8
