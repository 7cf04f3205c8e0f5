"""Stages of the corpus pipeline on a few documents, made up for the test."""

from __future__ import annotations

from corpus_pipeline import keep_one_of_each_group


def test_one_near_duplicate_stays_and_so_do_documents_without_an_id(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, text), (2, text + " more"), (3, text), (4, "a text of its own with some words"), (5, None), (6, ""),
            (None, "a text without an id"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((-1 if row.doc_id is None else row.doc_id for row in kept.collect())) == [-1, -1, 1, 4, 5, 6]
