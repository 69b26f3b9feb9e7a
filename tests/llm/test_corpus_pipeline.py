"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def test_a_text_with_many_copies_survives_once(spark):
    prose = "\n".join(" ".join(f"word{line}x{k}" for k in range(12)) for line in range(4))
    others = [f"all rights reserved\n{' '.join(f'own{i}x{k}' for k in range(12))}" for i in range(12)]
    texts = [*[prose] * 11, prose.upper(), *others]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], SCHEMA)
    lines = corpus_pipeline.drop_common_lines(spark, docs, "")
    kept = {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_similar(spark, lines, "").collect()}
    assert kept == {0: prose, **{12 + i: text.split("\n")[1] for i, text in enumerate(others)}}


def test_documents_without_an_id_stay(spark):
    texts = [" ".join(f"{name}{k}" for k in range(20)) for name in "abc"]
    rows = [(7, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (None, None), (None, "")]
    docs = spark.createDataFrame([(i, text, 0) for i, text in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(7, texts[0]), (None, texts[1]), (None, texts[2]), (None, None), (None, "")], key=str)


def test_columns_with_clashing_names_come_through(spark):
    rows = [(i, " ".join(f"own{i}x{k}" for k in range(20)), 77 + i, i, f"d{i}") for i in range(3)] + [(None, "one more text", 5, 6, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key long, _ long, document string")
    lines = corpus_pipeline.drop_common_lines(spark, docs, "")
    kept = corpus_pipeline.keep_one_of_similar(spark, lines, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)
