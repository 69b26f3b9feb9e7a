"""Packed ids and token files: exact round trips, and the tokenizers library as the reference."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boldframe.llm import id_words, token_files

TOKENIZER_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_files.TOKENIZER)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2 ** 32 - 1)), max_size=2500))
def test_packed_ids_come_back(ids):
    packed = id_words.pack_ids(np.array(ids, np.uint32))
    assert id_words.unpack_ids(packed).tolist() == ids
    assert id_words.unpack_ids(packed, 1, 2).tolist() == ids[1024:2048]


def test_a_rare_wide_id_does_not_widen_its_neighbours():
    ids = np.full(60, 5, np.uint32)
    ids[30] = 2 ** 32 - 1
    assert len(id_words.pack_ids(ids).words) <= 5


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: mixed case, signs, accents, combining marks, odd blanks, repeated ids, null and empty texts."""
    texts = ["Hello, World! it's 2024", "ÉCOLE école ß straße", "a\n\n b\tc\r\nd", None, "", "   ", "日本語 текст 😀 <|endoftext|>",
             "don't we'll O'Neil's $$$foo bar???", "x" * 3000, "same", "same", "word," * 40_000, "\x1c a\x1fb   c"]
    return [(i - 3 if i else None, text, "x", 7) for i, text in enumerate(texts)] + [(4, "Again", "y", 1), (4, "again b", "y", 2)]


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path, rows):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, first long").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "files"), TOKENIZER_FILE)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, (row[1] or "").encode()))
    start = 0
    for row, (doc_id, text, *_) in zip(sorted(found, key=lambda row: row.start), ordered, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), TOKENIZER_FILE)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_checksums_of_the_stored_corpus(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, a string, b long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    found = token_files.stored_tokens(spark, str(tmp_path)).collect()
    empty = zlib.crc32(np.array([token_files.END_ID], "<u4").tobytes())
    assert {row.ids_crc32 for row in found if row.n_tokens == 1} == {empty}
    assert sum(row.n_tokens for row in found) == max(row.start + row.n_tokens for row in found)
