"""A tokenized corpus as files of packed ids, for training jobs that read it in order or at any place.

Documents are put in order of their ids, split over files, and tokenized; a file's rows are segments. A segment holds
the ids of some whole documents in 64-bit words (see ``id_words``), with the place of each block of ids. Files are
Parquet, so Spark writes them to any storage and a lost task leaves no half file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boldframe.llm.batches import text_slices
from boldframe.llm.columns import corpus_table
from boldframe.llm.id_words import IdWords, pack_ids, unpack_ids
from boldframe.llm.word_tokens import word_tokens
from boldframe.session import job_dir

END_ID = 2
TOKENIZER = "word_bpe_49k.json"
SEGMENT_BYTES = 1 << 19
# Segments are large values, of which Spark holds a whole row group at a time.
ROW_GROUP_BYTES = 1 << 24

# ``part`` numbers the files in order, ``first`` counts the ids before a segment in its file, and ``doc_tokens`` those
# of each document, the end id included. The binary columns are little-endian: 64-bit words, 32-bit escaped ids, and
# the first word and first escape of each block.
SEGMENTS = """part int, first long, n_ids long, doc_ids array<long>, doc_tokens array<long>,
              words binary, escaped binary, first_word binary, first_escape binary"""
DOCUMENTS = "part int, doc_id long, first long, n_tokens long, ids binary"
BINARY = {"words": "<u8", "escaped": "<u4", "first_word": "<u4", "first_escape": "<u4"}


def with_end_ids(ids: np.ndarray, borders: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's ids followed by ``end_id``, and how many each has then."""
    sizes = np.diff(borders) + 1
    closed = np.full(len(ids) + len(sizes), end_id, np.uint32)
    is_own = np.ones(len(closed), bool)
    is_own[np.cumsum(sizes) - 1] = False
    closed[is_own] = ids
    return closed, sizes


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Writes the ids of ``docs`` (``doc_id``, ``text``) to a new folder, in ascending order of ``doc_id``.

    Each document ends with ``end_id``; null and empty texts have that id alone. Documents without an id come first,
    and those with equal ids follow one another in order of their texts. Texts are never cut: one longer than a
    segment has a segment of its own. An empty table gives a folder without segments.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, first = word_tokens(tokenizer_file), TaskContext.get().partitionId(), 0
        for rows in text_slices(batches, max_bytes=SEGMENT_BYTES):
            ids, sizes = with_end_ids(*tokens.encode(rows.column("text")), end_id)
            packed = pack_ids(ids)
            one = {"part": part, "first": first, "n_ids": len(ids), "doc_ids": rows.column("doc_id").to_pylist(),
                   "doc_tokens": sizes} | {name: getattr(packed, name).astype(kind).tobytes() for name, kind in BINARY.items()}
            yield pa.RecordBatch.from_pylist([one], schema=stored)
            first += len(ids)

    stored = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                        *((name, pa.binary()) for name in BINARY)])
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    segments = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, SEGMENTS)
    segments.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers, as bytes) of every document in the files."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                packed = IdWords(row["n_ids"], **{name: np.frombuffer(row[name], kind) for name, kind in BINARY.items()})
                ids = unpack_ids(packed).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                borders = pa.py_buffer(np.append(4 * starts, ids.nbytes))
                yield pa.record_batch([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first"]), pa.array(row["doc_tokens"], pa.int64()),
                    pa.Array.from_buffers(pa.large_binary(), len(ends), [None, borders, pa.py_buffer(ids)]).cast(pa.binary())],
                    names=["part", "doc_id", "first", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row for each file part: as many as the writing job had tasks.
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    documents = segments.mapInArrow(decode, DOCUMENTS)
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("first") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the tokenized corpus to files in the shared folder; where each document's ids lie in them, and their CRC-32."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    path = job_dir(spark, "token-files")
    write_token_files(corpus_table(spark, tables_dir, "documents"), path, tokenizer_file)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
