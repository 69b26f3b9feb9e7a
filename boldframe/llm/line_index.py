"""Line dedup: lines that stand in many documents are dropped everywhere.

Hashes of the frequent lines go into shards of a minimal perfect hash, which gives every line its own slot in
compact arrays of fingerprints and document counts. Documents probe these arrays, so no line of text is
shuffled or joined. An index beyond the size that is safe to broadcast is probed in several passes.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.llm.batches import send_small_batches, text_bytes, text_slices
from boldframe.llm.columns import corpus_table
from boldframe.session import materialize

MIN_DOCUMENTS = 10
MIN_LENGTH = 1
SHARD_LINES = 500_000
PASS_LINES = 4_000_000
ODD = 0x9E3779B97F4A7C15


def key_hashes(lines: list[bytes], min_length: int = MIN_LENGTH) -> np.ndarray:
    """Hash of each line's key: the line without ASCII blanks at its ends, A-Z in lower case.

    0 stands for keys shorter than ``min_length`` code points, which are never dropped.
    """
    keys = [line.strip().lower() for line in lines]
    return np.fromiter((xxhash.xxh3_64_intdigest(key) | 1 if len(key) >= min_length and (
        min_length <= 1 or len(key.decode("utf-8", "replace")) >= min_length) else 0 for key in keys), np.uint64, len(keys))


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    mixed = (keys ^ np.uint64((level + 1) * ODD % 2 ** 64)) * np.uint64(ODD)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(ODD) >> np.uint64(11)


def perfect_hash(keys: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """A minimal perfect hash over distinct non-zero 64-bit keys: levels of bit arrays with rank counts.

    A key takes a bit on the first level where no other key wants it; its slot is the number of bits before.
    """
    levels: list[tuple[int, np.ndarray, np.ndarray]] = []
    taken = 0
    while len(keys):
        size = 2 * len(keys) + 64
        places = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(places, minlength=size)[places] == 1
        bits = np.zeros(-(-size // 64) * 64, np.uint8)
        bits[places[alone]] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(words).astype(np.int64)
        levels.append((size, words, taken + np.cumsum(counts) - counts))
        taken += int(counts.sum())
        keys = keys[~alone]
    return levels


def hash_slots(levels: list[tuple[int, np.ndarray, np.ndarray]], keys: np.ndarray) -> np.ndarray:
    """Slot of each key; for a key that was not indexed, -1 or the slot of another."""
    found = np.full(len(keys), -1, np.int64)
    left = np.arange(len(keys))
    for level, (size, words, ranks) in enumerate(levels):
        places = _mixed(keys[left], level) % np.uint64(size)
        word, bit = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
        hit = (words[word] >> bit) & np.uint64(1) == 1
        below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        found[left[hit]] = (ranks[word] + np.bitwise_count(below))[hit]
        left = left[~hit]
    return found


def line_shard(keys: np.ndarray, documents: np.ndarray) -> tuple:
    """Perfect hash, fingerprints and document counts of one shard's lines."""
    levels = perfect_hash(keys)
    slots = hash_slots(levels, keys)
    prints, counts = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32)
    prints[slots], counts[slots] = keys, np.minimum(documents, 2 ** 32 - 1)
    return levels, prints, counts


def shard_counts(shard: tuple, keys: np.ndarray) -> np.ndarray:
    """Documents that hold each line; 0 for a line that is not in the shard."""
    levels, prints, counts = shard
    slots = hash_slots(levels, keys)
    known = slots >= 0
    known[known] = prints[slots[known]] == keys[known]
    return np.where(known, counts[slots], 0)


def frequent_lines(docs: DataFrame, min_documents: int, min_length: int = MIN_LENGTH, copies_count: bool = True) -> DataFrame:
    """``line_hash`` and ``documents`` of the lines that stand in at least ``min_documents`` documents.

    Without ``copies_count``, documents that have the same lines count as one.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes = [np.unique(key_hashes(text.split(b"\n"), min_length)) for text in text_bytes(batch.column(0))]
            lines, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"line_hash": lines[lines != 0].view(np.int64), "documents": counts[lines != 0]})

    def by_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = (np.unique(key_hashes(text.split(b"\n"), min_length)) for text in text_bytes(batch.column(0)))
            contents = {xxhash.xxh3_64_intdigest(lines.tobytes()): lines[lines != 0] for lines in found}
            names = np.repeat(np.fromiter(contents, np.uint64, len(contents)), [len(lines) for lines in contents.values()])
            yield pa.record_batch({"content": names.view(np.int64), "line_hash": np.concatenate([*contents.values()]).view(np.int64)})

    if copies_count:
        counted = docs.select("text").mapInArrow(distinct, "line_hash long, documents long")
    else:
        counted = docs.select("text").mapInArrow(by_content, "content long, line_hash long").distinct().select(
            "line_hash", F.lit(1).cast("long").alias("documents"))
    return counted.groupBy("line_hash").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)


def _broadcast_shards(spark: SparkSession, lines: DataFrame, first: int, last: int):
    """Shards ``first`` to ``last`` (exclusive), built in tasks and broadcast; at most ``PASS_LINES`` lines by design."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        shard = line_shard(group["line_hash"].to_numpy().view(np.uint64), group["documents"].to_numpy())
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "packed": [pickle.dumps(shard, 5)]})

    chosen = lines.where((F.col("shard") >= first) & (F.col("shard") < last))
    packed = chosen.groupBy("shard").applyInPandas(build, "shard int, packed binary").collect()
    return spark.sparkContext.broadcast({row["shard"]: bytes(row["packed"]) for row in packed})


def drop_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH,
                        copies_count: bool = True) -> DataFrame:
    """Each row's other columns as ``rest``, its ``text`` without frequent lines, ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line, and comes back empty. Repeated rows are documents of their own, and
    an empty table gives an empty result. Without ``copies_count``, documents that have the same lines count as
    one, so a text does not lose its lines for being copied often.
    """
    spark = docs.sparkSession
    send_small_batches(spark)
    lines = materialize(frequent_lines(docs, min_documents, min_length, copies_count), "frequent-lines")
    total = lines.count()
    shards = max(1, -(-total // SHARD_LINES))
    lines = lines.withColumn("shard", F.pmod(F.xxhash64("line_hash"), F.lit(shards)).cast("int"))
    rest = [c for c in docs.columns if c != "text"]
    spare = max(docs.columns, key=len) + "_"  # A struct needs a field, and its name must not be taken.
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in rest], F.lit(0).alias(spare)).alias("rest"), "text",
                       F.lit(None).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    step = max(1, PASS_LINES // SHARD_LINES)
    for first in range(0, shards, step):
        rows = _probe(rows, _broadcast_shards(spark, lines, first, first + step), shards, min_length)
        if first + step < shards:
            rows = materialize(rows, "kept-lines")
    return rows


def _probe(rows: DataFrame, index, shards: int, min_length: int) -> DataFrame:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {shard: pickle.loads(packed) for shard, packed in index.value.items()}
        for batch in text_slices(batches):
            texts = [text.split(b"\n") for text in text_bytes(batch.column("text"))]
            hashes = key_hashes([line for text in texts for line in text], min_length)
            common = np.zeros(len(hashes), bool)
            for table in tables.values():
                common |= shard_counts(table, hashes) > 0
            kept, at, dropped = [], 0, []
            for text in texts:
                drop = common[at:at + len(text)]
                at += len(text)
                dropped.append(int(drop.sum()))
                kept.append(b"\n".join(text) if not dropped[-1] else b"\n".join(
                    line for line, out in zip(text, drop) if not out))
            before = batch.column("n_lines").to_pylist()
            yield pa.record_batch({
                "rest": batch.column("rest"), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_lines": pa.array([len(text) if n is None else n for text, n in zip(texts, before)], pa.int64()),
                "n_dropped": pa.array([n + m for n, m in zip(dropped, batch.column("n_dropped").to_pylist())], pa.int64())})

    return rows.mapInArrow(probe, rows.schema)


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of the text that stays."""
    kept = drop_frequent_lines(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("rest.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
