"""Best-fit packing of tokenized documents into fixed-length sequences.

Only lengths matter for packing, and there are no more of them than a sequence has tokens. The plan is made on
the number of pieces per length: the longest piece opens a sequence, and an index of the available lengths, pairs
and triples is searched for one that fills the gap exactly. A combination is used as often as the counts
allow. Where none fits, the longest piece that fits goes in. Pieces then find their place by their rank
among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boldframe.llm.batches import send_small_batches, text_slices
from boldframe.llm.columns import corpus_table
from boldframe.llm.word_tokens import word_tokens
from boldframe.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
RANK_GROUP = 250_000
SLICE_BYTES = 1 << 19

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``max_tokens`` tokens of each document's ids, ``end_id`` last, with their CRC-32.

    Null and empty texts have the closing id alone; repeated rows are documents of their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file)
        closing = np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, borders = tokens.encode(batch.column("text"))
            rows = []
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), borders, borders[1:]):
                data = ids[start:end].tobytes() + closing
                for piece, start in enumerate(range(0, len(data), 4 * max_tokens)):
                    part = data[start:start + 4 * max_tokens]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows)
            yield pa.record_batch([pa.array(next(columns), kind) for kind in (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    send_small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, PIECES)


def exact_fill(counts: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that sum to ``gap`` exactly, longest first; empty if there are none."""
    if counts[gap]:
        return [gap]

    def pair(total: int, top: int) -> list[int]:
        longer = np.arange(min(top, total - 1), (total - 1) // 2, -1)
        shorter = total - longer
        fits = np.flatnonzero((counts[longer] > 0) & (counts[shorter] > (longer == shorter)))
        return [int(longer[fits[0]]), int(shorter[fits[0]])] if len(fits) else []

    if found := pair(gap, gap):
        return found
    for longest in np.flatnonzero(counts[:gap - 1])[::-1]:
        if 3 * longest < gap:
            break
        counts[longest] -= 1
        rest = pair(gap - int(longest), int(longest))
        counts[longest] += 1
        if rest:
            return [int(longest), *rest]
    return []


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Places for all pieces, given how many there are of each length from 0 to the sequence length.

    A row is (length, first rank, sequence, offset, run): pieces of this length, from this rank on, fill ``run``
    neighbouring places of this sequence, then those of the next. Rows are sorted by length and rank.
    """
    counts = counts.copy()
    ranks = np.zeros_like(counts)
    size, sequence, rows = len(counts) - 1, 0, []
    for longest in range(size, 0, -1):
        while counts[longest]:
            fill, gap = [longest], size - longest
            counts[longest] -= 1
            while gap:
                more = exact_fill(counts, gap)
                if not more:
                    fitting = np.flatnonzero(counts[:gap + 1])
                    if not len(fitting):
                        break
                    more = [int(fitting[-1])]
                    more *= int(min(counts[more[0]], gap // more[0]))
                for length in more:
                    counts[length] -= 1
                fill += more
                gap -= sum(more)
            lengths, runs = np.unique(fill, return_counts=True)
            times = 1 + int((counts[lengths] // runs).min())
            counts[lengths] -= (times - 1) * runs
            offset = 0
            for length, run in zip(lengths.tolist(), runs.tolist()):
                rows.append((length, int(ranks[length]), sequence, offset, run))
                ranks[length] += times * run
                offset += length * run
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. Lengths must be 1 to ``max_tokens``.

    Pieces of equal length are interchangeable: their order is that of their ids. An empty table gives an
    empty result. The driver sees one count per length, never a piece.
    """
    pieces = materialize(pieces, "token-pieces")
    names = pieces.columns
    found = pieces.groupBy("length").count().collect()
    counts = np.zeros(max_tokens + 1, np.int64)
    for length, count in found:
        counts[length] = count
    plan = packing_plan(counts)
    # Ranks within a length are counted in groups of bounded size, so that a very common length is spread out.
    groups = max(1, -(-int(counts.sum()) // RANK_GROUP))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = sizes.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(order) - 1).join(before, ["length", "part"])
    ranked = ranked.select(*names, (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(starts, length << 44 | rank, "right") - 1]
            ahead, within = np.divmod(rank - row[:, 1], row[:, 4])
            columns = [batch.column(c) for c in names]
            yield pa.record_batch([*columns, pa.array(row[:, 2] + ahead), pa.array(row[:, 3] + within * length)],
                                  names=[*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequence and offset of every piece of every document, in sequences of at most 4096 tokens."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(token_pieces(corpus_table(spark, tables_dir, "documents"), tokenizer_file))
