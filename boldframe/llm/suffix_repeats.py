"""Suffix-array dedup: passages of 50 or more words that stand in the corpus more than once.

Of all suffixes, only those at minimiser positions are kept: in each stretch of 50 words, the place whose next 25
words have the smallest hash. Equal stretches choose equal places, so every repeat keeps a suffix in each copy.
Suffixes are sorted over the whole corpus and compared with their neighbours. Neighbours whose surroundings are equal
too, as far as their minimiser is responsible, are repeated as one long span. Where neighbours only begin
alike, one copy of each is extended to the left and right, word by word, as far as the text repeats. The first
copy of each passage stays whole; the words that only later copies hold are named as the parts to cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.llm.batches import text_slices
from boldframe.llm.columns import corpus_table
from boldframe.llm.word_hashes import hashed_words, span_hashes
from boldframe.session import materialize

MIN_WORDS = 50
PLACE = "doc_id long, copy long, at int"
PART = pa.struct({"first_word": pa.int64(), "last_word": pa.int64()})


def leftmost_minima(values: np.ndarray, span: int) -> np.ndarray:
    """Index of the smallest value in every stretch of ``span`` values, the leftmost of equal ones."""
    place, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        width += step
    return place


def suffixes(texts: pa.Array, min_words: int = MIN_WORDS) -> dict[str, np.ndarray]:
    """The suffixes at minimiser positions: one for each run of windows of ``min_words`` words with the same minimiser.

    ``head`` is the hash of the suffix's first words, and ``whole`` that of all words of its windows. ``text``, ``at``
    (first word of the first window) and ``windows`` (their number) say where they are.
    """
    head = min_words // 2
    span = min_words - head + 1
    hashes, first = hashed_words(texts)
    size = np.diff(first)
    starts = np.arange(max(0, len(hashes) - min_words + 1))
    text = np.repeat(np.arange(len(size)), size)[:len(starts)]
    starts = starts[starts + min_words <= first[1:][text]]
    if not len(starts):
        return {c: np.zeros(0, np.int64) for c in ("head", "whole", "text", "at", "windows")}
    begins = np.arange(len(hashes) - head + 1)
    heads = span_hashes(hashes, begins, begins + head)
    place, begin, windows = np.unique(leftmost_minima(heads, span)[starts], return_index=True, return_counts=True)
    begin = starts[begin]
    text = np.searchsorted(first, begin, "right") - 1
    whole = span_hashes(hashes, begin, begin + windows + min_words - 1)
    return {"head": heads[place].view(np.int64), "whole": whole.view(np.int64), "text": text, "at": begin - first[text], "windows": windows}


def compare_neighbours(head: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted suffixes: whether each is repeated as a whole, is the first of its equals, and has to be extended.

    Of equal suffixes, the first one stands for all. It is extended if a neighbour begins with the same
    head but goes on differently, or if more neighbours may follow beyond either end of the arrays.
    """
    begins = np.flatnonzero(np.r_[True, (head[1:] != head[:-1]) | (whole[1:] != whole[:-1])])
    sizes = np.diff(np.r_[begins, len(head)])
    related = head[begins[1:]] == head[begins[:-1]]
    extend = np.r_[True, related] | np.r_[related, True]
    is_first = np.zeros(len(head), bool)
    is_first[begins] = True
    return np.repeat(sizes > 1, sizes), is_first, is_first & np.repeat(extend, sizes)


def joined_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans (end exclusive) without overlaps; those that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[np.ones(min(1, len(starts)), bool), starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[new[1:], np.ones(min(1, len(starts)), bool)]]


def _placed(batch: pa.RecordBatch, text: np.ndarray) -> dict[str, pa.Array]:
    return {c: batch.column(c).take(pa.array(text)) for c in ("doc_id", "copy")}


def _sorted_suffixes(texts: DataFrame, min_words: int) -> DataFrame:
    """Suffixes with a neighbour that begins alike, with the marks of ``compare_neighbours``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = suffixes(batch.column("text"), min_words)
            yield pa.record_batch({"head": found["head"], "whole": found["whole"], **_placed(batch, found["text"]),
                                   "at": found["at"].astype(np.int32), "windows": found["windows"].astype(np.int16)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                again, first, extend = compare_neighbours(*(batch.column(c).to_numpy() for c in ("head", "whole")))
                marks = {"again": pa.array(again), "first": pa.array(first), "extend": pa.array(extend)}
                kept = {c: batch.column(c) for c in ("doc_id", "copy", "at", "windows")}
                yield pa.record_batch(kept | marks).filter(pa.array(again | extend))

    found = materialize(texts.mapInArrow(find, f"head long, whole long, {PLACE}, windows short"), "suffixes")
    order = ["head", "whole", F.asc_nulls_last("doc_id"), "copy", "at"]
    ordered = found.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ordered.mapInArrow(compare, f"{PLACE}, windows short, again boolean, first boolean, extend boolean"), "neighbours")


def _extended(texts: DataFrame, places: DataFrame, min_words: int) -> DataFrame:
    """Every window around the suffixes in ``places`` that stands in another place too, and whether it is the first."""
    lists = places.groupBy(F.col("doc_id").alias("of"), F.col("copy").alias("of_copy")).agg(
        F.collect_set(F.struct("at", "windows", "again")).alias("places"))
    here = texts["doc_id"].eqNullSafe(lists["of"]) & (texts["copy"] == lists["of_copy"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, first = hashed_words(batch.column("text"))
            lists = batch.column("places")
            text = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            at, count, again = (column.to_numpy(zero_copy_only=False) for column in lists.flatten().flatten())
            each = np.repeat(np.arange(len(at)), count)
            at = at[each] + np.arange(len(each)) - np.repeat(np.cumsum(count, dtype=np.int64) - count, count)
            text, again = text[each], again[each]
            inside = first[text] + at + min_words <= first[text + 1]  # Rows that share an id may be shorter.
            text, at, again = text[inside], at[inside], again[inside]
            found = span_hashes(hashes, first[text] + at, first[text] + at + min_words)
            yield pa.record_batch({"hash": found.view(np.int64), **_placed(batch, text), "at": at.astype(np.int32), "again": pa.array(again)})

    found = materialize(texts.join(lists, here).select("doc_id", "copy", "text", "places").mapInArrow(
        windows, f"hash long, {PLACE}, again boolean"), "windows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy", "at")
    repeated = found.groupBy("hash").agg(F.min(place).alias("start"), F.count("*").alias("n"), F.max("again").alias("again")).where(
        "n > 1 or again").select("hash", "start")
    return found.join(repeated, "hash").select("doc_id", "copy", "at", F.lit(1).cast("short").alias("windows"), (place == F.col("start")).alias("stays"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``first_word``, ``last_word`` and ``n_words`` of each longest stretch made of repeated passages,
    and ``cut``: its parts (first and last word) to remove so that every passage stays in one place.

    A passage stays where the document id, then the position, is smallest, and no word of it is cut there. Rows that
    share an id cannot be told apart, so what stays in one of them stays in all. Rows without an id come last;
    each different text among them counts as a document of its own.

    Words are separated by ASCII blanks, counted from 0, and compared without regard to the case of A-Z. A
    passage within one document twice is a repeat, too, and so are repeated rows. Null, empty and shorter texts
    have none, and an empty table gives an empty result. A very long text costs memory in proportion to itself alone.
    """
    copy = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.lit(0)).cast("long")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), copy.alias("copy"), "text")
    found = _sorted_suffixes(texts, min_words)
    whole = found.where("again").select("doc_id", "copy", "at", "windows", F.expr("first and not extend").alias("stays"))
    spans = whole.union(_extended(texts, found.where("extend"), min_words)).groupBy("doc_id", "copy").agg(
        F.collect_set(F.struct("at", "windows", "stays")).alias("spans"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            at, count, stays = (column.to_numpy(zero_copy_only=False) for column in lists.flatten().flatten())
            # Positions of all documents on one line, far apart from each other.
            starts = (np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy())) << 40) + at
            ends = starts + count + min_words - 1
            first, end = joined_spans(starts, ends)
            kept, kept_end = joined_spans(starts[stays], ends[stays])
            cut, cut_end = np.sort(np.r_[first, kept_end]), np.sort(np.r_[kept, end])
            cut, cut_end = cut[cut < cut_end], cut_end[cut < cut_end]
            inside = (1 << 40) - 1
            parts = pa.StructArray.from_arrays([pa.array(cut & inside), pa.array((cut_end - 1) & inside)], fields=list(PART))
            offsets = pa.array(np.r_[np.searchsorted(cut, first), len(cut)].astype(np.int32))
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(first >> 40)), "first_word": first & inside,
                                   "last_word": (end - 1) & inside, "n_words": end - first,
                                   "cut": pa.ListArray.from_arrays(offsets, parts)})

    return spans.mapInArrow(passages, "doc_id long, first_word long, last_word long, n_words long, "
                                      "cut array<struct<first_word: long, last_word: long>>")


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that stand in the corpus more than once, per document, and what to cut of them."""
    return repeated_passages(corpus_table(spark, tables_dir, "documents"))
