"""Resampling a corpus towards a target text collection by importance weights.

Runs of words are counted in hashed buckets, once for the corpus and once for the target. A document's weight adds up
its buckets' gains, the logarithms of how much more common each is in the target. Random noise fixed by the document's
id turns the highest scores into a draw without replacement. The score of the last drawn document is found exactly
and without sorting all scores: tasks report medians of the scores still in question, and the median of these,
weighted by how many scores each stands for, splits them so that a known share drops out in every round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.llm.columns import corpus_table, lower_ascii
from boldframe.operators.ranking import with_ranks
from boldframe.session import materialize

BUCKETS = 10_000
LONGEST_RUN = 1
SEED = 2024
MIN_WORDS = 20
SHARE_PERCENT = 10
SCALE = 1000
FEW_KEYS = 10_000
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LARGEST = 2 ** 62


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_IN_WORDS), "")


def feature_buckets(words: Column, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> Column:
    """The bucket of every run of 1 to ``longest`` neighbouring words, repeats included."""
    # Each run is one of the runs before it and the word that follows; the last of those has none.
    runs = [words]
    for size in range(2, longest + 1):
        following = F.slice(words, size, F.size(words))
        runs.append(F.array_compact(F.zip_with(runs[-1], following, lambda run, word: F.concat(run, F.lit(" "), word))))
    features = F.concat(*runs)
    return F.transform(features, lambda feature: (F.crc32(feature.cast("binary")) % buckets).cast("int"))


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; the driver sees one number for each bucket."""
    found = texts.select(F.explode(feature_buckets(words_of(F.col("text")), longest, buckets)).alias("bucket"))
    counts = np.zeros(buckets, np.int64)
    for bucket, count in found.groupBy("bucket").count().collect():
        counts[bucket] = count
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """For each bucket, ``SCALE`` times the logarithm of its share of the target over its share of the corpus, rounded down.

    Every bucket counts one feature more than it has, so that none has a share of 0.
    """
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return [math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())]


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise fixed by the id, times ``SCALE`` and rounded down: the highest sums of weight and noise are a draw in
    proportion to the exponentials of the weights."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def scored_documents(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
                     seed: int = SEED) -> DataFrame:
    """Each row of ``docs`` as ``document`` with ``n_words``, ``n_features``, ``weight`` and ``score``."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    by_bucket = F.from_json(F.lit(str(gains)), "array<bigint>")
    document = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    split = docs.select(document.alias("document"), words_of(docs["text"]).alias("words"))
    found = split.select("document", F.size("words").cast("long").alias("n_words"),
                         feature_buckets(F.col("words"), longest, buckets).alias("features"))
    weight = F.aggregate("features", F.lit(0).cast("long"), lambda total, bucket: total + F.get(by_bucket, bucket))
    return found.select("document", "n_words", F.size("features").cast("long").alias("n_features"), weight.alias("weight")) \
        .withColumn("score", F.col("weight") + noise(F.col("document.doc_id"), seed))


@dataclass(frozen=True)
class Key:
    """A place in the order of draws: higher scores first (``low_score`` is the score's negative), then smaller ids."""

    low_score: int
    doc_id: int


FIRST, LAST = Key(-LARGEST, -LARGEST), Key(LARGEST, LARGEST)


def weighted_median(rows: np.ndarray) -> Key:
    """The first key, in order, at which the weights so far reach half of all; a row is (score, id, weight)."""
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    reached = np.cumsum(rows[:, 2])
    return Key(*rows[np.searchsorted(reached, reached[-1] / 2), :2].tolist())


def medians_by_side(keys: DataFrame, low: Key, high: Key, pivot: Key) -> np.ndarray:
    """Of the keys between ``low`` and ``high``: those before the pivot (side -1), equal to it (0), and after it (1).

    A row is (side, score, id, n): a task has ``n`` keys there, and their batches' medians have this weighted median.
    """
    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {-1: [], 0: [], 1: []}
        for batch in batches:
            own = np.column_stack([batch.column("low_score"), batch.column("doc_id"), np.ones(batch.num_rows, np.int64)])
            to_low, to_high, side = (np.where(own[:, 0] == key.low_score, np.sign(own[:, 1] - key.doc_id),
                                              np.sign(own[:, 0] - key.low_score)) for key in (low, high, pivot))
            for number, medians in found.items():
                chosen = own[(to_low > 0) & (to_high < 0) & (side == number)]
                if len(chosen):
                    middle = weighted_median(chosen)
                    medians.append((middle.low_score, middle.doc_id, len(chosen)))
        rows = []
        for number, medians in found.items():
            if medians:
                middle = weighted_median(np.array(medians))
                rows.append((number, middle.low_score, middle.doc_id, sum(n for *_, n in medians)))
        yield pa.record_batch([pa.array([row[i] for row in rows], pa.int64()) for i in range(4)],
                              names=["side", "low_score", "doc_id", "n"])

    open_keys = keys.where(F.col("low_score").between(low.low_score, high.low_score)).select("low_score", "doc_id")
    found = open_keys.mapInArrow(medians, "side long, low_score long, doc_id long, n long").collect()
    return np.array(found, np.int64).reshape(-1, 4)


def cutoff_key(keys: DataFrame, rank: int) -> Key:
    """The key at place ``rank`` (from 1) in ``keys`` (``low_score`` and ``doc_id``, both filled), exactly.

    Each round reads the keys once and goes on with the side of the pivot that holds the cutoff, until at most
    ``FEW_KEYS`` are left. An eighth of the keys at least falls away in every round, whatever their order.
    """
    low, high, pivot = FIRST, LAST, FIRST
    while True:
        rows = medians_by_side(keys, low, high, pivot)
        before, same, after = (rows[rows[:, 0] == side] for side in (-1, 0, 1))
        up_to_pivot = int(before[:, 3].sum() + same[:, 3].sum())
        if rank <= before[:, 3].sum():
            side, high = before, pivot
        elif rank <= up_to_pivot:
            return pivot
        else:
            side, low, rank = after, pivot, rank - up_to_pivot
        if not 1 <= rank <= side[:, 3].sum():
            raise ValueError("there is no such place")
        if side[:, 3].sum() <= FEW_KEYS:
            break
        pivot = weighted_median(side[:, 1:])
    left = keys.where(after_key(low) & ~after_key(high) & ~is_key(high))
    return Key(*sorted(tuple(row) for row in left.select("low_score", "doc_id").collect())[rank - 1])


def is_key(key: Key) -> Column:
    return (F.col("low_score") == key.low_score) & (F.col("doc_id") == key.doc_id)


def after_key(key: Key) -> Column:
    return (F.col("low_score") > key.low_score) | (F.col("low_score") == key.low_score) & (F.col("doc_id") > key.doc_id)


def draw(scored: DataFrame, percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``scored`` (``doc_id``, ``n_words``, ``score`` and any others) with ``rank``, filled for the drawn rows.

    Drawn are ``percent`` of the rows with ``min_words`` words or more, rounded down: those with the highest scores, ties
    to smaller ids and rows without an id last. Repeated rows are drawn one by one. An empty table gives an empty result.
    """
    names = scored.columns
    own = F.struct(*[F.col(f"`{name}`") for name in names]).alias("own")
    keyed = materialize(scored.select(own, (-F.col("score")).alias("low_score"), F.coalesce("doc_id", F.lit(LARGEST - 1)).alias(
        "doc_id"), (F.col("n_words") >= min_words).alias("is_long")), "scored-documents")
    n_drawn = keyed.where("is_long").count() * percent // 100
    if n_drawn:
        last = cutoff_key(keyed.where("is_long"), n_drawn)
        is_first = F.col("is_long") & ~after_key(last)
        first = with_ranks(keyed.where(is_first), "low_score", "doc_id")
        # Rows with the very same key as the last drawn one may exceed the number to draw.
        rank = F.when(F.col("rank") <= n_drawn, F.col("rank"))
        ranked = first.select("own", rank.alias("rank")).union(keyed.where(~is_first).select("own", F.lit(None).cast("long")))
    else:
        ranked = keyed.select("own", F.lit(None).cast("long").alias("rank"))
    return ranked.select("own.*", "rank")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document, drawn to resemble the benchmark texts."""
    docs, target = (corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    scored = scored_documents(docs.select("doc_id", "text"), target)
    return draw(scored.select("document.doc_id", "n_words", "n_features", "weight", "score")).select(
        "doc_id", "n_features", "weight", "score", "rank")
