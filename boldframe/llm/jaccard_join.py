"""N-gram Jaccard join: links between texts whose sets of word shingles overlap by three quarters or more.

Two linked sets share a shingle among their first quarter in any common order, so sets meet in tiles of one
such shingle and one band of sizes. Common shingles come last in the order and hardly ever open a tile. Of all
tiles with the same sets, such as a common passage makes, one is enough. In a tile, small bitmaps of the sets
are compared first: bits that differ bound the overlap from above. Only pairs that pass are compared exactly,
by intersecting their sorted arrays.

Groups of copies never become all pairs. Equal sets are one node. Each set is first linked with its likeliest
neighbour; after that, only sets of different components are still paired, and no link between them is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boldframe.llm.batches import send_small_batches, text_slices
from boldframe.llm.columns import corpus_table
from boldframe.llm.components import components
from boldframe.llm.word_hashes import hashed_words, mixed, span_hashes
from boldframe.session import materialize

SHINGLE_WORDS = 5
COMMON_SHINGLES = 1 << 17
COUNTED_SLICES = 32
# Text hashed at once: the running sums take some fifty times as much memory.
HASHED_BYTES = 512 << 10
BROADCAST_SETS = 2_000_000
TILE_SETS = 2_000
TILE_ROWS = 20_000
COMPARED_WORDS = 1 << 20
# Likely neighbours share at least one in so many of a set's shingles among their first ones.
LIKELY_PART = 28
# Bitmaps in tiles, and pairs compared exactly, that one pass shuffles for each document.
PASS_BITMAPS = 5
PASS_PAIRS = 0.12
# Even a small table gets so much into one pass.
LEAST_BITMAPS = 500_000
LEAST_PAIRS = 20_000


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text with fewer words has one shingle of all of them."""
    hashes, first = hashed_words(texts)
    size = np.diff(first)
    starts = np.arange(len(hashes))
    last = np.repeat(first[1:], size)
    short = np.repeat(size < words, size)
    kept = np.where(short, starts == np.repeat(first[:-1], size), starts + words <= last)
    starts, ends = starts[kept], np.minimum(starts + words, last)[kept]
    shingles = span_hashes(hashes, starts, ends)
    borders = np.searchsorted(starts, first)
    return [np.unique(shingles[a:b]) for a, b in zip(borders[:-1], borders[1:])]


def set_hash(shingles: np.ndarray) -> int:
    """One number for equal sets."""
    return int(mixed(np.sum(mixed(shingles), dtype=np.uint64)[None] + np.uint64(len(shingles))).view(np.int64)[0])


def signature_bits(size: int) -> int:
    """Bits in the bitmap of a set: at least two for each shingle."""
    return max(64, 2 << (size - 1).bit_length())


def signature(shingles: np.ndarray, bits: int) -> bytes:
    """A bitmap in which a bit is set if an odd number of shingles falls on it."""
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def narrow_signature(shingles: np.ndarray) -> bytes | None:
    """The bitmap to compare with smaller sets that have narrower ones, if any of them can be similar enough."""
    bits = signature_bits(len(shingles))
    return signature(shingles, bits // 2) if bits > 64 and 3 * len(shingles) <= bits else None


def fewest_apart(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of the bitmaps in rows ``a`` and ``b``: at least so many shingles are in only one of the two sets."""
    step = max(1, COMPARED_WORDS // max(1, bits.shape[1]))
    parts = [np.bitwise_count(bits[a[k:k + step]] ^ bits[b[k:k + step]]).sum(axis=1, dtype=np.int64) for k in range(0, len(a), step)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def close_rows(tile: np.ndarray, size: np.ndarray, bits: np.ndarray, allowed, best_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one tile whose sizes and bitmaps leave a similarity of 3/4 possible, and that are ``allowed``.

    Rows are sorted by tile and size. Each row meets the next one, then the one after it and so on, all rows at
    once; a row is done when its tile ends or the sizes differ too much. With ``best_only``, each row keeps its closest partner.
    """
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    fewest, partner = np.full(len(tile), np.iinfo(np.int64).max), np.full(len(tile), -1)
    rows, distance = np.arange(len(tile)), 0
    while len(rows):
        distance += 1
        rows = rows[rows + distance < len(tile)]
        rows = rows[(tile[rows + distance] == tile[rows]) & (3 * size[rows + distance] <= 4 * size[rows])]
        a = rows[allowed(rows, rows + distance)]
        b = a + distance
        apart = fewest_apart(bits, a, b)
        # A similarity of 3/4 leaves at most a seventh of both sizes on one side only.
        close = 7 * apart <= size[a] + size[b]
        if best_only:
            close &= apart < fewest[a]
            fewest[a[close]], partner[a[close]] = apart[close], b[close]
        else:
            first.append(a[close])
            second.append(b[close])
    if best_only:
        found = np.flatnonzero(partner >= 0)
        return found, partner[found]
    return np.concatenate(first), np.concatenate(second)


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 75 * (len(a) + len(b) - shared)


def common_shingles(docs: DataFrame, limit: int = COMMON_SHINGLES) -> np.ndarray:
    """The most common shingles, rarest first. They only set the order of shingles, so a bounded list is enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []
        for i, batch in enumerate(text_slices(batches, max_bytes=HASHED_BYTES), 1):
            sets += shingle_sets(batch.column(0))
            if i % COUNTED_SLICES == 0:
                yield repeated(sets)
                sets = []
        if sets:
            yield repeated(sets)

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts > 2
        return pa.record_batch({"shingle": shingles[often].view(np.int64), "n": counts[often]})

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(limit).select("shingle").toPandas()
    return top["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def _sets(docs: DataFrame) -> DataFrame:
    """One row per document: its id, number of shingles, set and bitmaps."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=HASHED_BYTES):
            sets = shingle_sets(batch.column("text"))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set": pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
                "bits": pa.array([signature(s, signature_bits(len(s))) if len(s) else None for s in sets], pa.binary()),
                "narrow": pa.array([narrow_signature(s) if len(s) else None for s in sets], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set long, bits binary, narrow binary")


def _tiles(docs: DataFrame, common) -> DataFrame:
    """Each set under every shingle that any linked set may share with it first."""

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = common.value
        order = np.argsort(last)
        ranked = last[order]
        for batch in text_slices(batches, max_bytes=HASHED_BYTES):
            heads, names, sizes = [np.zeros(0, np.uint64)], [], []
            seen = set()
            for shingles in shingle_sets(batch.column(0)):
                name = set_hash(shingles)
                if not len(shingles) or name in seen:
                    continue
                seen.add(name)
                count = len(shingles) - -(-3 * len(shingles) // 4) + 1
                if len(ranked):
                    at = np.minimum(np.searchsorted(ranked, shingles), len(ranked) - 1)
                    often = ranked[at] == shingles
                    rare = shingles[~often]
                    head = rare[:count]
                    if len(head) < count:
                        head = np.concatenate([head, last[np.sort(order[at[often]])[:count - len(head)]]])
                else:
                    head = shingles[:count]
                heads.append(head)
                names.append(name)
                sizes.append(len(shingles))
            counts = [len(head) for head in heads[1:]]
            yield pa.record_batch({"shingle": np.concatenate(heads).view(np.int64),
                                   "set": np.repeat(np.array(names, np.int64), counts),
                                   "size": np.repeat(np.array(sizes, np.int32), counts)})

    return docs.select("text").mapInArrow(first_shingles, "shingle long, set long, size int")


def _shared_shingles(first: DataFrame) -> DataFrame:
    """Sets under the shingles that they share with a set of similar size, and the next smaller such set (``before``).

    The sets next to one in the order of sizes are the nearest in size, so if these differ too much, all others do.
    """
    tile = Window.partitionBy("shingle").orderBy("size", "set")
    # Dealt by shingle, copies of a row meet and each tile is whole, in one shuffle.
    ordered = first.repartition("shingle").distinct().withColumns(
        {"smaller": F.lag(F.struct("set", "size")).over(tile), "larger": F.lead("size").over(tile)})
    before = F.when(F.col("smaller.size") >= 0.75 * F.col("size"), F.col("smaller.set"))
    return ordered.select("shingle", "set", "size", before.alias("before"), "larger").where(
        (F.col("size") >= 0.75 * F.col("larger")) | F.col("before").isNotNull()).drop("larger")


def _one_of_equal_tiles(shared: DataFrame) -> DataFrame:
    """``shared`` with one shingle for all those that the same sets share, such as the many of one common passage."""
    tiles = shared.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("set").alias("least"), F.bit_xor(F.xxhash64("set")).alias("all"))
    kept = tiles.groupBy("sets", "least", "all").agg(F.min("shingle").alias("shingle"))
    return shared.join(kept, "shingle", "left_semi").select("shingle", "set")


def in_passes(work: float, share: float, run: Callable[[int, int], DataFrame]) -> DataFrame:
    """All rows of ``run(i, passes)``, in so many passes that each does about ``share`` of ``work``.

    Each pass writes its rows before the next begins, so that only one holds shuffle files.
    """
    passes = max(1, math.ceil(work / share))
    return reduce(DataFrame.union, [materialize(run(i, passes), "pass") for i in range(passes)])


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that are linked, by exact intersection. One document stands for each set.

    Whole sets are shuffled for this, several times as many bytes as their texts, hence in passes.
    """
    named = sets.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    close = materialize(pairs.join(named.withColumnsRenamed({"set": "a", "doc_id": "doc_a"}), "a").join(
        named.withColumnsRenamed({"set": "b", "doc_id": "doc_b"}), "b"), "close-sets")

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=HASHED_BYTES):
            found = shingle_sets(batch.column("text"))
            yield pa.record_batch({"set": pa.array([set_hash(s) for s in found], pa.int64()),
                                   "shingles": pa.array([s.tobytes() for s in found], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "left"):
            same = [_linked(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
                    for a, b in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    count = close.count()

    def linked(i: int, passes: int) -> DataFrame:
        some = close.where(F.pmod(F.xxhash64("b"), F.lit(passes)) == i)
        wanted = some.select(F.col("doc_a").alias("doc_id")).union(some.select("doc_b")).distinct()
        wanted = F.broadcast(wanted) if count <= BROADCAST_SETS else wanted
        texts = docs.select("doc_id", "text").join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
        shingles = texts.select("text").mapInArrow(arrays, "set long, shingles binary").groupBy("set").agg(F.min("shingles").alias("shingles"))
        both = some.select("a", "b").join(shingles.withColumnsRenamed({"set": "a", "shingles": "left"}), "a").join(
            shingles.withColumnsRenamed({"set": "b", "shingles": "right"}), "b")
        return both.mapInArrow(compare, "a long, b long")

    return in_passes(count, max(LEAST_PAIRS, PASS_PAIRS * sets.count()), linked)


def _close_pairs(shared: DataFrame, roots: DataFrame, sets: DataFrame, best_only: bool) -> DataFrame:
    """Pairs of sets in different components that share a shingle and that their bitmaps do not rule out.

    With ``best_only``, each set comes with its closest partner in a tile alone.

    A tile holds the sets of one shingle and one bitmap width, and those somewhat larger, with a narrow bitmap.
    Very full tiles are cut into blocks, and every two blocks meet in a tile of their own. Pairs are compared
    inside a tile, and only those that pass become rows.
    """
    known = shared.select("shingle", "set").join(roots, F.col("set") == F.col("node"), "left").select(
        "shingle", "set", F.coalesce("root", "set").alias("root"))
    split = materialize(known.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("sets"),
        F.ceil(F.count("*") / TILE_SETS).cast("int").alias("blocks")).where("low < high"), "tile-sizes")
    total = split.agg(F.sum(F.col("sets") * F.col("blocks"))).first()[0] or 0
    bitmap = F.explode(F.filter(F.array(F.struct("bits", F.lit(True).alias("own")), F.struct(F.col("narrow").alias("bits"), F.lit(
        False).alias("own"))), lambda x: x["bits"].isNotNull()))
    bitmaps = sets.where("n_shingles > 0").groupBy("set").agg(F.min(F.struct("n_shingles", "bits", "narrow")).alias("one")).select(
        "set", F.col("one.n_shingles").alias("size"), "one.bits", "one.narrow")
    members = known.join(split.select("shingle", "blocks"), "shingle")
    members = members.withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(bitmaps, "set").select(
        "shingle", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block",
        "set", "root", "size", bitmap.alias("map")).select("*", "map.own", "map.bits", F.length("map.bits").alias("width")).drop("map")

    def compare(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_numpy() for c in ("width", "shingle", "first", "second", "size", "block", "set", "root", "own")}
        order = np.lexsort([columns[c] for c in ("size", "second", "first", "shingle", "width")])
        columns = {c: values[order] for c, values in columns.items()}
        new = np.any([np.diff(columns[c]) != 0 for c in ("width", "shingle", "first", "second")], axis=0)
        tile = np.cumsum(np.r_[False, new])
        bitmaps = table.column("bits").take(pa.array(order)).to_pylist()
        pairs = [np.zeros((0, 2), np.int64)]
        for width in np.unique(columns["width"]):
            start, end = np.searchsorted(columns["width"], [width, width + 1])
            size, block, name, root, own, apart = (c[start:end] for c in (
                *(columns[c] for c in ("size", "block", "set", "root", "own")), columns["first"] != columns["second"]))
            words = np.frombuffer(b"".join(bitmaps[start:end]), np.uint64).reshape(end - start, -1)

            def allowed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return (root[a] != root[b]) & (own[a] | own[b]) & (~apart[a] | (block[a] != block[b]))

            a, b = close_rows(tile[start:end], size, words, allowed, best_only)
            pairs.append(np.stack([np.minimum(name[a], name[b]), np.maximum(name[a], name[b])], axis=1))
        found = np.unique(np.concatenate(pairs), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    def close(i: int, passes: int) -> DataFrame:
        some = members.where(F.pmod(F.hash("shingle"), F.lit(passes)) == i)
        bucket = F.pmod(F.xxhash64("shingle", "width", "first", "second"), F.lit(max(1, total // passes // TILE_ROWS)))
        return some.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(compare, "a long, b long").distinct()

    return in_passes(total, max(LEAST_BITMAPS, PASS_BITMAPS * sets.count()), close).distinct()


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach, for each row of ``docs``.

    Texts without words (null and empty ones too) are linked with nothing. Repeated rows have equal sets and
    share a component. Rows without an id carry links like any other, but name a component only where no member
    has an id. Texts are hashed in slices, so a very long one costs memory in proportion to itself alone. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    send_small_batches(spark)
    common = spark.sparkContext.broadcast(common_shingles(docs))
    sets = materialize(_sets(docs), "shingle-sets")
    shared = materialize(_shared_shingles(_tiles(docs, common)), "shared-shingles")
    votes = shared.where("before is not null").groupBy(F.col("set").alias("a"), F.col("before").alias("b"), "size").count()
    # Linked sets of equal size share a tenth of it among their first shingles. Much less is only a common passage, and
    # whatever links are among those pairs, the complete step finds.
    likely = votes.where(F.col("count") * LIKELY_PART >= F.col("size")).groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    shared = materialize(_one_of_equal_tiles(shared), "tiles")
    links = _verified(likely, sets, docs)
    roots = materialize(components(links), "components")

    # Closest partners first: they join most groups of copies, so that few pairs are left for the complete step.
    for best_only in (True, False):
        links = links.union(_verified(_close_pairs(shared, roots, sets, best_only), sets, docs))
        roots = components(links)

    rows = sets.join(roots, F.col("set") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set").alias("root"))
    first = rows.where("root is not null").groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("first"))
    return rows.join(first, F.col("root") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return link_similar(corpus_table(spark, tables_dir, "documents"))
