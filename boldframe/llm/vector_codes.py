"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are scaled to integers, so every distance and mean is exact and does not depend on how rows are split over
tasks. Each part is learnt alone, by rounds of assigning and averaging. Rows are kept in groups; within a group the
points of a part are sorted along a Hilbert curve and cut into flat blocks, each with its bounding box and sum. In a
round, distances from an entry to a box rule out most entries for the whole block. A block left with one entry adds
its stored sum; only the others look at their points, against the few entries on their list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.llm.columns import corpus_table
from boldframe.session import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Scaled components below 2^26 keep squared distances of up to 2,048 components within 64 bits.
LARGEST = 2.0 ** 26 / SCALE
BLOCK_POINTS = 32
CURVE_BITS = 6
BROADCAST_LABELS = 100_000

# A group of rows. ``rows`` holds their other columns; the rest are arrays with one slice for each part of the vectors:
# the order along the curve, the points in blocks, and each block's box and sum.
ARRAYS = {"order": "<i4", "points": "<i4", "low": "<i4", "high": "<i4", "total": "<i8"}


def usable_vector(vector: Column, length: int) -> Column:
    """True for a vector of ``length`` finite components, none of them beyond ``LARGEST``."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == length) & fits, F.lit(False))


def hilbert_order(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The order of points (rows of integers) along a Hilbert curve through a grid of ``2^bits`` cells a side.

    Skilling's transform turns grid cells into bits of places on the curve, here for all points at once. Long points are
    placed by their first 64 components.
    """
    points = points[:, :64]
    bits = max(1, min(bits, 64 // points.shape[1]))
    low, high = points.min(axis=0), points.max(axis=0)
    cells = ((points - low) * (2 ** bits - 1) // np.maximum(high - low, 1)).T.astype(np.uint32)
    levels = [np.uint32(level) for level in range(bits - 1, -1, -1)]
    for level in levels[:-1]:
        below = (np.uint32(1) << level) - np.uint32(1)
        for axis in cells:
            is_set = (axis >> level & np.uint32(1)).astype(bool)
            swapped = np.where(is_set, np.uint32(0), (cells[0] ^ axis) & below)
            cells[0] ^= np.where(is_set, below, swapped)
            axis ^= swapped
    for before, axis in zip(cells, cells[1:]):
        axis ^= before
    flips = np.zeros(cells.shape[1], np.uint32)
    for level in levels[:-1]:
        flips ^= (cells[-1] >> level & np.uint32(1)) * ((np.uint32(1) << level) - np.uint32(1))
    place = np.zeros(cells.shape[1], np.uint64)
    for level in levels:
        for axis in cells ^ flips:
            place = place << np.uint64(1) | (axis >> level & np.uint32(1))
    return np.argsort(place, kind="stable")


def blocks_of(points: np.ndarray) -> dict[str, np.ndarray]:
    """Points of one part in flat blocks along the curve; the last block is filled up with copies of its last point."""
    order = hilbert_order(points)
    filled = np.append(order, np.repeat(order[-1:], -len(order) % BLOCK_POINTS))
    blocks = points[filled].reshape(-1, BLOCK_POINTS, points.shape[1])
    total = blocks.sum(axis=1)
    total[-1] -= (len(filled) - len(order)) * blocks[-1, -1]
    return {"order": order, "points": blocks, "low": blocks.min(axis=1), "high": blocks.max(axis=1), "total": total}


def listed_entries(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, the entries that may be nearest to a point inside: their distance from the box is no more than the
    farthest that any point of the box can lie from its best entry. Ties stay on the list."""
    under, over = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
    most = (np.maximum(-under, -over) ** 2).sum(axis=2)
    return least <= most.min(axis=1, keepdims=True)


def nearest_entries(points: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest listed entry for each point of each block (ties to the lower), and its squared distance."""
    nearest = np.zeros(points.shape[:2], np.uint8)
    distance = np.full(points.shape[:2], np.iinfo(np.int64).max)
    for number, entry in enumerate(entries):
        blocks = np.flatnonzero(listed[:, number])
        found = ((points[blocks] - entry) ** 2).sum(axis=2)
        is_nearer = found < distance[blocks]
        distance[blocks] = np.where(is_nearer, found, distance[blocks])
        nearest[blocks] = np.where(is_nearer, np.uint8(number), nearest[blocks])
    return nearest, distance


def entry_sums(n: int, part: dict[str, np.ndarray], entries: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the points nearest to it and, last, how many they are."""
    sums = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    sizes = np.full(len(part["low"]), BLOCK_POINTS)
    sizes[-1] -= -n % BLOCK_POINTS
    listed = listed_entries(part["low"], part["high"], entries)
    is_whole = listed.sum(axis=1) == 1
    np.add.at(sums, listed[is_whole].argmax(axis=1), np.column_stack([part["total"], sizes])[is_whole])
    points = part["points"][~is_whole]
    nearest, _ = nearest_entries(points, listed[~is_whole], entries)
    is_point = np.arange(BLOCK_POINTS) < sizes[~is_whole, None]
    for number in range(len(entries)):
        chosen = points[is_point & (nearest == number)]
        sums[number] += [*chosen.sum(axis=0), len(chosen)]
    return sums


def group_arrays(batch: pa.RecordBatch, row: int, length: int) -> list[dict[str, np.ndarray]]:
    """The arrays of a stored group, part by part, as 64-bit integers."""
    size = length // PARTS
    shapes = {"order": (PARTS, -1), "points": (PARTS, -1, BLOCK_POINTS, size)}
    arrays = {name: np.frombuffer(batch.column(name)[row].as_buffer(), kind).reshape(shapes.get(name, (PARTS, -1, size)))
              for name, kind in ARRAYS.items() if name in batch.schema.names}
    return [{name: array[part].astype(np.int64) for name, array in arrays.items()} for part in range(PARTS)]


def grouped_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """Usable vectors in groups of as many rows as come in one Arrow batch, written to the shared folder."""
    others = [F.col(f"`{c}`") for c in vectors.columns if c != "embedding"]
    kept = vectors.where(usable_vector(F.col("embedding"), length)).select(
        F.struct(*others).alias("rows"), F.col("embedding").cast("array<double>").alias("embedding"))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            scaled = np.floor(SCALE * batch.column("embedding").flatten().to_numpy()).astype(np.int64)
            parts = [blocks_of(part) for part in np.split(scaled.reshape(n, length), PARTS, axis=1)]
            arrays = [pa.array([np.stack([part[name] for part in parts]).astype(kind).tobytes()], pa.binary())
                      for name, kind in ARRAYS.items()]
            rows = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column("rows"))
            yield pa.record_batch([pa.array([n], pa.int32()), rows, *arrays], names=["n", "rows", *ARRAYS])

    row_type = kept.schema["rows"].dataType.simpleString()
    schema = f"n int, rows array<{row_type}>, " + ", ".join(f"`{name}` binary" for name in ARRAYS)
    return materialize(kept.mapInArrow(group, schema), "vector-groups")


def learnt_codebooks(groups: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` of assigning all points and averaging, from ``first`` on.

    Means are rounded down; an entry without points stays. The driver sees one sum for each entry.
    """
    books, size = first, first.shape[2]
    length = PARTS * size

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], size + 1), np.int64)
            for batch in batches:
                for row, n in enumerate(batch.column("n").to_pylist()):
                    for part, arrays in enumerate(group_arrays(batch, row, length)):
                        sums[part] += entry_sums(n, arrays, books[part])
            part, entry = np.indices(books.shape[:2])
            yield pa.record_batch([pa.array(part.ravel(), pa.int32()), pa.array(entry.ravel(), pa.int32()),
                                   pa.array(list(sums.reshape(-1, size + 1)), pa.list_(pa.int64()))],
                                  names=["part", "entry", "sums"])

        partial = groups.select("n", "points", "low", "high", "total").mapInArrow(add_up, "part int, entry int, sums array<long>")
        sums = partial.groupBy("part", "entry").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size + 1)]).alias("sums"))
        books = books.copy()
        for part, entry, (*total, count) in sums.collect():
            if count:
                books[part, entry] = np.array(total) // count
    return books


def encoded_vectors(groups: DataFrame, books: np.ndarray) -> DataFrame:
    """The columns of each grouped row with its ``code`` (two hex digits for each part) and ``error``, the sum of squared
    distances between its scaled parts and their entries."""
    length = PARTS * books.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n in enumerate(batch.column("n").to_pylist()):
                codes, error = np.zeros((n, PARTS), np.uint8), np.zeros(n, np.int64)
                for part, arrays in enumerate(group_arrays(batch, row, length)):
                    listed = listed_entries(arrays["low"], arrays["high"], books[part])
                    nearest, distance = nearest_entries(arrays["points"], listed, books[part])
                    codes[arrays["order"], part] = nearest.ravel()[:n]
                    error[arrays["order"]] += distance.ravel()[:n]
                digits = codes.tobytes().hex()
                width = 2 * PARTS
                yield pa.record_batch([batch.column("rows")[row].values, pa.array(
                    [digits[at:at + width] for at in range(0, n * width, width)], pa.string()), pa.array(error)],
                    names=["row", "code", "error"])

    row_type = groups.schema["rows"].dataType.elementType.simpleString()
    stored = groups.select("n", "rows", "order", "points", "low", "high")
    return stored.mapInArrow(encode, f"row {row_type}, code string, error long")


def restored_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with ``restored``: the vector that each code stands for, at the original scale."""
    entries = F.from_json(F.lit(str((books / SCALE).tolist())), "array<array<array<double>>>")
    numbers = [F.conv(F.substring("code", 2 * part + 1, 2), 16, 10).cast("int") for part in range(PARTS)]
    return codes.withColumn("restored", F.concat(*[F.get(F.get(entries, F.lit(part)), number)
                                                   for part, number in enumerate(numbers)]))


def vector_codes(vectors: DataFrame, length: int | None = None) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (see ``encoded_vectors``) and the codebooks that they refer to.

    Codebooks start from the ``ENTRIES`` vectors with the smallest ``vec_id`` (null last, then by components); with
    fewer vectors, they have as many entries as there are vectors. Null and empty vectors, and those with a component that
    is null, not finite, or beyond ``LARGEST``, take no part. Nor do vectors of another ``length``, if it is given; if it
    is not, all must have the same one. Repeated rows count each. Without any usable vector the result is empty.
    """
    if length is None:
        size = F.size("embedding")
        usable = vectors.where(usable_vector(F.col("embedding"), size) & (size > 0))
        least, most = usable.agg(F.min(size), F.max(size)).first()
        if least != most:
            raise ValueError(f"vectors have {least} to {most} components; give the length to use")
        length = least or PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components do not split into {PARTS} equal parts")
    groups = grouped_vectors(vectors, length)
    smallest = vectors.where(usable_vector(F.col("embedding"), length)).orderBy(
        F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(ENTRIES).collect()
    first = np.floor(SCALE * np.array([row.embedding for row in smallest], float)).astype(np.int64)
    books = first.reshape(len(smallest), PARTS, length // PARTS).transpose(1, 0, 2)
    books = learnt_codebooks(groups, books) if len(smallest) else books
    return encoded_vectors(groups, books), books


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors, the error of all vectors with the same label, and a digest of the codebooks."""
    found, books = vector_codes(corpus_table(spark, tables_dir, "embeddings"))
    codes = materialize(found.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    # A short list of labels is sent to all tasks; a long one is joined by a shuffle, where Spark splits common labels.
    by_label = F.broadcast(by_label) if by_label.count() <= BROADCAST_LABELS else by_label
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
