"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from boldframe.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, rows string, n int"


def _plain_codes(rows):
    """Codes, errors and codebooks with Python integers, one part and one entry at a time."""
    kept = [row for row in rows if row[1] and all(x is not None and math.isfinite(x) for x in row[1])]
    kept.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    scaled = [[math.floor(Fraction(float(np.float32(x))) * 4096) for x in row[1]] for row in kept]
    size = len(scaled[0]) // 8
    parts = [[vector[p * size:(p + 1) * size] for vector in scaled] for p in range(8)]
    books = [part[:16] for part in parts]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(6):
        for p in range(8):
            near = [nearest(point, books[p])[1] for point in parts[p]]
            for i in set(near):
                chosen = [point for point, at in zip(parts[p], near) if at == i]
                books[p][i] = [sum(column) // len(chosen) for column in zip(*chosen)] if chosen else books[p][i]
    found = [[nearest(part[i], book) for part, book in zip(parts, books)] for i in range(len(kept))]
    return sorted(((row[0], "".join(f"{i:02x}" for _, i in near), sum(d for d, _ in near)) for row, near in zip(kept, found)),
                  key=repr), books


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: three clusters, copies, ties, and rows that cannot be used."""
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(3)]
    vectors = [[x + rng.gauss(0, 0.05) for x in rng.choice(centres)] for _ in range(300)]
    vectors += [vectors[0]] * 40 + [[0.0] * 16, [0.25] * 16, [-0.25] * 16]
    bad = [None, [], [None] + [0.1] * 15, [float("nan")] + [0.1] * 15, [float("inf")] + [0.1] * 15]
    return [(i, vector, None if i % 5 == 0 else i % 3, "x", i) for i, vector in enumerate(bad + vectors)] + [
        (None, vectors[1], 1, "y", 0), (7, vectors[2], None, "y", 0)]


def test_codes_match_the_plain_version(spark, rows):
    found, books = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(6))
    expected, plain_books = _plain_codes(rows)
    assert books.tolist() == plain_books
    assert sorted(((r.row.vec_id, r.code, r.error) for r in found.collect()), key=repr) == expected


def test_codes_restore_near_vectors(spark, rows):
    found, books = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA))
    originals = {row[4]: row[1] for row in rows if row[3] == "x"}
    for row in vector_codes.restored_vectors(found, books).where("row.rows = 'x'").collect():
        distance = sum((4096 * (a - b)) ** 2 for a, b in zip(row.restored, originals[row.row.n]))
        assert distance <= 4 * row.error + 64


def test_result_table(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.coded_embeddings(spark, str(tmp_path)).collect()
    labels = {(row[0], row[4]): row[2] for row in rows}
    expected, books = _plain_codes(rows)
    assert sorted(((r.vec_id, r.code, r.error) for r in found), key=repr) == expected
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in found} == {digest}
    assert sum({r.label_error for r in found}) == sum(r.error for r in found)
    assert len({r.label_error for r in found}) == len(set(labels.values()))


def test_few_and_no_vectors(spark):
    some = spark.createDataFrame([(3, [0.5] * 8), (1, [0.25] * 8)], "vec_id long, embedding array<double>")
    found, books = vector_codes.vector_codes(some)
    assert {r.row.vec_id: (r.code, r.error) for r in found.collect()} == {1: ("00" * 8, 0), 3: ("01" * 8, 0)}
    assert books.shape == (8, 2, 1)
    assert vector_codes.vector_codes(some.where("vec_id > 5"))[0].count() == 0


def test_lengths(spark):
    mixed = spark.createDataFrame([(1, [0.5] * 8), (2, [0.5] * 16)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="8 to 16"):
        vector_codes.vector_codes(mixed)
    assert [r.row.vec_id for r in vector_codes.vector_codes(mixed, length=16)[0].collect()] == [2]


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    cells = np.indices((8, 8, 8)).reshape(3, -1).T.astype(np.int64)
    ordered = cells[vector_codes.hilbert_order(cells, bits=3)]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()
