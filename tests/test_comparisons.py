"""Comparisons of scans by their connectivity, against versions that go through the pairs one by one."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boldframe.functions.entities import entity, file_name, integer_run
from boldframe.operators import connectivity
from boldframe.plans import comparisons, quality, signal
from tests.conftest import tables_dir

SCHEMA = "subject string, session string, run int, profile array<double>"


def _similarity(a, b):
    shared = [(x, y) for x, y in zip(a, b) if math.isfinite(x) and math.isfinite(y)]
    if len(shared) < 3 or any(len(set(side)) == 1 for side in zip(*shared)):
        return None
    return round(float(np.corrcoef(*zip(*shared))[0, 1]), 12)


def _closest(rows):
    found = {}
    for row in rows:
        others = [(other, _similarity(row[3], other[3])) for other in rows if other[:3] != row[:3]]
        same = [s for other, s in others if s is not None and other[0] == row[0]]
        foreign = sorted((-s, other[0]) for other, s in others if s is not None and other[0] != row[0])
        best = -foreign[0][0] if foreign else None
        found[row[:3]] = (max(same, default=None), best, foreign[0][1] if foreign else None,
                          bool(same and foreign and best > max(same)))
    return found


@pytest.mark.parametrize("block_values", [8_000_000, 200])
def test_closest_scans_match_all_pairs(spark, monkeypatch, block_values):
    monkeypatch.setattr(connectivity, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(6)
    heads = rng.normal(size=(5, 15))
    rows = []
    for i in range(40):
        profile = np.tanh(heads[i % 5] + rng.normal(scale=0.4, size=15))
        profile[rng.random(15) < 0.2] = np.nan
        rows.append((f"s{i % 5}", f"v{i}", i % 3, profile.tolist()))
    rows += [("s9", "copy", 1, rows[0][3]), ("s8", "copy", 1, rows[0][3]), ("s1", "flat", 1, [0.25] * 15),
             ("s1", "bare", 1, [math.nan] * 15), ("s2", "short", 1, rows[2][3][:6])]
    found = connectivity.closest_scans(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    expected = _closest(rows)
    assert len(found) == len(rows)
    for row in found:
        same, best, closest, suspect = expected[tuple(row[:3])]
        assert (row.same_best, row.other_best) == (pytest.approx(same, abs=2e-12), pytest.approx(best, abs=2e-12))
        assert (row.closest_subject, row.suspect) == (closest, suspect)


def _scan_values(spark, folder):
    """Correlations of each chosen parcel table by atlas and scan, from the rows of the connectivity job."""
    name = file_name("path")
    rows = signal.parcel_connectivity(spark, folder).select(
        "path", entity(name, "seg").alias("atlas"), entity(name, "sub").alias("subject"), entity(name, "ses").alias("session"),
        integer_run(entity(name, "run")).alias("run"), "parcel_a", "parcel_b", "r").where("run is not null").collect()
    chosen = {}
    for row in rows:
        chosen[row[1:5]] = max(chosen.get(row[1:5], ""), row.path)
    values = {}
    for row in rows:
        if chosen[row[1:5]] == row.path:
            values.setdefault(row[1:5], {})[row.parcel_b, row.parcel_a] = math.nan if row.r is None else row.r
    return values


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mislabelled_scans_of_a_study(spark, folder):
    values = _scan_values(spark, tables_dir(folder))
    rows = [(*key[1:], [pairs[pair] for pair in sorted(pairs)]) for key, pairs in values.items() if key[0] == "Coarse16"]
    found = comparisons.find_mislabelled_scans(spark, tables_dir(folder)).collect()
    expected = _closest(rows)
    assert {tuple(row[:3]): (row.closest_subject, row.suspect) for row in found} == {k: v[2:] for k, v in expected.items()}
    for row in found:
        assert list(row[3:5]) == [pytest.approx(value, abs=1e-9) for value in expected[tuple(row[:3])][:2]]


def test_motion_effect_of_a_study(spark):
    folder = tables_dir("sf0.1")
    name = file_name("path")
    tables = quality.parse_confound_tables(spark, folder).where("abs(framewise_displacement) < double('inf')").groupBy("path").agg(
        F.avg("framewise_displacement").alias("fd")).select("path", "fd", *[entity(name, e) for e in ("sub", "ses", "task")],
                                                            integer_run(entity(name, "run"))).collect()
    motion = {}
    for path, fd, subject, session, task, run in sorted(tables):
        if task == "rest":
            motion.setdefault((subject, session, run), fd)
    by_pair = {}
    for (atlas, *scan), pairs in _scan_values(spark, folder).items():
        for (b, a), r in pairs.items():
            by_pair.setdefault((atlas, a, b), []).append((r, motion.get(tuple(scan), math.nan)))
    found = {tuple(row[:3]): row[3:] for row in comparisons.motion_effect_on_connectivity(spark, folder).collect()}
    assert found.keys() == by_pair.keys()
    for key, both in by_pair.items():
        both = [pair for pair in both if all(map(math.isfinite, pair))]
        assert found[key][0] == len(both)
        assert found[key][1] == (pytest.approx(np.corrcoef(*zip(*both))[0, 1]) if len(both) > 2 else None)


def test_moments_do_not_depend_on_the_split(spark):
    rng = np.random.default_rng(3)
    rows = [("a" if i % 2 else "b", rng.normal(size=6 if i % 3 else 3).tolist(), None if i % 7 == 0 else float(rng.random()))
            for i in range(60)] + [("flat", [0.5, 0.1 * i, math.nan], float(i)) for i in range(5)] + [("few", [0.1, 0.2], 1.0)]
    table = spark.createDataFrame(rows, "atlas string, profile array<double>, measure double")
    results = []
    for parts, factor in itertools.product((1, 9), (1, 2)):
        doubled = table.withColumn("measure", F.col("measure") * factor).repartition(parts)
        found = {tuple(r[:3]): (r.n_scans, r.r) for r in connectivity.correlation_with_measure(doubled).collect()}
        results.append(found)
        assert found["flat", 1, 2] == (5, None) and found["flat", 1, 3] == (5, pytest.approx(1.0)) and found["flat", 2, 3] == (0, None)
        assert found["few", 1, 2] == (1, None)
    for found in results[1:]:
        assert {k: (n, pytest.approx(r)) for k, (n, r) in results[0].items()} == found


def test_similarities_are_held_for_few_scans_at_a_time(monkeypatch):
    rng = np.random.default_rng(9)
    scans = pd.DataFrame({"subject": [f"s{i % 40}" for i in range(2500)], "session": [f"v{i}" for i in range(2500)], "run": 1,
                          "profile": list(rng.integers(-3, 4, (2500, 4)).astype(float))})
    compared, shapes = connectivity.shared_correlations, []

    def watched(left, right):
        shapes.append((len(left), len(right)))
        return compared(left, right)

    monkeypatch.setattr(connectivity, "shared_correlations", watched)
    found = connectivity.best_matches(scans, scans)
    assert max(map(max, shapes)) <= 1024
    monkeypatch.setattr(connectivity, "SQUARE_SCANS", 2500)
    pd.testing.assert_frame_equal(found, connectivity.best_matches(scans, scans))
