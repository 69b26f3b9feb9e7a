"""Jobs that must not move or hold more than they need."""

from __future__ import annotations

import math
import re

from boldframe.operators import parcels
from boldframe.plans import collections, common, comparisons
from boldframe.sources import collections as stored_collections
from tests.conftest import tables_dir


def test_coverage_does_not_shuffle_voxel_rows(spark, monkeypatch):
    atlas = spark.createDataFrame([("A", v, float(label)) for v, label in enumerate((0, 1, 1, 2))], "atlas string, voxel int, label double")
    headers = spark.createDataFrame([("one", [1, 2, 2, 3]), ("two", [1, 2, 2, 3])], "path string, dims array<int>")
    missing = {("one", 1, 1): math.nan, ("two", 0, 0): math.inf, ("two", 2, 3): math.nan}
    rows = [(path, t, v, missing.get((path, t, v), 10.0 * v + t)) for path in ("one", "two") for t in range(3) for v in range(4)]
    voxels = spark.createDataFrame(rows, "path string, t int, voxel int, value double")
    plans, stored = [], type(voxels).checkpoint

    def checkpoint(self, eager=True):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return stored(self, eager)

    monkeypatch.setattr(type(voxels), "checkpoint", checkpoint)
    found = {(r.path, r.t, r.parcel): (r.coverage, r.value)
             for r in parcels.parcellate_with_coverage(voxels, headers, atlas, "A", (1, 2, 2)).collect()}
    assert plans and not re.search(r"hashpartitioning\(image_id#\d+L, voxel", "".join(plans))
    assert found == {(path, t, parcel): value for t in range(3) for path, parcel, value in (
        ("one", 1, (0.5, 20.0 + t)), ("one", 2, (1.0, 30.0 + t)), ("two", 1, (1.0, 15.0 + t)), ("two", 2, (0.0, None)))}


def test_outlier_tables_are_parsed_once_for_both_denoised_products(spark, monkeypatch):
    plans = []

    def noted(write):
        def wrapper(rows, *args, **kwargs):
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
            return write(rows, *args, **kwargs)
        return wrapper

    monkeypatch.setattr(collections, "materialize", noted(collections.materialize))
    monkeypatch.setattr(stored_collections, "write_collection", noted(stored_collections.write_collection))
    collections.collect_denoised_run(common.open_study(spark, tables_dir("sf0.01")))
    assert sum("_outliers.tsv" in plan for plan in plans) == 1


def test_report_counts_each_scan_once_and_no_scan_without_a_full_key(spark):
    key = "subject string, session string, run int"
    rows = spark.createDataFrame([("a", "1", 1), ("a", "1", 1), ("b", "1", 1), ("c", None, 1)], key)
    passing = spark.createDataFrame([("a", "1", 1), ("a", "1", 1), ("c", None, 1), ("d", "1", 1)], key)
    assert [tuple(row) for row in collections._report("bold", rows, passing).collect()] == [("bold", 1, 3)]
    assert [tuple(row) for row in collections._report("bold", rows.limit(0), passing).collect()] == [("bold", 0, 0)]


def test_image_status_is_counted_once_from_the_partial_means(spark):
    atlas = spark.createDataFrame([("A", 0, 0.0), ("A", 1, 1.0)], "atlas string, voxel int, label double")
    headers = spark.createDataFrame([("whole", [1, 1, 2, 1]), ("cut", [1, 1, 2, 2]), ("none", [1, 1, 2, 1]), ("flat", None)],
                                    "path string, dims array<int>")
    voxels = spark.createDataFrame([("whole", 0, 0, 1.0), ("whole", 0, 1, None), ("cut", 0, 0, 1.0), ("cut", 0, 1, 2.0)],
                                   "path string, t int, voxel int, value double")
    means, integrity = parcels.parcellate(voxels, headers, atlas, "A", (1, 1, 2), with_status=True)
    assert "Aggregate" not in integrity._jdf.queryExecution().optimizedPlan().toString()
    assert {row.path: row.status for row in integrity.collect()} == {"whole": "ok", "cut": "truncated", "none": "no_data"}
    assert [tuple(row) for row in means.select("path", "t", "atlas", "parcel", "value").collect()] == [("whole", 0, "A", 1, 0.0)]


def test_profiles_are_grouped_without_the_path(spark, tmp_path):
    def table(run, space, *lines):
        return [(f"/d/sub-a_ses-1_task-rest{run}_space-{space}_seg-A_stat-mean_timeseries.tsv", n, line) for n, line in enumerate(lines)]

    rising, falling = ("p\tq", "1\t2", "2\t4", "3\t6"), ("p\tq", "1\t6", "2\t4", "3\t2")
    # Of two tables for one scan the greater path counts; a table without a run does not; one line is repeated, one is missing.
    rows = [*table("_run-1", "M", *falling), *table("_run-1", "N", *rising), *table("", "N", *falling),
            *table("_run-2", "M", *falling, None), table("_run-2", "M", *falling)[2], (None, 1, "1\t2")]
    spark.createDataFrame(rows, "path string, line_no int, line string").write.parquet(str(tmp_path / "tsv_lines.parquet"))
    profiles = comparisons.scan_profiles(common.open_study(spark, str(tmp_path)))
    assert {(row.atlas, row.run): [round(r, 9) for r in row.profile] for row in profiles.collect()} == {("A", 1): [1.0], ("A", 2): [-1.0]}
    assert not re.search(r"FlatMapGroupsInPandas \[path#", profiles._jdf.queryExecution().optimizedPlan().toString())
