"""Inputs that are large, badly scaled or laid out differently; all values are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from boldframe.operators.signal import fitted_residuals, pair_correlations
from boldframe.plans.files import list_image_dirs
from boldframe.sources.sidecars import parse_sidecars
from boldframe.sources.tables import STUDY_TABLES, Study, table_path
from boldframe.streaming.new_scans import parcellate_new_scans
from tests.conftest import tables_dir


def test_residuals_are_orthogonal_to_tiny_columns():
    rng = np.random.default_rng(4)
    x = np.column_stack([np.ones(80), rng.standard_normal((80, 6)) * [1e3, 1, 1e-3, 1e-6, 1e-9, 1e-12]])
    y = rng.standard_normal((80, 3))
    y[5, 1] = np.inf
    residuals = fitted_residuals(x, y, np.ones(80, bool))
    assert np.isnan(residuals[:, 1]).all()
    for column in x.T:
        assert np.abs(column @ residuals[:, [0, 2]]).max() < 1e-9 * np.linalg.norm(column)


def test_grid_comes_from_atlas_images_alone(spark, tmp_path):
    source = Study(spark, tables_dir("sf0.001"))
    headers = source.table("image_headers")
    scans = spark.range(50).selectExpr("concat('/study/anat/', id, '_T1w.nii.gz') as path", "array(12, 14, 10) as dims",
                                       "array(1D, 1D, 1D) as voxel_mm", "cast(null as double) as tr_seconds", "'f4' as datatype")
    headers.unionByName(scans).write.parquet(table_path(str(tmp_path), "image_headers"))
    assert Study(spark, str(tmp_path)).grid == source.grid
    scans.write.parquet(table_path(str(tmp_path / "none"), "image_headers"))
    with pytest.raises(ValueError, match="atlas_grid"):
        Study(spark, str(tmp_path / "none")).grid


def test_listing_in_part_files_streams_alike(spark, tmp_path):
    folder = tables_dir("sf0.001")
    for name in STUDY_TABLES:
        table = spark.read.parquet(table_path(folder, name))
        (table.repartition(3) if name == "dataset_files" else table.coalesce(1)).write.parquet(table_path(str(tmp_path), name))
    assert sorted(parcellate_new_scans(spark, str(tmp_path)).collect(), key=repr) == sorted(
        parcellate_new_scans(spark, folder).collect(), key=repr)


def test_sidecars_hold_one_json_value_and_keep_references_whole(spark):
    bodies = {
        "plain": '\ufeff {"Name": "x", "ReferencesAndLinks": "[1] Smith 2001"}', "list": '{"ReferencesAndLinks": ["a", "b"]}',
        "array": "[1, 2]", "trailing": '{"Name": "x"} more', "two": '{"Name": "x"}, {"Name": "y"}', "quotes": "{'Name': 'x'}",
        "closed": '{"Name": "x"}}', "empty": "", "absent": None}
    rows = {r.path: r for r in parse_sidecars(spark.createDataFrame(list(bodies.items()), "path string, body string")).collect()}
    assert {path for path, row in rows.items() if row.status == "ok"} == {"plain", "list", "array"}
    assert rows["plain"].references == ["[1] Smith 2001"] and rows["list"].references == ["a", "b"]
    assert rows["array"].name is None and rows["trailing"].name is None


def test_fully_censored_series_keep_their_pairs(spark):
    rows = [(path, t, parcel, float(t * parcel + t % 2), path == "none" or t == 3) for path in ("none", "some")
            for t in range(5) for parcel in (1, 2)]
    found = pair_correlations(spark.createDataFrame(rows, "path string, t int, parcel int, value double, censored boolean"), ["path"])
    r = {row.path: row.r for row in found.collect()}
    kept = np.array([0, 1, 2, 4])
    assert r["none"] is None
    assert r["some"] == pytest.approx(np.corrcoef(kept + kept % 2, 2 * kept + kept % 2)[0, 1])


def test_another_study_in_the_listing_changes_nothing(spark, tmp_path):
    listing = Study(spark, tables_dir("sf0.001")).table("dataset_files")
    other = listing.withColumn("path", F.regexp_replace("path", "^/archive/study01/", "/archive/other/"))
    listing.union(other).union(other).write.parquet(table_path(str(tmp_path), "dataset_files"))
    assert sorted(list_image_dirs(spark, str(tmp_path)).collect()) == sorted(list_image_dirs(spark, tables_dir("sf0.001")).collect())
