"""Small hand-made inputs with known answers: parcel means, atlas checks, quality rules, series rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from boldframe.operators import cohort, parcels, quality
from boldframe.sources import tsv

NAN, INF = float("nan"), float("inf")


def test_parcel_means_skip_nan_keep_infinity(spark):
    # A 1 x 2 x 3 grid with atlas labels 0,1,1,2,2,3 in voxel order and three frames.
    grid = (1, 2, 3)
    labels = [0, 1, 1, 2, 2, 3]
    frames = [[99, 1, 3, 10, 20, 5], [99, NAN, 4, NAN, NAN, 0], [99, INF, 1, INF, -INF, -2]]
    voxels = spark.createDataFrame(
        [("scan", t, v, float(x)) for t, row in enumerate(frames) for v, x in enumerate(row)],
        "path string, t int, voxel int, value double")
    atlas = spark.createDataFrame([("toy", v, float(lab)) for v, lab in enumerate(labels)],
                                  "atlas string, voxel int, label double")
    headers = spark.createDataFrame([("scan", [1, 2, 3, 3])], "path string, dims array<int>")
    got = {(r.t, r.parcel): r.value for r in parcels.parcellate(voxels, headers, atlas, "toy", grid).collect()}
    assert got == {(0, 1): 2.0, (0, 2): 15.0, (0, 3): 5.0, (1, 1): 4.0, (1, 2): 0.0, (1, 3): 0.0,
                   (2, 1): INF, (2, 2): 0.0, (2, 3): -2.0}


def test_truncated_and_off_grid_images_are_rejected(spark):
    grid = (1, 2, 3)
    atlas = spark.createDataFrame([("toy", v, float(v % 2)) for v in range(6)], "atlas string, voxel int, label double")
    rows = [("full", t, v, 1.0) for t in range(2) for v in range(6)]
    rows += [("short", 0, v, 1.0) for v in range(6)] + [("short", 1, v, 1.0) for v in range(5)]
    rows += [("wide", t, v, 1.0) for t in range(2) for v in range(6)]
    voxels = spark.createDataFrame(rows, "path string, t int, voxel int, value double")
    headers = spark.createDataFrame([("full", [1, 2, 3, 2]), ("short", [1, 2, 3, 2]), ("wide", [1, 2, 4, 2]),
                                     ("empty", [1, 2, 3, 2])], "path string, dims array<int>")
    means, status = parcels.parcellate(voxels, headers, atlas, "toy", grid, with_status=True)
    assert {r.path for r in means.collect()} == {"full"}
    assert {r.path: r.status for r in status.collect()} == {
        "full": "ok", "short": "truncated", "wide": "off_grid", "empty": "no_data"}


@pytest.mark.parametrize("labels,valid,n_parcels", [
    ([0, 1, 2], True, 2), ([1, 2], False, None), ([0, 1, 3], False, None), ([0, 1.5, 2], False, None)])
def test_atlas_labels_must_be_zero_to_p(spark, labels, valid, n_parcels):
    atlas = spark.createDataFrame([("a", i, float(x)) for i, x in enumerate(labels)],
                                  "atlas string, voxel int, label double")
    row = parcels.validate_atlases(atlas).first()
    assert (row.valid, row.n_parcels, row.n_labels) == (valid, n_parcels, len(labels))
    if not valid:
        with pytest.raises(ValueError):
            parcels.require_valid_atlases(atlas, ["a"])


def _lines(spark, tables: dict[str, list[str]]):
    rows = [(path, i, line) for path, lines in tables.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_motion_rule_counts_missing_frames(spark):
    tables = {
        "a": ["framewise_displacement\tdvars", "n/a\tn/a", "0.6\t10", "0.1\t60", "0.1\t10"],
        "b": ["dvars\tframewise_displacement", "n/a\tn/a", "10\t0.6", "60\t0.1", "60\t0.6"],
        "c": ["framewise_displacement\tdvars", "0.5\t50", "0.5\t50\r"],
        "d": ["framewise_displacement\tdvars", "n/a\tn/a", "n/a\tn/a"],
        "e_header": ["framewise_displacement\tdvars"],
        "e_no_dvars": ["framewise_displacement", "0.1"],
    }
    lines = _lines(spark, tables)
    status = tsv.table_status(lines, ("framewise_displacement", "dvars"))
    frames = tsv.named_frames(lines, ("framewise_displacement", "dvars"))
    stats = quality.motion_table_stats(frames, status, 0.5, 50.0)
    scans = spark.createDataFrame([(k, k) for k in [*tables, "e_no_file"]], "scan string, qc_path string")
    scans = scans.withColumn("qc_path", F.when(F.col("qc_path") != "e_no_file", F.col("qc_path")))
    got = {r.scan: (r.n_bad, r.n_frames, r.passed, r.reason) for r in quality.motion_verdicts(scans, stats).collect()}
    assert got == {
        "a": (2, 4, True, "ok"), "b": (3, 4, False, "too_many_bad_frames"), "c": (0, 2, True, "ok"),
        "d": (0, 2, True, "ok"), "e_header": (None, None, False, "empty_table"),
        "e_no_dvars": (None, None, False, "missing_column"), "e_no_file": (None, None, False, "no_qc_file")}


def test_outlier_rule_skips_missing_frames(spark):
    tables = {"kept": ["framewise_displacement", "0", "1", "0", "1"],
              "dropped": ["framewise_displacement", "n/a", "1", "1", "0"],
              "undefined": ["framewise_displacement", "n/a", "n/a"]}
    shares = quality.outlier_share(tsv.named_frames(_lines(spark, tables), ("framewise_displacement",)))
    scans = spark.createDataFrame([(k, k) for k in tables], "scan string, qc_path string")
    got = {r.scan: (r.outlier_share, r.passed) for r in quality.outlier_verdicts(scans, shares).collect()}
    assert got["kept"] == (0.5, True)
    assert math.isclose(got["dropped"][0], 2 / 3) and not got["dropped"][1]
    assert got["undefined"] == (None, False)


def test_subject_range_is_text_order(spark):
    available = spark.createDataFrame([("1",), ("10",), ("2",), ("3",)], "label string")
    got = [(r.subject, r.rank) for r in cohort.select_range(available, "1", "2").orderBy("rank").collect()]
    assert got == [("1", 1), ("10", 2), ("2", 3)]
    with pytest.raises(cohort.SelectionError):
        cohort.select_range(available, "2", "10")
    with pytest.raises(cohort.SelectionError):
        cohort.select_range(available, "1", "4")


def test_templates_rebuild_conforming_names_only(spark):
    from boldframe.functions.templates import DERIVATIVE_TEMPLATES, first_match
    from boldframe.sources import catalog

    # Made-up listing rows: two names that follow the conventions and one that does not.
    root = "/study/derivatives/preproc"
    paths = [f"{root}/sub-01/ses-bl/func/sub-01_ses-bl_task-rest_run-001_space-MNI152NLin6Asym_res-2_desc-preproc_bold.nii.gz",
             f"{root}/sub-01/ses-bl/func/sub-01_ses-bl_task-rest_run-001_desc-confounds_timeseries.tsv",
             f"{root}/sub-01/ses-bl/func/sub-01_ses-bl_run-001_desc-confounds_timeseries.tsv"]
    listing = spark.createDataFrame([(p, 1, None) for p in paths], "path string, size_bytes bigint, modified_at timestamp")
    name, built = first_match(DERIVATIVE_TEMPLATES)
    rows = catalog.catalog(listing).select("path", name.alias("template"), built.alias("built")).collect()
    got = {r.path.rsplit("/", 1)[1]: (r.template, r.built and f"{root}/{r.built}" == r.path) for r in rows}
    assert got[paths[0].rsplit("/", 1)[1]] == ("image", True)
    assert got[paths[1].rsplit("/", 1)[1]] == ("frame_table", True)
    assert got[paths[2].rsplit("/", 1)[1]][1] in (None, False)


def test_voxel_index_and_position_are_inverse(spark):
    from boldframe.functions.keys import voxel_index, voxel_position

    grid = (6, 7, 5)
    df = spark.range(210).select(F.col("id").cast("int").alias("voxel"))
    i, j, k = voxel_position("voxel", grid)
    back = df.select("voxel", voxel_index(i, j, k, grid).alias("again"), i.alias("i"), j.alias("j"), k.alias("k"))
    rows = back.collect()
    assert all(r.voxel == r.again for r in rows)
    assert {(r.i, r.j, r.k) for r in rows} == {(a, b, c) for a in range(6) for b in range(7) for c in range(5)}


def test_strict_batch_modes_refuse_unknown_and_processed_subjects(spark):
    requested = spark.createDataFrame([("a",), ("b",), ("zz",)], "subject string")
    available = spark.createDataFrame([("a",), ("b",)], "label string")
    existing = spark.createDataFrame([("b",)], "label string")
    with pytest.raises(cohort.SelectionError, match="1 requested subjects"):
        cohort.select_requested(requested, available, "error")
    with pytest.raises(cohort.SelectionError, match="2 subjects"):
        cohort.preprocessing_batch(requested, available, existing, "error")
    got = {r.subject: r.status for r in cohort.preprocessing_batch(requested, available, existing, "skip").collect()}
    assert got == {"a": "queued", "b": "exists", "zz": "unknown"}
