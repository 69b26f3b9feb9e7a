"""Stored collections, the restartable cache, and the streaming parcellation."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boldframe.plans import collections, common
from boldframe.sources import collections as coll
from boldframe.streaming import new_scans
from tests.conftest import assert_same_rows, tables_dir


def _rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def test_collection_round_trip_keeps_text_keys(spark):
    rows = [("001", "bl", 1, 0, 1, 0.5, "Coarse16"), ("001", "m06", 2, 3, 2, float("inf"), "Fine32"),
            ("010", "bl", 1, 1, 1, -1.25, "Coarse16")]
    df = spark.createDataFrame(rows, coll.SCAN_COLLECTION)
    back = coll.stored(df, "round-trip", coll.SCAN_COLLECTION, ("subject", "session", "run", "t", "parcel"))
    assert back.schema == coll.SCAN_COLLECTION
    assert sorted(_rows(back, coll.SCAN_COLLECTION.fieldNames())) == sorted(rows)


def test_cache_refresh_reuses_unchanged_and_recomputes_changed(spark):
    study = common.open_study(spark, tables_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="cache-")
    columns = ["subject", "session", "run", "t", "parcel", "value"]
    first = collections.refresh_cache_run(study, root)
    scratch = collections.refresh_cache_run(study, root, no_cache=True)
    assert_same_rows(_rows(first.rows, columns), _rows(scratch.rows, columns))
    n_scans = first.recomputed.count()
    assert first.reused.count() == 0 and n_scans > 0

    second = collections.refresh_cache_run(study, root, first.path)
    assert second.reused.count() == n_scans and second.recomputed.count() == 0
    assert_same_rows(_rows(second.rows, columns), _rows(first.rows, columns))

    # A previous cache whose fingerprint of one scan is stale: that scan alone is recomputed.
    stale = os.path.join(root, "stale")
    shutil.copytree(first.path, stale)
    scans = spark.read.schema(coll.CACHE_SCANS).parquet(f"{first.path}/scans")
    victim = scans.orderBy("path").first()
    changed = scans.withColumn("modified_at", F.when(F.col("path") == victim.path, F.timestamp_seconds(F.lit(0)))
                               .otherwise(F.col("modified_at")))
    shutil.rmtree(os.path.join(stale, "scans"))
    changed.write.parquet(os.path.join(stale, "scans"))
    third = collections.refresh_cache_run(study, root, stale)
    assert third.recomputed.count() == 1 and third.reused.count() == n_scans - 1
    assert_same_rows(_rows(third.rows, columns), _rows(first.rows, columns))

    # The same atlas name with other labels: every scan is recomputed.
    relabelled = common.open_study(spark, tables_dir("sf0.01"))
    atlas = relabelled.table("atlas_voxels").withColumn("label", F.when(F.col("label") == 1, 2).when(
        F.col("label") == 2, 1).otherwise(F.col("label")))
    tables = relabelled.table
    relabelled.table = lambda name, *columns: (
        atlas.select(*columns) if name == "atlas_voxels" else tables(name, *columns))
    fifth = collections.refresh_cache_run(relabelled, root, first.path)
    assert fifth.reused.count() == 0

    # A run stopped after writing rows but before its fingerprints: nothing is trusted.
    stopped = os.path.join(root, "stopped")
    shutil.copytree(os.path.join(first.path, "rows"), os.path.join(stopped, "rows"))
    fourth = collections.refresh_cache_run(study, root, stopped)
    assert fourth.reused.count() == 0
    assert_same_rows(_rows(fourth.rows, columns), _rows(first.rows, columns))


def test_a_stopped_refresh_goes_on_where_it_was(spark, monkeypatch):
    study = common.open_study(spark, tables_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="cache-")
    whole = collections.refresh_cache_run(study, root)
    n_scans = whole.recomputed.count()
    series, calls = common.parcel_series, []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return series(*args, **kwargs)

    monkeypatch.setattr(common, "parcel_series", stopping)
    with pytest.raises(KeyboardInterrupt):
        collections.refresh_cache_run(study, os.path.join(root, "stopped"), chunk_scans=2)
    monkeypatch.setattr(common, "parcel_series", series)
    stopped, = os.listdir(os.path.join(root, "stopped"))
    after = collections.refresh_cache_run(study, root, os.path.join(root, "stopped", stopped), chunk_scans=2)
    assert (after.reused.count(), after.recomputed.count()) == (4, n_scans - 4)
    columns = coll.CACHE_ROWS.fieldNames()
    assert_same_rows(_rows(after.rows, columns), _rows(whole.rows, columns))


def test_a_changed_stored_value_is_noticed(spark):
    study = common.open_study(spark, tables_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="cache-")
    first = collections.refresh_cache_run(study, root)
    victim = first.rows.agg(F.min("path")).first()[0]
    spoilt = os.path.join(root, "spoilt")
    shutil.copytree(os.path.join(first.path, "scans"), os.path.join(spoilt, "scans"))
    is_victim = (F.col("path") == victim) & (F.col("t") == 0) & (F.col("parcel") == 1)
    coll.write_collection(first.rows.withColumn("value", F.when(is_victim, F.col("value") + 1).otherwise(F.col("value"))),
                          os.path.join(spoilt, "rows"))
    second = collections.refresh_cache_run(study, root, spoilt)
    assert second.recomputed.count() == 1
    columns = coll.CACHE_ROWS.fieldNames()
    assert_same_rows(_rows(second.rows, columns), _rows(first.rows, columns))


def test_one_changed_image_reads_its_own_voxels(spark):
    study = common.open_study(spark, tables_dir("sf0.01"))
    images = study.table("image_headers", "path").orderBy("path")
    voxels = study.table("voxel_values", "path", "t")

    def plan(paths):
        return common.near_paths(voxels, paths)._jdf.queryExecution().toString()

    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        one = images.limit(1)
        assert f"PushedFilters: [IsNotNull(path), EqualTo(path,{one.first().path})]" in plan(one)
        first, last = images.agg(F.min("path"), F.max("path")).first()
        assert f"GreaterThanOrEqual(path,{first}), LessThanOrEqual(path,{last})" in plan(images)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert common.near_paths(voxels, images.limit(0)).count() == 0


def test_reasons_and_counts_are_stored_beside_the_collections(spark):
    study = common.open_study(spark, tables_dir("sf0.01"))
    for run in (collections.collect_preprocessed_run(study), *collections.collect_denoised_run(study).values()):
        assert run.status.inputFiles() and run.report.inputFiles()
        (_, kept, total), = run.report.collect()
        scans = ["subject", "session", "run"]
        assert (kept, total) == tuple(rows.select(*scans).distinct().count() for rows in (run.filtered, run.unfiltered))
        assert run.status.where("stage = 'quality'").join(run.unfiltered.select(*scans).distinct(), scans).count() == total - kept


def _split_listing(folder: str, parts: int) -> str:
    table = pq.read_table(os.path.join(folder, "dataset_files.parquet"))
    out = tempfile.mkdtemp(prefix="listing-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def test_stream_adds_new_images_once_and_survives_a_replayed_batch(spark):
    folder = tables_dir("sf0.01")
    study = common.open_study(spark, folder)
    listing = _split_listing(folder, 3)
    targets = new_scans.StreamTargets(tempfile.mkdtemp(prefix="stream-"))
    new_scans.parcellate_new_scans_stream(study, listing, targets, max_files_per_trigger=1)
    columns = ["path", "t", "parcel", "value"]
    first = _rows(new_scans.read_stream_rows(spark, targets), columns)

    images = (common.catalog_of(study).where(F.col("desc") == "preproc").where(F.col("run").isNotNull())
              .where((F.col("suffix") == "bold") & (F.col("space") == "MNI152NLin6Asym") & (F.col("res") == "2")
                     & (F.col("extension") == ".nii.gz")).select("path"))
    batch = common.parcel_series(study, "Coarse16", paths=images).select(*columns)
    assert_same_rows(first, _rows(batch, columns))

    # Forget that the last batch finished: the restart replays it and rewrites its partition only.
    commits = os.path.join(targets.checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    # A late file that repeats rows already seen adds nothing.
    pq.write_table(pq.read_table(os.path.join(listing, "part-000.parquet")),
                   os.path.join(listing, "part-999.parquet"))
    new_scans.parcellate_new_scans_stream(study, listing, targets, max_files_per_trigger=1)
    assert_same_rows(_rows(new_scans.read_stream_rows(spark, targets), columns), first)
