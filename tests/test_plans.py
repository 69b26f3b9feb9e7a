"""Physical plans: the atlas is broadcast, voxel work stays in the JVM, results ignore row order."""

from __future__ import annotations

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from boldframe.operators import parcels
from boldframe.plans import common, quality
from tests.conftest import assert_same_rows, tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_voxel_reduction_broadcasts_the_atlas_and_uses_no_python(spark):
    study = common.open_study(spark, tables_dir("sf0.01"))
    amap = parcels.atlas_map(study.table("atlas_voxels", "atlas", "voxel", "label"), ["Coarse16"], study.n_voxels)
    partials = parcels.parcel_partials(study.table("voxel_values", "path", "t", "voxel", "value"), amap,
                                       study.n_voxels, amap_rows=study.n_voxels)
    plan = _plan(partials)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PartialAgg" in plan or "HashAggregate" in plan


def test_relational_jobs_have_no_row_wise_python(spark):
    folder = tables_dir("sf0.01")
    for job in (quality.motion_quality, quality.qc_threshold_sweep, quality.flag_bad_frames):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_sweep_never_drops_a_scan_when_a_limit_rises(spark):
    rows = quality.qc_threshold_sweep(spark, tables_dir("sf0.01")).collect()
    kept = {(r.fd_max, r.dvars_max): r.kept for r in rows}
    for (fd, dv), k in kept.items():
        for (fd2, dv2), k2 in kept.items():
            if fd2 >= fd and dv2 >= dv:
                assert k2 >= k


VALUES = st.one_of(st.floats(-1e6, 1e6), st.just(float("nan")), st.just(float("inf")), st.just(float("-inf")))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(VALUES, min_size=18, max_size=18), labels=st.lists(st.integers(0, 2), min_size=6, max_size=6),
       partitions=st.integers(1, 5), seed=st.integers(0, 1000))
def test_parcel_means_ignore_row_order_and_partitioning(spark, values, labels, partitions, seed):
    labels = [0, 1, 2] + labels[3:]  # every label occurs, so the atlas is valid
    grid = (1, 2, 3)
    rows = [("img", t, v, values[t * 6 + v]) for t in range(3) for v in range(6)]
    voxels = spark.createDataFrame(rows, "path string, t int, voxel int, value double")
    atlas = spark.createDataFrame([("a", v, float(x)) for v, x in enumerate(labels)],
                                  "atlas string, voxel int, label double")
    headers = spark.createDataFrame([("img", [1, 2, 3, 3])], "path string, dims array<int>")
    columns = ["path", "t", "parcel", "value"]
    base = parcels.parcellate(voxels, headers, atlas, "a", grid).select(*columns).collect()
    shuffled = voxels.orderBy(F.rand(seed)).repartition(partitions)
    again = parcels.parcellate(shuffled, headers, atlas, "a", grid).select(*columns).collect()
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in base])


LABELS = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", min_size=1, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(LABELS, LABELS, st.from_regex(r"[0-9]{1,4}", fullmatch=True)), min_size=1, max_size=8))
def test_scan_keys_round_trip(spark, rows):
    from boldframe.functions.keys import parse_scan_key, scan_key

    df = spark.createDataFrame(rows, "sub string, ses string, run string")
    parsed = df.select("sub", "ses", "run", parse_scan_key(scan_key("sub", "ses", "run")).alias("m")).collect()
    for r in parsed:
        assert r.m == {"sub": r.sub, "ses": r.ses, "run": r.run}


CELLS = st.one_of(st.floats(0, 2, allow_nan=False).map(lambda v: f"{v:.3f}"), st.just("n/a"))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables=st.lists(st.lists(st.tuples(CELLS, CELLS), min_size=1, max_size=6), min_size=1, max_size=4),
       fd=st.floats(0.1, 1.0), step=st.floats(0.0, 0.5))
def test_raising_a_limit_never_drops_a_scan(spark, tables, fd, step):
    from boldframe.operators import quality
    from boldframe.sources import tsv

    # Made-up confounds tables: displacement and DVARS per frame, DVARS scaled to its own range.
    def dvars(cell):
        return cell if cell == "n/a" else f"{float(cell) * 50:.3f}"

    rows = []
    for i, frames in enumerate(tables):
        rows.append((f"t{i}", 0, "framewise_displacement\tdvars"))
        rows += [(f"t{i}", n + 1, f"{a}\t{dvars(b)}") for n, (a, b) in enumerate(frames)]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    status = tsv.table_status(lines, ("framewise_displacement", "dvars"))
    frames_df = tsv.named_frames(lines, ("framewise_displacement", "dvars"))
    scans = spark.createDataFrame([(f"t{i}", f"t{i}") for i in range(len(tables))], "scan string, qc_path string")

    def passing(fd_max, dvars_max):
        stats = quality.motion_table_stats(frames_df, status, fd_max, dvars_max)
        return {r.scan for r in quality.motion_verdicts(scans, stats).where("passed").collect()}

    low = passing(fd, 50.0)
    assert low <= passing(fd + step, 50.0)
    assert low <= passing(fd, 50.0 + 100 * step)
