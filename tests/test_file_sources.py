"""Reading a study from files: listing, text tables, manifests and NIfTI images, each checked by a
round trip from the test tables written out as files."""

from __future__ import annotations

import gzip
import os
import struct
import tempfile

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from boldframe.sources import files, nifti
from tests.conftest import assert_same_rows, tables_dir


def write_nifti(path: str, data: np.ndarray, pixdim, compress: bool = True, truncate: int = 0) -> None:
    """A minimal single-file NIfTI-1 image of float64 values, written for the test."""
    header = bytearray(348)
    struct.pack_into("<i", header, 0, 348)
    dims = [data.ndim, *data.shape] + [1] * (7 - data.ndim)
    struct.pack_into("<8h", header, 40, *dims)
    struct.pack_into("<hh", header, 70, 64, 64)
    struct.pack_into("<8f", header, 76, 1.0, *pixdim, *([0.0] * (7 - len(pixdim))))
    struct.pack_into("<f", header, 108, 352.0)
    struct.pack_into("<2f", header, 112, 1.0, 0.0)
    header[344:348] = b"n+1\x00"
    body = bytes(header) + b"\x00" * 4 + data.astype("<f8").tobytes(order="F")
    if truncate:
        body = body[:-truncate]
    with open(path, "wb") as out:
        out.write(gzip.compress(body) if compress else body)


def _rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def test_nifti_round_trip_of_decoded_scans(spark):
    folder = tables_dir("sf0.001")
    voxels = pq.read_table(os.path.join(folder, "voxel_values.parquet")).to_pandas()
    headers = pq.read_table(os.path.join(folder, "image_headers.parquet")).to_pandas()
    out = tempfile.mkdtemp(prefix="nifti-")
    expected = []
    written = {}
    for path, rows in voxels.groupby("path"):
        dims = [int(d) for d in headers.loc[headers.path == path, "dims"].iloc[0]]
        n_t = int(rows.t.max()) + 1
        if dims[:3] != [6, 7, 5]:
            continue
        data = np.zeros((6, 7, 5, n_t))
        i, rem = np.divmod(rows.voxel.to_numpy(), 35)
        j, k = np.divmod(rem, 5)
        data[i, j, k, rows.t.to_numpy()] = rows.value.to_numpy()
        name = os.path.join(out, f"image{len(written)}.nii.gz")
        write_nifti(name, data, [2.0, 2.0, 2.0, 0.8])
        written[name] = data
        grid = data.reshape(210, n_t)
        expected += [(t, v, float(grid[v, t])) for t in range(n_t) for v in range(210)]
    # A deliberately corrupt image and a truncated one, made up for the test.
    broken = os.path.join(out, "broken.nii.gz")
    with open(broken, "wb") as handle:
        handle.write(b"made-up bytes that are not an image")
    short = os.path.join(out, "short.nii")
    write_nifti(short, np.ones((6, 7, 5, 3)), [2.0, 2.0, 2.0, 2.0], compress=False, truncate=100)

    decoded = nifti.read_images(spark, out).cache()
    got = nifti.voxel_values(decoded).where(~decoded.path.endswith("short.nii"))
    assert_same_rows(_rows(got, ["t", "voxel", "value"]), expected)
    status = {os.path.basename(r.path): (r.status, r.dims, r.tr_seconds) for r in nifti.image_headers(decoded).collect()}
    assert status["broken.nii.gz"][0].startswith("undecodable")
    assert status["short.nii"][0].startswith("undecodable")
    first = os.path.basename(next(iter(written)))
    assert status[first][0] == "ok" and status[first][1][:3] == [6, 7, 5]
    assert abs(status[first][2] - 0.8) < 1e-6


def test_text_tables_round_trip_through_files(spark):
    folder = tables_dir("sf0.01")
    lines = pq.read_table(os.path.join(folder, "tsv_lines.parquet")).to_pandas()
    out = tempfile.mkdtemp(prefix="tables-")
    expected = []
    for path, rows in lines.groupby("path"):
        local = os.path.join(out, path.lstrip("/"))
        os.makedirs(os.path.dirname(local), exist_ok=True)
        rows = rows.sort_values("line_no")
        with open(local, "w", newline="") as handle:
            handle.write("\n".join(rows.line) + "\n")
        expected += [("file:" + local, int(n), line) for n, line in zip(rows.line_no, rows.line)]
    got = files.read_lines(spark, [e for e in {p for p, _, _ in expected}])
    assert_same_rows(_rows(got, ["path", "line_no", "line"]), expected)
    listing = files.list_files(spark, out, glob="*.tsv")
    sizes = {r.path: r.size_bytes for r in listing.collect()}
    assert sizes == {p: os.path.getsize(p[len("file:"):]) for p in {e[0] for e in expected}}


def test_manifest_and_subject_file(spark):
    out = tempfile.mkdtemp(prefix="manifest-")
    manifest = os.path.join(out, "visits.csv")
    with open(manifest, "w") as handle:  # made-up visits for the test
        handle.write('PTID,VISCODE,fmri_images,mri_images\n001_S_0001,bl,"[101, 102]","[\'103\']"\n')
    rows = files.read_manifest_csv(spark, manifest).collect()
    assert [tuple(r) for r in rows] == [("001_S_0001", "bl", "[101, 102]", "['103']")]
    subjects = os.path.join(out, "subjects.txt")
    with open(subjects, "w") as handle:
        handle.write("001S0001\n\n 002S0002\t\n")
    got = [tuple(r) for r in files.read_subject_file(spark, subjects).orderBy("line_no").collect()]
    assert got == [(1, "001S0001"), (2, ""), (3, " 002S0002\t")]


def test_image_stream_parcellates_new_files_once(spark):
    from boldframe.operators import parcels
    from boldframe.streaming.new_images import parcellate_image_stream
    from boldframe.streaming.new_scans import StreamTargets, read_stream_rows

    rng = np.random.default_rng(3)
    root = tempfile.mkdtemp(prefix="arriving-")
    atlas = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "atlas_voxels.parquet"))
    targets = StreamTargets(tempfile.mkdtemp(prefix="image-stream-"))
    images = {}

    def arrive(name, frames):
        data = rng.normal(800.0, 20.0, size=(6, 7, 5, frames))
        data[0, 0, 0, 1] = np.nan  # one missing voxel value, as in real scans
        path = os.path.join(root, name)
        write_nifti(path, data, [2.0, 2.0, 2.0, 2.0])
        images["file:" + path] = data

    arrive("sub-01_ses-bl_run-001_bold.nii.gz", 4)
    arrive("sub-02_ses-bl_run-001_bold.nii.gz", 3)
    parcellate_image_stream(spark, root, atlas, targets, max_files_per_trigger=1)
    arrive("sub-03_ses-bl_run-001_bold.nii.gz", 5)
    parcellate_image_stream(spark, root, atlas, targets)

    columns = ["path", "t", "parcel", "value"]
    rows = [(p, t, v, float(d.reshape(210, -1)[v, t])) for p, d in images.items()
            for t in range(d.shape[3]) for v in range(210)]
    voxels = spark.createDataFrame(rows, "path string, t int, voxel int, value double")
    headers = spark.createDataFrame([(p, [6, 7, 5, d.shape[3]]) for p, d in images.items()],
                                    "path string, dims array<int>")
    expected = parcels.parcellate(voxels, headers, atlas, "Coarse16", (6, 7, 5)).select(*columns)
    assert_same_rows(_rows(read_stream_rows(spark, targets), columns), _rows(expected, columns))
