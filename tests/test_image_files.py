"""Jobs on stored image files, against files that the test writes itself, whole and damaged."""

from __future__ import annotations

import gzip
import math
import struct

import numpy as np
import pytest

from boldframe.plans import images
from boldframe.sources import nifti
from boldframe.sources.tables import Study, table_path
from tests.conftest import tables_dir

GRID = (2, 3, 2)
STEPS = (2.0, 3.0, 1.5, 2000.0)
KINDS = {2: "u1", 4: "i2", 16: "f4", 64: "f8"}


def image_bytes(data, code=64, order="<", slope=0.0, inter=0.0, units=2, extension=0, steps=STEPS) -> bytes:
    """An uncompressed NIfTI-1 file made up for the test."""
    header = bytearray(352 + extension)
    struct.pack_into(order + "i", header, 0, 348)
    struct.pack_into(order + "8h", header, 40, data.ndim, *data.shape, *[1] * (7 - data.ndim))
    struct.pack_into(order + "2h", header, 70, code, 8 * np.dtype(KINDS[code]).itemsize)
    struct.pack_into(order + "5f", header, 76, 1.0, *steps)
    struct.pack_into(order + "3f", header, 108, 352 + extension, slope, inter)
    header[123] = units
    struct.pack_into(order + "12f", header, 280, *range(12))
    header[344:348] = b"n+1\0"
    return bytes(header) + data.astype(order + KINDS[code]).tobytes(order="F")


def damaged(content: bytes, at: int) -> bytes:
    return content[:at] + bytes([content[at] ^ 255]) + content[at + 1:]


@pytest.fixture(scope="module")
def scans():
    rng = np.random.default_rng(4)
    return {name: rng.integers(0, 200, (*GRID, 5)).astype(float) for name in ("plain", "scaled", "big", "special")}


@pytest.fixture(scope="module")
def contents(scans):
    scans["special"][0, 0, 0] = np.nan
    scans["special"][1, 0, 0, :2] = np.inf
    scans["special"][1, 1, 0, 1] = -np.inf
    whole = gzip.compress(image_bytes(scans["plain"]))
    return {
        "plain": whole,
        "scaled": gzip.compress(image_bytes(scans["scaled"], 4, slope=0.5, inter=-3.0, units=2 | 16, extension=32)),
        "big": gzip.compress(image_bytes(scans["big"], 2, ">", slope=math.nan, inter=7.0)),
        "special": gzip.compress(image_bytes(scans["special"], 16)),
        "two members": gzip.compress(image_bytes(scans["plain"])[:600]) + gzip.compress(image_bytes(scans["plain"])[600:]) + b"\0" * 9,
        "cut": whole[:-9], "wrong sum": damaged(whole, len(whole) - 6), "tail": whole + b"more", "empty": b"", "absent": None,
        "text": b"transfer failed", "no image": gzip.compress(b"x" * 999), "short": gzip.compress(image_bytes(scans["plain"])[:-8]),
        "other grid": gzip.compress(image_bytes(np.ones((3, 3, 2, 4)))), "volume": gzip.compress(image_bytes(np.ones(GRID))),
    }


@pytest.fixture(scope="module")
def files(spark, contents):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


UNREADABLE = {"cut", "wrong sum", "tail", "empty", "absent", "text", "no image"}


def test_headers_and_statuses(files, contents):
    found = {row.path: row for row in nifti.file_headers(files).collect()}
    assert {path for path, row in found.items() if row.status == "unreadable"} == UNREADABLE
    assert all(value is None for path in UNREADABLE for value in found[path][2:])
    assert found["short"].status == "truncated" and found["short"].dims == [*GRID, 5]
    assert found["scaled"][1:] == ("ok", [*GRID, 5], [2.0, 3.0, 1.5], 2.0, "int16", [float(i) for i in range(12)])
    assert (found["big"].datatype, found["big"].tr_seconds) == ("uint8", 2000.0)
    assert (found["volume"].dims, found["volume"].tr_seconds) == (list(GRID), None)


def test_parcel_means_from_files(files, scans):
    parcel = np.array([0, 1, 1, 2, 2, 2, 1, 2, 2, 0, 0, 3])
    rows = nifti.parcel_frame_means(files, parcel, 3, GRID).collect()
    reasons = {row.path: row.status for row in rows if row.status != "ok"}
    assert reasons == dict.fromkeys(UNREADABLE, "unreadable") | {"short": "truncated", "other grid": "off_grid", "volume": "off_grid"}
    scaled = {"plain": scans["plain"], "two members": scans["plain"], "scaled": scans["scaled"] * 0.5 - 3, "big": scans["big"],
              "special": scans["special"]}
    found = {(row.path, row.t): row.means for row in rows if row.status == "ok"}
    assert len(found) == 5 * len(scaled)
    for (path, t), means in found.items():
        values = scaled[path][..., t].ravel()
        for number, mean in enumerate(means, 1):
            known = [v for v, p in zip(values, parcel) if p == number and not math.isnan(v)]
            expected = sum(known) / len(known) if known else 0.0
            assert mean == pytest.approx(0.0 if math.isnan(expected) else expected)


def test_a_file_is_held_a_frame_at_a_time():
    image = nifti.ImageFile(gzip.compress(image_bytes(np.zeros((60, 60, 40, 12)))))
    most = max(len(image.buffer) for _ in image.frames())
    assert most <= nifti.MOST_AT_ONCE


def test_files_too_large_for_the_source_get_a_status(spark, tmp_path, scans):
    (tmp_path / "small.nii.gz").write_bytes(gzip.compress(image_bytes(scans["plain"])))
    (tmp_path / "large.nii").write_bytes(image_bytes(np.zeros((*GRID, 99))))
    spark.conf.set(nifti.MAX_FILE_BYTES_CONF, 2000)
    try:
        headers = nifti.image_headers(nifti.read_images(spark, str(tmp_path))).collect()
    finally:
        spark.conf.unset(nifti.MAX_FILE_BYTES_CONF)
    assert {row.path.rsplit("/")[-1]: row.status for row in headers} == {"small.nii.gz": "ok", "large.nii": "too_large"}


def test_one_damaged_file_changes_no_other_rows(spark, tmp_path):
    folder = tables_dir("sf0.01")
    stored = Study(spark, folder).table("image_files")
    whole = images.parcellate_image_files(spark, folder).collect()
    victim = min(row.path for row in whole)
    for name in ("atlas_voxels", "image_headers"):
        Study(spark, folder).table(name).write.parquet(table_path(str(tmp_path), name))
    rows = [(row.path, bytes(row.content)[:-20] if row.path == victim else row.content) for row in stored.collect()]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(table_path(str(tmp_path), "image_files"))
    assert sorted(images.parcellate_image_files(spark, str(tmp_path)).collect()) == sorted(r for r in whole if r.path != victim)
    assert victim in {row.path for row in images.rejected_image_files(spark, str(tmp_path)).collect()}


def test_censoring_by_head_radius(spark, tmp_path):
    head = "\t".join(("rot_x", "trans_x", "trans_y", "trans_z", "rot_y", "rot_z"))
    lines = [head, "0\t0\t0\t0\t0\t0", "0.01\t0.1\t0\t0\t0\t-0.01", "0.01\t0.1\tn/a\t0\t0\t0", "inf\t0.1\t0\t0\t0\t0"]
    tables = [(f"{name}_desc-confounds_timeseries.tsv", i, line) for name in ("with", "hollow", "without") for i, line in enumerate(lines)]
    spark.createDataFrame(tables, "path string, line_no int, line string").write.parquet(table_path(str(tmp_path), "tsv_lines"))
    mask = np.zeros((9, 9, 9))
    hollow = gzip.compress(image_bytes(mask, 2))
    mask[2:7, 2:7, 2:7] = 1
    masks = [("with_desc-brain_mask.nii.gz", gzip.compress(image_bytes(mask, 2))), ("hollow_desc-brain_mask.nii.gz", hollow)]
    spark.createDataFrame(masks, "path string, content binary").write.parquet(table_path(str(tmp_path), "image_files"))
    found = {(row.path.split("_")[0], row.t): row[2:] for row in images.censor_with_head_radius(spark, str(tmp_path)).collect()}
    radius = (3 * 125 * 9 / (4 * math.pi)) ** (1 / 3)
    assert found["with", 1] == (pytest.approx(radius), pytest.approx(0.1 + 0.02 * radius), True)
    assert [found["with", t][1:] for t in (0, 2, 3)] == [(None, False)] * 3
    assert {found[name, 1] for name in ("hollow", "without")} == {(None, None, False)}
