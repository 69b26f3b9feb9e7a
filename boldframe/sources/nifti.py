"""Decoding single-file NIfTI-1 images (``.nii`` or ``.nii.gz``) into header, voxel and parcel rows.

gzip is not splittable, so a file is the unit of parallelism. A task decompresses a file in pieces and holds one frame of
it at a time, however large the image is. Compressed data can turn out to be damaged at their very end, so nothing of a
file is used before all of it has been read: a damaged file gives a status under its own path and changes no other
file's rows. ``binaryFile`` reads files up to 2 GiB; larger ones get the status `too_large`.

Layout facts used (NIfTI-1): a 348-byte header in either byte order with ``n+1`` at byte 344; ``dim`` at byte 40,
``datatype`` and ``bitpix`` at 70, ``pixdim`` at 76, ``vox_offset`` at 108, ``scl_slope`` and ``scl_inter`` at 112 (a
slope that is zero or not finite means no scaling), units at 123 and the orientation's three rows at 280. On disk the
first axis varies fastest; voxel indexes here are row-major, ``voxel = (i*ny + j)*nz + k``.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boldframe.sources.files import binary_files

HEADER_BYTES = 348
FIRST_DATA_BYTE = 352
GZIP_START = b"\x1f\x8b"
PIECE_BYTES = 1 << 16
MOST_AT_ONCE = 1 << 20
MAX_FILE_BYTES_CONF = "spark.sql.sources.binaryFile.maxLength"

# NIfTI-1 datatype codes and the NumPy types they store.
DATATYPES = {
    2: ("uint8", "u1"), 4: ("int16", "i2"), 8: ("int32", "i4"), 16: ("float32", "f4"), 64: ("float64", "f8"),
    256: ("int8", "i1"), 512: ("uint16", "u2"), 768: ("uint32", "u4"), 1024: ("int64", "i8"), 1280: ("uint64", "u8"),
}

# Seconds in one unit of the header's time step, by unit code; any other code counts as seconds.
TIME_UNITS = {16: 1e-3, 24: 1e-6}

DECODED_SCHEMA = ("path string, kind string, t int, voxel int, value double, dims array<int>, "
                  "voxel_mm array<double>, tr_seconds double, datatype string, status string")

# Values emitted per output batch when an image is turned into voxel rows.
ROWS_PER_BATCH = 1_000_000


class NiftiError(ValueError):
    """A file that cannot be used; ``status`` says why in one word."""

    def __init__(self, status: str, reason: str) -> None:
        super().__init__(f"{status}: {reason}")
        self.status = status


def pieces(content: bytes) -> Iterator[bytes]:
    """The file's data in pieces, decompressed if it starts like a gzip file.

    Raises NiftiError where compressed data are damaged, end early, or are followed by anything but zeros.
    """
    view = memoryview(content)
    parts = (view[at:at + PIECE_BYTES] for at in range(0, len(view), PIECE_BYTES))
    if view[:2] != GZIP_START:
        yield from map(bytes, parts)
        return
    member = zlib.decompressobj(wbits=31)
    for part in parts:
        data, more = bytes(part), True
        while more:
            if member.eof:
                data = data.lstrip(b"\0")
                if not data:
                    break
                member = zlib.decompressobj(wbits=31)
            try:
                piece = member.decompress(data, MOST_AT_ONCE)
            except zlib.error as err:
                raise NiftiError("unreadable", str(err)) from err
            yield piece
            data = member.unused_data if member.eof else member.unconsumed_tail
            more = bool(data) or len(piece) == MOST_AT_ONCE
    if not member.eof:
        raise NiftiError("unreadable", "compressed data end early")


def parse_header(raw: bytes) -> dict:
    """The fields the jobs need from a NIfTI-1 header, in either byte order."""
    if len(raw) < HEADER_BYTES:
        raise NiftiError("unreadable", "file shorter than a NIfTI-1 header")
    order = next((o for o in "<>" if struct.unpack(o + "i", raw[:4])[0] == HEADER_BYTES), None)
    if order is None or raw[344:347] != b"n+1":
        raise NiftiError("unreadable", "no NIfTI-1 header")
    n_dims, *dims = struct.unpack(order + "8h", raw[40:56])
    if not 1 <= n_dims <= 7 or min(dims[:n_dims]) < 0:
        raise NiftiError("unreadable", "invalid dimensions")
    code, bits = struct.unpack(order + "2h", raw[70:74])
    steps = struct.unpack(order + "8f", raw[76:108])[1:]
    offset, slope, inter = struct.unpack(order + "3f", raw[108:120])
    name, kind = DATATYPES.get(code, (None, None))
    return {"dims": dims[:n_dims], "voxel_mm": list(steps[:3]), "datatype": name,
            "tr_seconds": steps[3] * TIME_UNITS.get(raw[123] & 0x38, 1.0) if n_dims >= 4 else None,
            "dtype": np.dtype(order + kind) if kind else None, "value_bytes": np.dtype(kind).itemsize if kind else bits / 8,
            "offset": int(offset) if math.isfinite(offset) and offset >= HEADER_BYTES else FIRST_DATA_BYTE,
            "slope": slope if slope and math.isfinite(slope) else None, "inter": inter,
            "affine": list(struct.unpack(order + "12f", raw[280:328]))}


class ImageFile:
    """One image file, read from start to end; ``header`` is there at once."""

    def __init__(self, content: bytes) -> None:
        self.rest, self.buffer = pieces(content), bytearray()
        self.header = parse_header(self.take(HEADER_BYTES))
        self.n_values = math.prod(self.header["dims"])

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, or fewer where the file ends."""
        while len(self.buffer) < size and (piece := next(self.rest, None)) is not None:
            self.buffer += piece
        taken = bytes(self.buffer[:size])
        del self.buffer[:size]
        return taken

    def check_length(self) -> None:
        """Reads on to the file's end without keeping anything; raises NiftiError if numbers are missing."""
        found = len(self.buffer) + sum(map(len, self.rest)) + HEADER_BYTES - self.header["offset"]
        if found < self.n_values * self.header["value_bytes"]:
            raise NiftiError("truncated", "fewer numbers than the dimensions promise")

    def frames(self) -> Iterator[np.ndarray]:
        """Scaled values of each frame (of the whole image, if it has three dimensions or fewer), first axis fastest.

        The file is checked to its end after the last frame, so wait for the end before using any frame.
        """
        header = self.header
        if header["dtype"] is None:
            raise NiftiError("unsupported", "number type")
        self.take(header["offset"] - HEADER_BYTES)
        size = math.prod(header["dims"][:3])
        for _ in range(self.n_values // size if size else 0):
            raw = self.take(size * header["dtype"].itemsize)
            if len(raw) < size * header["dtype"].itemsize:
                raise NiftiError("truncated", "fewer numbers than the dimensions promise")
            values = np.frombuffer(raw, header["dtype"]).astype(np.float64)
            yield values if header["slope"] is None else values * header["slope"] + header["inter"]
        for _ in self.rest:
            pass


def disk_order(voxel_values: np.ndarray, grid: tuple[int, int, int]) -> np.ndarray:
    """Values in row-major voxel order, put in the order in which a file holds them."""
    return voxel_values.reshape(grid).ravel(order="F")


ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("kind", pa.string()), ("t", pa.int32()), ("voxel", pa.int32()), ("value", pa.float64()),
    ("dims", pa.list_(pa.int32())), ("voxel_mm", pa.list_(pa.float64())), ("tr_seconds", pa.float64()),
    ("datatype", pa.string()), ("status", pa.string()),
])


def _batch(n: int, **columns) -> pa.RecordBatch:
    """A record batch of ``n`` rows; columns not given are NULL. NumPy arrays keep NaN as NaN."""
    arrays = []
    for field in ARROW_SCHEMA:
        value = columns.get(field.name)
        if value is None:
            arrays.append(pa.nulls(n, field.type))
        elif isinstance(value, np.ndarray):
            arrays.append(pa.array(value, type=field.type))
        else:
            arrays.append(pa.array([value] * n, type=field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=ARROW_SCHEMA)


def _voxel_rows(path: str, image: ImageFile):
    """Row-major voxel rows of an image, about ``ROWS_PER_BATCH`` at a time."""
    shape = [*image.header["dims"], 1, 1][:3]
    n_vox = math.prod(shape)
    voxel, some = np.arange(n_vox, dtype=np.int32), []
    for t, frame in enumerate(image.frames()):
        some.append(frame.reshape(shape, order="F").ravel())
        if (len(some) + 1) * n_vox > ROWS_PER_BATCH or (t + 1) * n_vox == image.n_values:
            times = np.arange(t + 1 - len(some), t + 1, dtype=np.int32)
            yield _batch(n_vox * len(some), path=path, kind="voxel", t=np.repeat(times, n_vox),
                         voxel=np.tile(voxel, len(some)), value=np.concatenate(some))
            some = []


def _decode_files(batches):
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            path, content = path.as_py(), content.as_py() or b""
            try:
                # Damage may show at the end only, so a first pass checks the file and a second one decodes it.
                header = ImageFile(content).header
                if header["dtype"] is None:
                    raise NiftiError("unsupported", "number type")
                ImageFile(content).check_length()
            except NiftiError as err:
                yield _batch(1, path=path, kind="header", status=f"undecodable: {err}"[:200])
                continue
            yield _batch(1, path=path, kind="header", status="ok",
                         **{name: header[name] for name in ("dims", "voxel_mm", "tr_seconds", "datatype")})
            if len(header["dims"]) in (3, 4):
                yield from _voxel_rows(path, ImageFile(content))


HEADER_SCHEMA = ("path string, status string, dims array<int>, voxel_mm array<double>, tr_seconds double, "
                 "datatype string, affine array<double>")


def file_headers(files: DataFrame) -> DataFrame:
    """Header of each file (``path``, ``content``), with the status `ok`, `truncated` (numbers are missing) or `unreadable`.

    Files are read to their end without building their data. All other columns are NULL for an unreadable file.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["dims", "voxel_mm", "tr_seconds", "datatype", "affine"]
        kinds = [pa.list_(pa.int32()), pa.list_(pa.float64()), pa.float64(), pa.string(), pa.list_(pa.float64())]
        for batch in batches:
            statuses, headers = [], []
            for content in batch.column("content"):
                status, header = "ok", {}
                try:
                    image = ImageFile(content.as_py() or b"")
                    header = image.header
                    image.check_length()
                except NiftiError as err:
                    status = err.status
                statuses.append(status)
                headers.append(header if status != "unreadable" else {})
            yield pa.record_batch([batch.column("path"), pa.array(statuses, pa.string()), *(
                pa.array([header.get(name) for header in headers], kind) for name, kind in zip(names, kinds))],
                names=["path", "status", *names])

    return files.select("path", "content").mapInArrow(read, HEADER_SCHEMA)


def mask_volumes(files: DataFrame) -> DataFrame:
    """``(path, volume_mm3)``: number of voxels above 0 times the size of one; NULL for a damaged or incomplete file."""
    def measure(content: bytes) -> float | None:
        try:
            image = ImageFile(content or b"")
            return sum(int((frame > 0).sum()) for frame in image.frames()) * math.prod(image.header["voxel_mm"])
        except NiftiError:
            return None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            volumes = [measure(content.as_py()) for content in batch.column("content")]
            yield pa.record_batch([batch.column("path"), pa.array(volumes, pa.float64())], names=["path", "volume_mm3"])

    return files.select("path", "content").mapInArrow(read, "path string, volume_mm3 double")


def parcel_frame_means(files: DataFrame, parcel_of_voxel: np.ndarray, n_parcels: int, grid: tuple[int, int, int]) -> DataFrame:
    """``(path, status, t, means)``: each frame's mean of every parcel, straight from image files (``path``, ``content``).

    ``parcel_of_voxel`` gives each voxel's parcel in row-major order, 0 for background. A frame is reduced as soon as it is
    decompressed. Means skip NaN and are 0 for a parcel without a number or with infinities of both signs. A file that is
    damaged, incomplete, not an image, or on another grid gives one row that says so in ``status``, and nothing else.
    """
    def reduce(content: bytes) -> np.ndarray:
        image = ImageFile(content or b"")
        if len(image.header["dims"]) != 4 or tuple(image.header["dims"][:3]) != tuple(grid):
            image.check_length()
            raise NiftiError("off_grid", "other dimensions than the atlas")
        parcels = disk_order(parcel_of_voxel, grid)
        rows = []
        for frame in image.frames():
            known = ~np.isnan(frame)
            counts = np.bincount(parcels[known], minlength=n_parcels + 1)
            with np.errstate(invalid="ignore"):
                means = np.bincount(parcels[known], frame[known], n_parcels + 1) / np.maximum(counts, 1)
            rows.append(np.where(np.isnan(means), 0.0, means)[1:])
        return np.array(rows).reshape(-1, n_parcels)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                try:
                    means, status = reduce(content.as_py()), "ok"
                except NiftiError as err:
                    means, status = None, err.status
                n = 1 if means is None else len(means)
                yield pa.record_batch([
                    pa.array([path.as_py()] * n, pa.string()), pa.array([status] * n, pa.string()),
                    pa.array([None] if means is None else range(n), pa.int32()),
                    pa.array([None] if means is None else list(means), pa.list_(pa.float64()))],
                    names=["path", "status", "t", "means"])

    return files.select("path", "content").mapInArrow(read, "path string, status string, t int, means array<double>")


def read_images(spark: SparkSession, paths, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Decode NIfTI-1 files into one frame of header rows (``kind = 'header'``) and voxel rows.

    ``paths`` are files or folders (see :func:`boldframe.sources.files.binary_files` for ``glob``
    and ``recursive``). Use :func:`image_headers` and :func:`voxel_values` to split the result;
    store it first when both are needed, so each file is decoded once.
    """
    files = binary_files(spark, paths, glob, recursive)
    # The limit reaches the file source, which then does not open longer files.
    limit = int(spark.conf.get(MAX_FILE_BYTES_CONF))
    too_large = files.where(F.col("length") > limit).select("path")
    fields = [F.lit(None).cast(field.dataType).alias(field.name) for field in StructType.fromDDL(DECODED_SCHEMA)[2:-1]]
    return decode_files(files.where(F.col("length") <= limit)).union(
        too_large.select("path", F.lit("header"), *fields, F.lit("too_large").alias("status")))


def decode_files(files: DataFrame) -> DataFrame:
    """Decode a ``binaryFile`` frame (``path``, ``content``), batch or streaming micro-batch."""
    return files.select("path", "content").mapInArrow(_decode_files, DECODED_SCHEMA)


def image_headers(decoded: DataFrame) -> DataFrame:
    """``(path, dims, voxel_mm, tr_seconds, datatype, status)`` of every decoded file."""
    return decoded.where(F.col("kind") == "header").select("path", "dims", "voxel_mm", "tr_seconds", "datatype",
                                                            "status")


def voxel_values(decoded: DataFrame) -> DataFrame:
    """``(path, t, voxel, value)`` rows of every decoded image (3-D volumes have only ``t = 0``)."""
    return decoded.where(F.col("kind") == "voxel").select("path", "t", "voxel", "value")


def atlas_voxels(decoded: DataFrame, atlas: str) -> DataFrame:
    """A decoded 3-D label image as ``(atlas, voxel, label)`` rows."""
    return voxel_values(decoded).where(F.col("t") == 0).select(F.lit(atlas).alias("atlas"), "voxel",
                                                                F.col("value").alias("label"))
