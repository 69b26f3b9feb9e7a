"""Jobs that work on image files as they are stored, before anything of them has been decoded into tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.operators import parcels, signal
from boldframe.plans import common
from boldframe.plans.common import DEFAULT_ATLAS, open_study
from boldframe.session import materialize
from boldframe.sources import nifti, tsv
from boldframe.sources.tables import Study

SCAN_SUFFIX = "_bold.nii.gz"
MASK_SUFFIX = "_desc-brain_mask.nii.gz"
CENSOR_FD_MAX = 0.2


def read_image_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, voxel size, frame time, number type and orientation of every image file, with a status for damaged ones."""
    return nifti.file_headers(open_study(spark, tables_dir).table("image_files", "path", "content"))


@dataclass
class ParcellatedFiles:
    """Parcel means of accepted files (``path, t, parcel, value``), and the ``reason`` of each rejected ``path``."""

    series: DataFrame
    rejected: DataFrame


def parcellated_files(study: Study, files: DataFrame, atlas: str = DEFAULT_ATLAS) -> ParcellatedFiles:
    """Image files (``path``, ``content``) reduced to parcel means without a row for any voxel.

    Files are decompressed once; the means, far smaller, are stored and give both the series and the rejected files.
    """
    labels = study.table("atlas_voxels", "atlas", "voxel", "label")
    n_parcels = parcels.require_valid_atlases(labels, [atlas])[atlas]
    grid = study.grid_of(atlas)
    n_voxels = math.prod(grid)
    # At most one row for each voxel of the grid, so the map's size depends on the atlas alone.
    atlas_rows = parcels.atlas_map(labels, [atlas], n_voxels).select("voxel", "parcel").toPandas()
    parcel_of_voxel = np.zeros(n_voxels, np.int64)
    parcel_of_voxel[atlas_rows["voxel"]] = atlas_rows["parcel"]
    frames = materialize(nifti.parcel_frame_means(files, parcel_of_voxel, n_parcels, grid), "image-file-frames")
    means = frames.where("status = 'ok'").select("path", "t", F.posexplode("means").alias("at", "value"))
    series = means.select("path", "t", (F.col("at") + 1).alias("parcel"), "value")
    return ParcellatedFiles(series, frames.where("status <> 'ok'").select("path", F.col("status").alias("reason")))


def _scan_files(study: Study) -> DataFrame:
    return study.table("image_files", "path", "content").where(F.col("path").endswith(SCAN_SUFFIX))


def parcellate_image_files(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Parcel mean time series of every scan straight from its image file."""
    study = open_study(spark, tables_dir)
    return parcellated_files(study, _scan_files(study), atlas).series


def rejected_image_files(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Scan files that cannot be reduced to parcel means: `unreadable`, `truncated`, `unsupported` or `off_grid`."""
    study = open_study(spark, tables_dir)
    return parcellated_files(study, _scan_files(study), atlas).rejected


def censor_with_head_radius(spark: SparkSession, tables_dir: str, fd_max: float = CENSOR_FD_MAX) -> DataFrame:
    """Frames of each confounds table marked as outliers by displacement on a sphere as large as the scan's brain mask.

    Without a readable mask that holds any voxel there is no radius, no displacement and no outlier.
    """
    study = open_study(spark, tables_dir)
    files = study.table("image_files", "path", "content").where(F.col("path").endswith(MASK_SUFFIX))
    table = F.concat(F.expr(f"left(path, length(path) - {len(MASK_SUFFIX)})"), F.lit(tsv.CONFOUNDS_SUFFIX))
    radius = F.pow(F.col("volume_mm3") * 3 / (4 * math.pi), F.lit(1 / 3))
    # One small row for each mask, stored so that no mask is decompressed twice.
    radii = materialize(nifti.mask_volumes(files).where("volume_mm3 > 0").select(table.alias("path"), radius.alias("radius_mm")),
                        "head-radii")
    frames = common.confound_frames(study).join(parcels.broadcast_if_small(radii), "path", "left")
    moved = signal.framewise_displacement(frames, F.col("radius_mm")).select(
        "path", "t", F.when(signal.finite("fd"), F.col("fd")).alias("fd"))
    return moved.join(parcels.broadcast_if_small(radii), "path", "left").select(
        "path", "t", "radius_mm", "fd", F.coalesce(F.col("fd") > fd_max, F.lit(False)).alias("outlier"))
