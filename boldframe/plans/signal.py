"""Jobs that recompute motion measures, build the nuisance design, clean series and relate parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.functions.entities import entity, file_name, integer_run
from boldframe.operators import parcels, quality, signal
from boldframe.plans import common
from boldframe.plans.collections import collect_preprocessed
from boldframe.plans.common import DEFAULT_ATLAS, SCAN_KEY, open_study
from boldframe.sources import tsv
from boldframe.sources.tables import Study

CENSOR_FD_MAX = 0.2
HEAD_RADIUS_MM = 50.0
BAND_LOW_HZ = 0.009
BAND_HIGH_HZ = 0.08
SMOOTHING_FWHM_MM = 6.0
DENOISE_ATLASES = ("Coarse16", "Fine32")
VOXEL_BLOCK = 4096


def framewise_displacement(spark: SparkSession, tables_dir: str, radius: float = HEAD_RADIUS_MM) -> DataFrame:
    """Displacement recomputed from the six motion parameters, beside the recorded value."""
    return signal.framewise_displacement(common.confound_frames(open_study(spark, tables_dir)), radius)


def _brain(study: Study, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Voxels inside the brain: labelled above 0 in the atlas (at most one row per grid voxel)."""
    av = study.table("atlas_voxels", "atlas", "voxel", "label")
    return av.where((F.col("atlas") == atlas) & (F.col("label") > 0)
                    & F.col("voxel").between(0, study.n_voxels - 1)).select("voxel")


def compute_dvars(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """DVARS of each preprocessed image: RMS over brain voxels of the frame-to-frame change."""
    study = open_study(spark, tables_dir)
    voxels = study.table("voxel_values", "path", "t", "voxel", "value").where(F.col("path").contains("desc-preproc"))
    keys = parcels.image_keys(voxels.select("path").distinct())
    by_id = voxels.join(parcels.broadcast_if_small(keys), "path").select("image_id", "t", "voxel", "value")
    return signal.dvars(by_id, _brain(study, atlas), key="image_id").join(
        parcels.broadcast_if_small(keys), "image_id").select("path", "t", "dvars")


def confound_design_36p(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 36-column nuisance design of every confounds table frame."""
    return signal.confound_design(common.confound_frames(open_study(spark, tables_dir), with_presence=True))


def _preproc_images(study: Study) -> DataFrame:
    """Header paths of preprocessed images (entity desc = preproc) with their scan entities."""
    name = file_name("path")
    headers = study.table("image_headers", "path", "dims", "tr_seconds")
    return headers.where(entity(name, "desc") == "preproc").select(
        "path", "tr_seconds", entity(name, "sub").alias("subject"), entity(name, "ses").alias("session"),
        integer_run(entity(name, "run")).alias("run"))


def _image_design(study: Study, images: DataFrame) -> DataFrame:
    """``(path, t, design, fd)`` of each image, from its scan's confounds table (smallest rest path)."""
    lines = common.confound_lines(study)
    tables = images.join(common.scan_table_paths(lines), SCAN_KEY).select("path", "qc_path")
    frames = tsv.named_frames(lines, tsv.CONFOUND_COLUMNS, with_presence=True)
    design = signal.confound_design(frames).join(
        frames.select("path", "t", F.col("framewise_displacement").alias("fd")), ["path", "t"])
    keyed = design.withColumnRenamed("path", "qc_path").join(tables, "qc_path")
    return keyed.select("path", "t", "design", "fd")


def regress_confounds(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS,
                      fd_max: float = CENSOR_FD_MAX) -> DataFrame:
    """Parcel series of preprocessed images with the 36-parameter model removed by least squares."""
    study = open_study(spark, tables_dir)
    images = _preproc_images(study)
    series = common.parcel_series(study, atlas, paths=images).select("path", "t", "parcel", "value")
    return signal.regress_confounds(series, _image_design(study, images), fd_max)


def bandpass_filter(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS, low: float = BAND_LOW_HZ,
                    high: float = BAND_HIGH_HZ, method: str = "fourier") -> DataFrame:
    """Parcel series of preprocessed images with every component outside the band removed."""
    study = open_study(spark, tables_dir)
    images = _preproc_images(study)
    series = common.parcel_series(study, atlas, paths=images).select("path", "t", "parcel", "value")
    return signal.bandpass(series, images.select("path", "tr_seconds"), low, high, method)


def smooth_images(spark: SparkSession, tables_dir: str, fwhm_mm: float = SMOOTHING_FWHM_MM) -> DataFrame:
    """Each frame of the usable denoised images blurred with a 3-D Gaussian of ``fwhm_mm`` FWHM.

    Voxel rows are keyed by a compact image id while they are shuffled to the blurring tasks.
    """
    study = open_study(spark, tables_dir)
    headers = study.table("image_headers", "path", "dims", "voxel_mm").where(
        F.col("path").contains("desc-denoisedSmoothed"))
    by_id, keys = parcels.keyed_voxels(study.table("voxel_values", "path", "t", "voxel", "value"), headers)
    usable = parcels.usable_ids(by_id, headers, keys, study.grid)
    sizes = headers.join(usable, "path").select("image_id", "voxel_mm")
    voxels = by_id.join(usable.select("image_id"), "image_id", "left_semi")
    smoothed = signal.smooth_frames(voxels, sizes, study.grid, fwhm_mm, key="image_id")
    return smoothed.join(usable, "image_id").select("path", "t", "voxel", "value")


def marked_table_frames(study: Study) -> DataFrame:
    """Parcel-table rows, with ``censored`` set on frames that the scan's outlier table censors."""
    lines = study.table("tsv_lines", "path", "line_no", "line")
    values = tsv.parcel_values(tsv.parcel_table_lines(lines))
    out_lines = tsv.outlier_lines(lines)
    tables = common.lines_tables(tsv.parcel_table_lines(lines)).select("path", *SCAN_KEY)
    flags = (tsv.named_frames(out_lines, ("framewise_displacement",))
             .where(F.col("framewise_displacement") == 1.0).select(F.col("path").alias("qc_path"), "t"))
    censored = (tables.join(common.scan_table_paths(out_lines), SCAN_KEY).join(flags, "qc_path")
                .select("path", "t").distinct().withColumn("censored", F.lit(True)))
    return values.join(censored, ["path", "t"], "left").withColumn("censored", F.coalesce("censored", F.lit(False)))


def parcel_connectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel-pair correlations of each precomputed parcel table over its uncensored frames; NULL if it has fewer than two."""
    return signal.pair_correlations(marked_table_frames(open_study(spark, tables_dir)), ["path"])


def connectivity_of_passing_scans(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Parcel-pair correlations of the stored series of scans that pass the motion rule."""
    rows = collect_preprocessed(spark, tables_dir, atlas)
    return signal.pair_correlations(rows, SCAN_KEY)


def cohort_mean_connectivity(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Mean parcel-pair correlation over all scans that pass the motion rule."""
    return signal.mean_connectivity(connectivity_of_passing_scans(spark, tables_dir, atlas))


def interpolate_censored_frames(spark: SparkSession, tables_dir: str, fd_max: float = CENSOR_FD_MAX) -> DataFrame:
    """Voxel series of preprocessed images with censored frames filled by linear interpolation.

    Voxel rows are keyed by image id, the censored frames (a table of one row per censored frame,
    broadcast after a size check) mark them without a shuffle, and the interpolation window is the
    only shuffle of voxel rows.
    """
    study = open_study(spark, tables_dir)
    voxels = study.table("voxel_values", "path", "t", "voxel", "value").where(F.col("path").contains("desc-preproc"))
    keys = parcels.image_keys(voxels.select("path").distinct())
    name = file_name("path")
    images = keys.select("path", "image_id", entity(name, "sub").alias("subject"),
                         entity(name, "ses").alias("session"), integer_run(entity(name, "run")).alias("run"))
    lines = common.confound_lines(study)
    tables = images.join(common.scan_table_paths(lines), SCAN_KEY).select("image_id", "qc_path")
    censor = (quality.censor_frames(tsv.named_frames(lines, ("framewise_displacement",)), fd_max)
              .where(F.col("outlier")).select(F.col("path").alias("qc_path"), "t")
              .join(tables, "qc_path").select("image_id", "t", F.lit(True).alias("censored")))
    by_id = voxels.join(parcels.broadcast_if_small(keys), "path").select("image_id", "t", "voxel", "value")
    marked = (by_id.join(parcels.broadcast_if_small(censor), ["image_id", "t"], "left")
              .withColumn("censored", F.coalesce(F.col("censored"), F.lit(False))))
    filled = signal.interpolate_censored(marked, ["image_id", "voxel"])
    return filled.join(parcels.broadcast_if_small(keys), "image_id").select(
        "path", "t", "voxel", "value", "interpolated")


def denoise_scans(spark: SparkSession, tables_dir: str, atlases=DENOISE_ATLASES, fd_max: float = CENSOR_FD_MAX,
                  low: float = BAND_LOW_HZ, high: float = BAND_HIGH_HZ, fwhm_mm: float = SMOOTHING_FWHM_MM,
                  block_size: int = VOXEL_BLOCK, method: str = "butterworth") -> DataFrame:
    """Full denoising of usable preprocessed images, ending in parcel-pair correlations per atlas.

    Censoring (displacement above ``fd_max``), interpolation of censored frames, band-pass of
    signal and design, 36-parameter regression fitted on kept frames (voxel blocks of one image per
    task), 3-D smoothing of each kept frame, masked parcel means for each atlas, then correlations
    of every parcel pair over the kept frames.
    """
    study = open_study(spark, tables_dir)
    images = _preproc_images(study)
    headers = study.table("image_headers", "path", "dims", "voxel_mm").join(images.select("path"), "path", "left_semi")
    # Voxel rows carry a compact image id through every shuffle of this job; the path comes back at the end.
    by_id, keys = parcels.keyed_voxels(study.table("voxel_values", "path", "t", "voxel", "value"), headers)
    usable = parcels.usable_ids(by_id, headers, keys, study.grid)
    by_id = by_id.join(usable.select("image_id"), "image_id", "left_semi")
    # A second read of the stored key table, so the two inputs of the cogroup do not share lineage.
    small_keys = parcels.broadcast_if_small(spark.read.schema(keys.schema).parquet(*keys.inputFiles()))
    design = _image_design(study, images).join(small_keys, "path").drop("path")
    tr = images.join(small_keys, "path").select("image_id", "tr_seconds")
    cleaned = signal.clean_voxel_blocks(by_id, design, tr, block_size, study.n_voxels, fd_max, low, high,
                                        key="image_id", method=method)
    sizes = headers.join(small_keys, "path").select("image_id", "voxel_mm")
    smoothed = signal.smooth_frames(cleaned, sizes, study.grid, fwhm_mm, key="image_id")
    atlas_voxels = study.table("atlas_voxels", "atlas", "voxel", "label")
    parcels.require_valid_atlases(atlas_voxels, list(atlases))
    amap = parcels.atlas_map(atlas_voxels, list(atlases), study.n_voxels).where(F.col("parcel") > 0)
    means = (smoothed.join(F.broadcast(amap.select("atlas", "voxel", "parcel")), "voxel")
             .groupBy("image_id", "atlas", "t", "parcel").agg(F.avg(parcels.not_nan("value")).alias("value"))
             .withColumn("value", parcels.fill_missing("value"))
             .join(usable, "image_id").drop("image_id"))
    return signal.pair_correlations(means, ["path", "atlas"])
