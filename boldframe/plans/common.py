"""Derivations that several jobs share: scans, their quality tables, parsed frames and parcel series.

Each helper takes a :class:`~boldframe.sources.tables.Study` and returns a lazy DataFrame, so jobs
compose them and Catalyst sees one plan per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.functions.entities import entity, file_name, integer_run
from boldframe.operators import parcels, quality
from boldframe.sources import catalog as cat
from boldframe.sources import tsv
from boldframe.sources.tables import Study

DEFAULT_ATLAS = "Coarse16"
SCAN_KEY = ["subject", "session", "run"]
# As many values as Spark hands to a Parquet scan one by one.
FEW_PATHS = 10


def open_study(spark: SparkSession, tables_dir: str) -> Study:
    return Study(spark, tables_dir)


def catalog_of(study: Study) -> DataFrame:
    return cat.catalog(study.table("dataset_files", "path", "size_bytes", "modified_at"))


def preset_scans(study: Study, preset: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Scans of a preset's files: distinct (subject, session, run) with a run; one row per scan key.

    Returns ``subject, session, run, path`` where ``path`` is the greatest of the scan's files.
    """
    files = cat.select_preset(catalog_of(study), preset, atlas)
    keyed = files.where(F.col("run_int").isNotNull() & F.col("sub").isNotNull() & F.col("ses").isNotNull())
    return (keyed.groupBy(F.col("sub").alias("subject"), F.col("ses").alias("session"),
                          F.col("run_int").alias("run"))
            .agg(F.max("path").alias("path")))


def lines_tables(lines: DataFrame) -> DataFrame:
    """Distinct table paths of a lines frame with their scan entities."""
    name = file_name("path")
    return tsv.table_paths(lines).select(
        "path", entity(name, "sub").alias("subject"), entity(name, "ses").alias("session"),
        integer_run(entity(name, "run")).alias("run"), entity(name, "task").alias("task"))


def scan_table_paths(lines: DataFrame, task: str = "rest") -> DataFrame:
    """Per scan key, the smallest table path of ``task`` among the tables in ``lines``."""
    tables = lines_tables(lines).where((F.col("task") == task) & F.col("subject").isNotNull()
                                       & F.col("session").isNotNull() & F.col("run").isNotNull())
    return tables.groupBy(*SCAN_KEY).agg(F.min("path").alias("qc_path"))


def confound_lines(study: Study) -> DataFrame:
    return tsv.confound_lines(study.table("tsv_lines", "path", "line_no", "line"))


def outlier_lines(study: Study) -> DataFrame:
    return tsv.outlier_lines(study.table("tsv_lines", "path", "line_no", "line"))


def confound_frames(study: Study, with_presence: bool = False) -> DataFrame:
    return tsv.named_frames(confound_lines(study), tsv.CONFOUND_COLUMNS, with_presence=with_presence)


def outlier_frames(study: Study) -> DataFrame:
    return tsv.named_frames(outlier_lines(study), ("framewise_displacement",))


def motion_verdicts(study: Study, scans: DataFrame, fd_max: float, dvars_max: float) -> DataFrame:
    """Motion-rule verdict of each scan in ``scans`` (keyed by subject, session, run)."""
    lines = confound_lines(study)
    matched = quality.match_tables(scans, scan_table_paths(lines))
    status = tsv.table_status(lines, ("framewise_displacement", "dvars"))
    frames = tsv.named_frames(lines, ("framewise_displacement", "dvars"))
    stats = quality.motion_table_stats(frames, status, fd_max, dvars_max)
    return quality.motion_verdicts(matched, stats)


def outlier_verdicts(study: Study, scans: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Outlier-rule verdict of each scan in ``scans`` (keyed by subject, session, run)."""
    lines = outlier_lines(study)
    matched = quality.match_tables(scans, scan_table_paths(lines))
    shares = quality.outlier_share(tsv.named_frames(lines, ("framewise_displacement",)))
    return quality.outlier_verdicts(matched, shares, max_share)


def preproc_scan_keys(study: Study) -> DataFrame:
    """Distinct scan keys of listed preprocessed images (any task)."""
    return preset_scans(study, "preproc_image").select(*SCAN_KEY)


def near_paths(table: DataFrame, paths: DataFrame) -> DataFrame:
    """Rows of ``table`` whose path may be among ``paths``, by a filter that reaches the file scan.

    A few paths are named one by one, more give their range in text order. Tables keep an image's rows together, so the
    scan skips all row groups that hold other images only; a join picks the exact rows afterwards.
    """
    few = [row.path for row in paths.select("path").distinct().limit(FEW_PATHS + 1).collect()]
    if len(few) <= FEW_PATHS:
        return table.where(F.col("path").isin(few))
    first, last = paths.agg(F.min("path"), F.max("path")).first()
    return table.where(F.col("path").between(first, last))


def parcel_series(study: Study, atlases=DEFAULT_ATLAS, with_status: bool = False, paths: DataFrame | None = None):
    """Parcel means ``(path, t, atlas, parcel, value)`` of usable images, optionally limited to ``paths``."""
    voxels = study.table("voxel_values", "path", "t", "voxel", "value")
    headers = study.table("image_headers", "path", "dims")
    if paths is not None:
        # The parcellation joins voxel rows to the ids of these images, which selects the voxels without a second join.
        voxels = near_paths(voxels, paths)
        headers = headers.join(paths.select("path"), "path", "left_semi")
    return parcels.parcellate(voxels, headers, study.table("atlas_voxels", "atlas", "voxel", "label"), atlases,
                              study.grid, with_status=with_status)