"""Jobs that set the connectivity of all scans beside each other or beside a measure of the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.functions.entities import entity, file_name
from boldframe.operators import connectivity, signal
from boldframe.operators.parcels import broadcast_if_small
from boldframe.plans import common
from boldframe.plans.common import DEFAULT_ATLAS, SCAN_KEY, open_study
from boldframe.plans.signal import marked_table_frames
from boldframe.session import materialize
from boldframe.sources import tsv
from boldframe.sources.tables import Study


def scan_profiles(study: Study, atlas: str | None = None) -> DataFrame:
    """``atlas``, the scan and its ``profile`` from precomputed parcel tables, for one atlas or all.

    Tables without a run are left out; of several for one atlas and scan, the greatest path counts.
    """
    tables = common.lines_tables(tsv.parcel_table_lines(study.table("tsv_lines", "path", "line_no", "line")))
    tables = tables.withColumn("atlas", entity(file_name("path"), "seg")).where("run is not null")
    tables = tables.where(F.col("atlas") == atlas) if atlas else tables
    chosen = tables.groupBy("atlas", *SCAN_KEY).agg(F.max("path").alias("path"))
    # A short number for each table: grouping sorts all values by it, and a path would make each row several times as long.
    chosen = materialize(chosen.withColumn("table_id", F.monotonically_increasing_id()), "profile-tables")
    frames = marked_table_frames(study).join(chosen.select("path"), "path", "left_semi")
    numbered = frames.join(broadcast_if_small(chosen.select("path", "table_id")), "path")
    profiles = signal.connectivity_profiles(numbered, key="table_id")
    return chosen.join(profiles, "table_id").select("atlas", *SCAN_KEY, "profile")


def find_mislabelled_scans(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Each denoised scan's closest match within its subject and among all others; a scan closer to another is suspect."""
    return connectivity.closest_scans(scan_profiles(open_study(spark, tables_dir), atlas))


def motion_effect_on_connectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each parcel pair's connectivity goes with head motion across denoised scans: what denoising has left behind."""
    study = open_study(spark, tables_dir)
    lines = common.confound_lines(study)
    moved = tsv.named_frames(lines, ("framewise_displacement",)).where(signal.finite("framewise_displacement"))
    motion = moved.groupBy(F.col("path").alias("qc_path")).agg(F.avg("framewise_displacement").alias("measure"))
    scans = common.scan_table_paths(lines).join(motion, "qc_path")
    profiles = scan_profiles(study).join(scans, SCAN_KEY, "left")
    return connectivity.correlation_with_measure(profiles).withColumnRenamed("r", "motion_r")
