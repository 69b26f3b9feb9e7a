"""Jobs that assess scan quality from the confounds and outlier tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.operators import quality
from boldframe.plans import common
from boldframe.plans.common import SCAN_KEY, open_study
from boldframe.sources import tsv

DEFAULT_FD_MAX = 0.5
DEFAULT_DVARS_MAX = 50.0
CENSOR_FD_MAX = 0.2
SWEEP_FD = (0.2, 0.3, 0.5, 0.9)
SWEEP_DVARS = (30.0, 50.0, 80.0)


def parse_confound_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-frame motion and signal values of every confounds table, columns matched by header name."""
    return common.confound_frames(open_study(spark, tables_dir))


def confound_table_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per confounds table: `ok`, `header_only` or the column names it lacks."""
    return tsv.table_status(common.confound_lines(open_study(spark, tables_dir)))


def flag_bad_frames(spark: SparkSession, tables_dir: str, fd_max: float = DEFAULT_FD_MAX,
                    dvars_max: float = DEFAULT_DVARS_MAX) -> DataFrame:
    """Each confounds frame flagged bad when displacement or DVARS is strictly above its limit."""
    frames = tsv.named_frames(common.confound_lines(open_study(spark, tables_dir)), ("framewise_displacement", "dvars"))
    return quality.flag_frames(frames, fd_max, dvars_max)


def motion_quality(spark: SparkSession, tables_dir: str, fd_max: float = DEFAULT_FD_MAX,
                   dvars_max: float = DEFAULT_DVARS_MAX) -> DataFrame:
    """Per preprocessed scan: frame and bad-frame counts, whether it passes, and why."""
    study = open_study(spark, tables_dir)
    verdicts = common.motion_verdicts(study, common.preproc_scan_keys(study), fd_max, dvars_max)
    return verdicts.select(*SCAN_KEY, "n_frames", "n_bad", "passed", "reason")


def outlier_quality(spark: SparkSession, tables_dir: str, max_share: float = 0.5) -> DataFrame:
    """Per denoised scan: share of censored frames among frames with a value, and whether it passes."""
    study = open_study(spark, tables_dir)
    scans = common.preset_scans(study, "denoised_image").select(*SCAN_KEY)
    return common.outlier_verdicts(study, scans, max_share).select(*SCAN_KEY, "outlier_share", "passed")


def retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans kept by the quality rule out of all scans, per product."""
    preproc = motion_quality(spark, tables_dir)
    denoised = outlier_quality(spark, tables_dir)
    return quality.retention(preproc, "preproc").unionByName(quality.retention(denoised, "denoised"))


def qc_threshold_sweep(spark: SparkSession, tables_dir: str, fd_limits=SWEEP_FD,
                       dvars_limits=SWEEP_DVARS) -> DataFrame:
    """Passing preprocessed scans for every pair of limits, from one pass over the frames.

    Bad frames are counted for all limit pairs in the same aggregate, then each scan's verdicts are
    unpivoted to one row per pair and summed.
    """
    study = open_study(spark, tables_dir)
    lines = common.confound_lines(study)
    pairs = [(float(f), float(d)) for f in fd_limits for d in dvars_limits]
    frames = tsv.named_frames(lines, ("framewise_displacement", "dvars"))
    counts = frames.groupBy("path").agg(
        F.count("*").alias("n_frames"),
        *[F.count_if(quality.bad_frame(f, d)).alias(f"_bad{i}") for i, (f, d) in enumerate(pairs)])
    status = tsv.table_status(lines, ("framewise_displacement", "dvars"))
    usable = status.where(F.size("missing_columns") == 0).select("path")
    stats = counts.join(usable, "path", "left_semi")
    scans = common.preproc_scan_keys(study)
    matched = quality.match_tables(scans, common.scan_table_paths(lines))
    joined = matched.join(stats, matched["qc_path"] == stats["path"], "left")
    per_pair = F.array(*[F.struct(F.lit(f).alias("fd_max"), F.lit(d).alias("dvars_max"),
                                  F.coalesce((F.col("n_frames") > 0) & (2 * F.col(f"_bad{i}") <= F.col("n_frames")),
                                             F.lit(False)).alias("passed"))
                         for i, (f, d) in enumerate(pairs)])
    verdicts = joined.select(F.inline(per_pair))
    return verdicts.groupBy("fd_max", "dvars_max").agg(
        F.count_if("passed").cast("bigint").alias("kept"), F.count("*").cast("bigint").alias("total"))


def motion_summary_by_subject(spark: SparkSession, tables_dir: str, fd_max: float = DEFAULT_FD_MAX,
                              dvars_max: float = DEFAULT_DVARS_MAX) -> DataFrame:
    """Per subject and session: scan count, mean and largest displacement, share of bad frames."""
    study = open_study(spark, tables_dir)
    lines = common.confound_lines(study)
    scans = common.preproc_scan_keys(study)
    matched = quality.match_tables(scans, common.scan_table_paths(lines))
    frames = tsv.named_frames(lines, ("framewise_displacement", "dvars"))
    fd = quality.not_nan("framewise_displacement")
    per_table = frames.groupBy("path").agg(
        F.sum(fd).alias("_fd_sum"), F.count(fd).alias("_fd_n"), F.max(fd).alias("_fd_max"),
        F.count_if(quality.bad_frame(fd_max, dvars_max)).alias("_bad"), F.count("*").alias("_frames"))
    joined = matched.join(per_table, matched["qc_path"] == per_table["path"], "left")
    out = joined.groupBy("subject", "session").agg(
        F.count("*").cast("bigint").alias("n_scans"), F.sum("_fd_sum").alias("_s"), F.sum("_fd_n").alias("_n"),
        F.max("_fd_max").alias("max_fd"), F.sum("_bad").alias("_b"), F.sum("_frames").alias("_f"))
    return out.select("subject", "session", "n_scans",
                      F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("mean_fd"), "max_fd",
                      F.when(F.col("_f") > 0, F.col("_b") / F.col("_f")).alias("bad_share"))


def censor_frames(spark: SparkSession, tables_dir: str, fd_max: float = CENSOR_FD_MAX) -> DataFrame:
    """Each confounds frame marked as an outlier when its displacement is strictly above ``fd_max``."""
    frames = tsv.named_frames(common.confound_lines(open_study(spark, tables_dir)), ("framewise_displacement",))
    return quality.censor_frames(frames, fd_max)


def require_min_time(spark: SparkSession, tables_dir: str, fd_max: float = CENSOR_FD_MAX,
                     min_seconds: float = 0.0) -> DataFrame:
    """Per scan with a confounds table: uncensored time in seconds and whether it meets the minimum.

    A minimum of 0 disables the check, so every scan passes.
    """
    study = open_study(spark, tables_dir)
    lines = common.confound_lines(study)
    scans = common.preset_scans(study, "preproc_image")
    headers = study.table("image_headers", "path", "tr_seconds")
    matched = quality.match_tables(scans, common.scan_table_paths(lines)).where(F.col("qc_path").isNotNull())
    frames = tsv.named_frames(lines, ("framewise_displacement",))
    per_table = frames.groupBy("path").agg(
        F.count("*").alias("n_frames"), F.count_if(quality.exceeds("framewise_displacement", fd_max)).alias("n_censored"))
    joined = (matched.join(headers, "path", "left").drop("path")
              .join(per_table, F.col("qc_path") == per_table["path"], "left"))
    n_frames = F.coalesce(F.col("n_frames"), F.lit(0)).cast("bigint")
    n_censored = F.coalesce(F.col("n_censored"), F.lit(0)).cast("bigint")
    seconds = (n_frames - n_censored) * F.col("tr_seconds")
    passed = F.lit(True) if min_seconds <= 0 else F.coalesce(seconds >= F.lit(float(min_seconds)), F.lit(False))
    return joined.select(*SCAN_KEY, n_frames.alias("n_frames"), n_censored.alias("n_censored"),
                         seconds.alias("uncensored_seconds"), passed.alias("passed"))


def check_outlier_tables(spark: SparkSession, tables_dir: str, fd_max: float = CENSOR_FD_MAX) -> DataFrame:
    """Per scan with both tables: stored outlier flags compared with censoring recomputed from confounds."""
    study = open_study(spark, tables_dir)
    conf_lines = common.confound_lines(study)
    out_lines = common.outlier_lines(study)
    pairs = (common.scan_table_paths(conf_lines).withColumnRenamed("qc_path", "conf_path")
             .join(common.scan_table_paths(out_lines).withColumnRenamed("qc_path", "out_path"), SCAN_KEY))
    expected = tsv.named_frames(conf_lines, ("framewise_displacement",)).select(
        F.col("path").alias("conf_path"), "t",
        F.when(quality.exceeds("framewise_displacement", fd_max), 1.0).otherwise(0.0).alias("_expected"))
    stored = tsv.named_frames(out_lines, ("framewise_displacement",)).select(
        F.col("path").alias("out_path"), "t", F.col("framewise_displacement").alias("_stored"))
    conf_n = expected.groupBy("conf_path").agg(F.count("*").alias("n_frames_conf"))
    out_n = stored.groupBy("out_path").agg(F.count("*").alias("n_frames_out"))
    both = (pairs.join(expected, "conf_path").join(stored, ["out_path", "t"])
            .where(F.col("_stored").isNotNull() & (F.col("_stored") != F.col("_expected")))
            .groupBy(*SCAN_KEY).agg(F.count("*").alias("n_mismatch")))
    return (pairs.join(conf_n, "conf_path", "left").join(out_n, "out_path", "left").join(both, SCAN_KEY, "left")
            .select(*SCAN_KEY, F.coalesce("n_frames_conf", F.lit(0)).cast("bigint").alias("n_frames_conf"),
                    F.coalesce("n_frames_out", F.lit(0)).cast("bigint").alias("n_frames_out"),
                    F.coalesce("n_mismatch", F.lit(0)).cast("bigint").alias("n_mismatch")))


def scan_quality_overview(spark: SparkSession, tables_dir: str, fd_max: float = DEFAULT_FD_MAX,
                          dvars_max: float = DEFAULT_DVARS_MAX, max_share: float = 0.5) -> DataFrame:
    """Per scan: the motion verdict of its preprocessed image beside the outlier verdict of its
    denoised image, and whether it passes both. A scan missing from one product has NULLs there."""
    motion = motion_quality(spark, tables_dir, fd_max, dvars_max).select(
        *SCAN_KEY, F.col("passed").alias("motion_passed"), F.col("reason").alias("motion_reason"))
    outliers = outlier_quality(spark, tables_dir, max_share).select(
        *SCAN_KEY, "outlier_share", F.col("passed").alias("outlier_passed"))
    both = motion.join(outliers, SCAN_KEY, "full_outer")
    return both.select(*SCAN_KEY, "motion_passed", "motion_reason", "outlier_share", "outlier_passed",
                       F.coalesce(F.col("motion_passed") & F.col("outlier_passed"), F.lit(False)).alias("passed_both"))


def frame_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preprocessed scan: frames promised by the image header, frames present in its voxel rows,
    and frame rows of its confounds and outlier tables, with whether all that exist agree."""
    study = open_study(spark, tables_dir)
    scans = common.preset_scans(study, "preproc_image")
    headers = study.table("image_headers", "path", "dims").where(F.size("dims") == 4).select(
        "path", F.get("dims", 3).cast("bigint").alias("header_frames"))
    voxel_frames = (study.table("voxel_values", "path", "t").join(scans.select("path"), "path", "left_semi")
                    .groupBy("path").agg(F.count_distinct("t").alias("voxel_frames")))
    conf_lines, out_lines = common.confound_lines(study), common.outlier_lines(study)
    conf = (common.scan_table_paths(conf_lines)
            .join(conf_lines.where(F.col("line_no") > 0).groupBy("path").agg(F.count("*").alias("confound_frames"))
                  .withColumnRenamed("path", "qc_path"), "qc_path", "left").drop("qc_path"))
    outl = (common.scan_table_paths(out_lines)
            .join(out_lines.where(F.col("line_no") > 0).groupBy("path").agg(F.count("*").alias("outlier_frames"))
                  .withColumnRenamed("path", "qc_path"), "qc_path", "left").drop("qc_path"))
    joined = (scans.join(headers, "path", "left").join(voxel_frames, "path", "left")
              .join(conf, SCAN_KEY, "left").join(outl, SCAN_KEY, "left"))
    counts = ["header_frames", "voxel_frames", "confound_frames", "outlier_frames"]
    present = F.filter(F.array(*[F.col(c).cast("bigint") for c in counts]), lambda c: c.isNotNull())
    agree = F.size(F.array_distinct(present)) <= 1
    return joined.select(*SCAN_KEY, "path", *[F.col(c).cast("bigint").alias(c) for c in counts], agree.alias("consistent"))
