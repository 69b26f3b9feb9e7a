"""Scan quality: per-frame motion flags and the two per-scan rules that decide which scans to keep.

The motion rule counts every frame of the confounds table (a missing value is a good frame), while
the outlier rule averages only frames that hold a value. Both are hash aggregates per table with
map-side partial aggregation, so a subject with many scans only adds rows to its groups' partial
sums and never concentrates raw frames in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boldframe.operators.parcels import not_nan

SCAN_KEY = ("subject", "session", "run")


def exceeds(value: str | Column, limit: float) -> Column:
    """value > limit, strictly; a NULL or NaN value never exceeds."""
    return F.coalesce(not_nan(value) > F.lit(float(limit)), F.lit(False))


def bad_frame(fd_max: float, dvars_max: float, fd: str = "framewise_displacement", dvars: str = "dvars") -> Column:
    """A frame is bad when its displacement or its DVARS is strictly above its limit."""
    return exceeds(fd, fd_max) | exceeds(dvars, dvars_max)


def flag_frames(frames: DataFrame, fd_max: float, dvars_max: float) -> DataFrame:
    """``(path, t, bad)`` for every frame of a confounds frame table."""
    return frames.select("path", "t", bad_frame(fd_max, dvars_max).alias("bad"))


def censor_frames(frames: DataFrame, fd_max: float = 0.2) -> DataFrame:
    """``(path, t, outlier)``: displacement strictly above ``fd_max``."""
    return frames.select("path", "t", exceeds("framewise_displacement", fd_max).alias("outlier"))


def match_tables(scans: DataFrame, tables: DataFrame) -> DataFrame:
    """``scans`` with ``qc_path``: the scan's table, NULL when none."""
    return scans.join(tables, list(SCAN_KEY), "left")


def motion_table_stats(frames: DataFrame, status: DataFrame, fd_max: float, dvars_max: float) -> DataFrame:
    """Per confounds table: ``has_columns``, ``n_frames`` and ``n_bad`` under the motion rule."""
    counts = frames.groupBy("path").agg(
        F.count("*").alias("n_frames"), F.count_if(bad_frame(fd_max, dvars_max)).alias("n_bad"))
    has = ~F.array_contains("missing_columns", "framewise_displacement") & ~F.array_contains("missing_columns", "dvars")
    return status.select("path", has.alias("has_columns")).join(counts, "path", "left")


def motion_verdicts(matched: DataFrame, stats: DataFrame) -> DataFrame:
    """Motion rule per scan: at most half of all frames bad, with a reason for every outcome.

    ``matched`` holds scan keys and ``qc_path``; ``stats`` comes from :func:`motion_table_stats`.
    """
    joined = matched.join(stats, matched["qc_path"] == stats["path"], "left").drop(stats["path"])
    reason = (F.when(F.col("qc_path").isNull() | F.col("has_columns").isNull(), F.lit("no_qc_file"))
              .when(~F.col("has_columns"), F.lit("missing_column"))
              .when(F.coalesce(F.col("n_frames"), F.lit(0)) == 0, F.lit("empty_table"))
              .when(2 * F.col("n_bad") > F.col("n_frames"), F.lit("too_many_bad_frames"))
              .otherwise(F.lit("ok")))
    usable = F.col("has_columns") & (F.col("n_frames") > 0)
    return joined.select(
        *[c for c in matched.columns if c != "qc_path"], "qc_path",
        F.when(usable, F.col("n_frames")).cast("bigint").alias("n_frames"),
        F.when(usable, F.col("n_bad")).cast("bigint").alias("n_bad"),
        (reason == "ok").alias("passed"), reason.alias("reason"))


def outlier_share(outlier_frames: DataFrame) -> DataFrame:
    """Per outlier table: mean of its non-missing flags (NULL when none)."""
    return outlier_frames.groupBy("path").agg(F.avg(not_nan("framewise_displacement")).alias("outlier_share"))


def outlier_verdicts(matched: DataFrame, shares: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Outlier rule per scan: passes when the censored share is at most ``max_share``."""
    joined = matched.join(shares, matched["qc_path"] == shares["path"], "left").drop(shares["path"])
    share = F.when(F.col("qc_path").isNotNull(), F.col("outlier_share"))
    return joined.select(
        *[c for c in matched.columns if c != "qc_path"], "qc_path", share.alias("outlier_share"),
        F.coalesce(share <= F.lit(max_share), F.lit(False)).alias("passed"))


def keep_passing(rows: DataFrame, verdicts: DataFrame, keys=SCAN_KEY) -> DataFrame:
    """Rows of scans whose verdict passed; whole scans are kept or dropped, never single frames."""
    passing = verdicts.where(F.col("passed")).select(*keys)
    return rows.join(passing, list(keys), "left_semi")


def retention(verdicts: DataFrame, product: str) -> DataFrame:
    """``(product, kept, total)`` for one product's verdicts."""
    return verdicts.agg(F.count_if(F.col("passed")).alias("kept"), F.count("*").alias("total")) \
        .select(F.lit(product).alias("product"), F.col("kept").cast("bigint"), F.col("total").cast("bigint"))
