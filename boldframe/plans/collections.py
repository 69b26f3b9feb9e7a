"""Collection jobs: reduce selected images to parcel series, assess scans, and store what passes.

Each job writes the unfiltered collection first and filters the stored table, so trying other
quality limits later needs no new pass over the voxels. Status rows say why a scan was rejected
(unusable image) or dropped (quality), and a small report counts kept and total scans.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from boldframe.operators import parcels, quality
from boldframe.operators.ranking import with_ranks
from boldframe.plans import common
from boldframe.plans.common import DEFAULT_ATLAS, SCAN_KEY, open_study
from boldframe.plans.files import count_selected_inputs, require_inputs
from boldframe.session import job_dir, materialize
from boldframe.sources import collections as coll
from boldframe.sources import tsv
from boldframe.sources.tables import Study

SCAN_SORT = ("subject", "session", "run", "t", "parcel")


@dataclass
class CollectionRun:
    """Stored tables of one run: both collections, status rows and kept/total counts."""

    unfiltered: DataFrame
    filtered: DataFrame
    status: DataFrame
    report: DataFrame


def _rejections(scans: DataFrame, integrity: DataFrame) -> DataFrame:
    """Status rows for chosen images that cannot be reduced (no header, no data, truncated, off grid)."""
    joined = scans.join(integrity.select("path", "status"), "path", "left")
    return joined.where(F.col("status").isNull() | (F.col("status") != "ok")).select(
        *SCAN_KEY, "path", F.lit("rejected").alias("stage"),
        F.coalesce(F.col("status"), F.lit("no_header")).alias("reason"))


def _report(product: str, unfiltered: DataFrame, passing: DataFrame) -> DataFrame:
    """``(product, kept, total)``: scans of the unfiltered collection that are among ``passing``, out of all its scans."""
    kept = passing.select(*SCAN_KEY).distinct().withColumn("_kept", F.lit(True))
    scans = unfiltered.select(*SCAN_KEY).distinct().join(kept, SCAN_KEY, "left")
    return scans.agg(F.count_if(F.col("_kept").isNotNull()).cast("bigint").alias("kept"),
                     F.count("*").cast("bigint").alias("total")).select(F.lit(product).alias("product"), "kept", "total")


def collect_preprocessed_run(study: Study, atlas: str = DEFAULT_ATLAS, fd_max: float = 0.5,
                             dvars_max: float = 50.0) -> CollectionRun:
    """Reduce each preprocessed rest scan to parcel means and keep scans that pass the motion rule.

    Fails when the atlas is invalid or when no image, confounds table or atlas image is selected.
    """
    require_inputs(count_selected_inputs(study.spark, study.root, atlas),
                   ("preproc_image", "confounds", "atlas_image"))
    scans = materialize(common.preset_scans(study, "preproc_image", atlas), "preproc-scans")
    means, integrity = common.parcel_series(study, atlas, with_status=True, paths=scans)
    rows = means.join(scans, "path").select(*SCAN_KEY, "t", "parcel", "value", "atlas")
    unfiltered = coll.stored(rows, "preproc-full", coll.SCAN_COLLECTION, SCAN_SORT)
    verdicts = common.motion_verdicts(study, scans.select(*SCAN_KEY), fd_max, dvars_max)
    filtered = coll.stored(quality.keep_passing(unfiltered, verdicts), "preproc-filtered",
                           coll.SCAN_COLLECTION, SCAN_SORT)
    dropped = (verdicts.where(~F.col("passed")).join(scans, SCAN_KEY)
               .select(*SCAN_KEY, "path", F.lit("quality").alias("stage"), F.col("reason")))
    status = _rejections(scans, integrity).unionByName(dropped)
    return CollectionRun(unfiltered, filtered, materialize(status, "preproc-status"),
                         materialize(_report("preproc", unfiltered, filtered), "preproc-report"))


def collect_preprocessed(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS, fd_max: float = 0.5,
                         dvars_max: float = 50.0) -> DataFrame:
    """Stored parcel series of preprocessed scans that pass the motion rule."""
    run = collect_preprocessed_run(open_study(spark, tables_dir), atlas, fd_max, dvars_max)
    return run.filtered.select(*SCAN_KEY, "t", "parcel", "value")


def collection_report(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Why each scan left the preprocessed and denoised collections, with kept and total counts.

    One row per rejected or dropped scan (``stage`` is `rejected` for an unusable image and
    `quality` for a failed rule), followed by one `kept` row per product whose ``reason`` holds
    ``kept/total``.
    """
    study = open_study(spark, tables_dir)
    runs = {"preproc": collect_preprocessed_run(study, atlas), **collect_denoised_run(study, atlas)}
    parts = []
    for product, run in runs.items():
        parts.append(run.status.select(F.lit(product).alias("product"), *SCAN_KEY, "path", "stage", "reason"))
        parts.append(run.report.select(
            "product", *[F.lit(None).cast(t).alias(c) for c, t in (("subject", "string"), ("session", "string"),
                                                                    ("run", "int"), ("path", "string"))],
            F.lit("kept").alias("stage"),
            F.concat_ws("/", F.col("kept").cast("string"), F.col("total").cast("string")).alias("reason")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _table_scans(study: Study, atlas: str) -> tuple[DataFrame, DataFrame]:
    """Precomputed parcel tables of the atlas in any space (greatest path per scan), and their lines."""
    files = common.catalog_of(study)
    chosen = files.where((F.col("seg") == atlas) & (F.col("stat") == "mean") & (F.col("suffix") == "timeseries")
                         & (F.col("extension") == ".tsv") & F.col("run_int").isNotNull()
                         & F.col("sub").isNotNull() & F.col("ses").isNotNull())
    tables = chosen.groupBy(F.col("sub").alias("subject"), F.col("ses").alias("session"),
                            F.col("run_int").alias("run")).agg(F.max("path").alias("path"))
    lines = study.table("tsv_lines", "path", "line_no", "line")
    return tables, lines.join(tables.select("path"), "path", "left_semi")


def collect_denoised_run(study: Study, atlas: str = DEFAULT_ATLAS, max_share: float = 0.5) -> dict[str, CollectionRun]:
    """The two denoised products, each filtered by the outlier rule computed once for all scans.

    `bold`: parcel means of denoised images; `time`: the precomputed parcel tables.
    """
    require_inputs(count_selected_inputs(study.spark, study.root, atlas),
                   ("denoised_image", "parcel_table", "atlas_image"))
    images = materialize(common.preset_scans(study, "denoised_image", atlas), "denoised-scans")
    tables, table_lines = _table_scans(study, atlas)
    tables = materialize(tables, "denoised-tables")
    means, integrity = common.parcel_series(study, atlas, with_status=True, paths=images)
    bold = means.join(images, "path").select(*SCAN_KEY, "t", "parcel", "value", "atlas")
    time = (tsv.parcel_values(table_lines).join(tables, "path")
            .select(*SCAN_KEY, "t", "parcel", "value", F.lit(atlas).alias("atlas")))
    all_scans = images.select(*SCAN_KEY).unionByName(tables.select(*SCAN_KEY)).distinct()
    # One row per scan, stored because both products filter and report by it: the outlier tables are parsed once.
    verdicts = materialize(common.outlier_verdicts(study, all_scans, max_share), "denoised-verdicts")
    failed = verdicts.where(~F.col("passed")).select(*SCAN_KEY, F.when(F.col("qc_path").isNull(), "no_qc_file").when(
        F.col("outlier_share").isNull(), "no_frames").otherwise("outlier_share").alias("reason"))
    runs = {}
    for product, rows, scans, rejected in (("bold", bold, images, _rejections(images, integrity)),
                                           ("time", time, tables, None)):
        unfiltered = coll.stored(rows, f"denoised-{product}-full", coll.SCAN_COLLECTION, SCAN_SORT)
        filtered = coll.stored(quality.keep_passing(unfiltered, verdicts), f"denoised-{product}-filtered",
                               coll.SCAN_COLLECTION, SCAN_SORT)
        dropped = failed.join(scans, SCAN_KEY).select(*SCAN_KEY, "path", F.lit("quality").alias("stage"), "reason")
        status = dropped if rejected is None else rejected.unionByName(dropped)
        runs[product] = CollectionRun(unfiltered, filtered, materialize(status, f"denoised-{product}-status"),
                                      materialize(_report(product, unfiltered, verdicts.where("passed")), f"denoised-{product}-report"))
    return runs


def collect_denoised(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Both stored denoised collections, kept when the scan's outlier share is at most half."""
    runs = collect_denoised_run(open_study(spark, tables_dir), atlas)
    parts = [run.filtered.select(F.lit(product).alias("product"), *SCAN_KEY, "t", "parcel", "value")
             for product, run in runs.items()]
    return parts[0].unionByName(parts[1])


def write_parcel_collection(spark: SparkSession, tables_dir: str, atlases=("Coarse16", "Fine32")) -> DataFrame:
    """Parcel series of usable images for several atlases, written by atlas and read back unchanged."""
    means = common.parcel_series(open_study(spark, tables_dir), list(atlases))
    back = coll.stored(means, "parcel-collection", coll.PATH_COLLECTION, ("path", "t", "parcel"))
    return back.select("atlas", "path", "t", "parcel", "value")


def _read_previous(spark: SparkSession, previous: str | None):
    """Rows and fingerprints of a previous cache; empty when absent or left unfinished by a stop."""
    empty_rows = spark.createDataFrame([], coll.CACHE_ROWS)
    empty_scans = spark.createDataFrame([], coll.CACHE_SCANS)
    if not previous:
        return empty_rows, empty_scans
    try:
        scans = spark.read.schema(coll.CACHE_SCANS).parquet(f"{previous}/scans")
        rows = spark.read.schema(coll.CACHE_ROWS).parquet(f"{previous}/rows")
    except AnalysisException:
        return empty_rows, empty_scans
    return rows, scans


def _atlas_content(study: Study, atlas: str) -> str:
    """A digest of the atlas's voxel labels and grid, whatever order its rows are stored in."""
    labels = study.table("atlas_voxels", "atlas", "voxel", "label").where(F.col("atlas") == atlas).distinct()
    total = labels.agg(F.count("*"), F.sum(F.xxhash64("voxel", "label").cast("decimal(38,0)"))).first()
    return ":".join(map(str, (*study.grid, *total)))


@dataclass
class CacheRefresh:
    """A rebuilt cache: its folder, its rows, and which scans were reused or recomputed."""

    path: str
    rows: DataFrame
    reused: DataFrame
    recomputed: DataFrame


CACHE_KEY = [*SCAN_KEY, "path", "atlas"]
FINGERPRINT = [*SCAN_KEY, "path", "size_bytes", "modified_at", "atlas", "atlas_content"]
CHUNK_SCANS = 5_000


def _digests(rows: DataFrame) -> DataFrame:
    """Row count and digest of each cached scan; the digest changes with any value, not with the order of rows."""
    return rows.groupBy(*CACHE_KEY).agg(F.count("*").alias("n_rows"), F.bit_xor(F.xxhash64("t", "parcel", "value")).alias("digest"))


def _add_to_cache(out: str, rows: DataFrame, scans: DataFrame) -> None:
    """Append the rows of ``scans`` to a cache, then their fingerprints, which make them count as finished.

    Digests are taken from the stored rows. Scans without rows (rejected images) are fingerprinted too, so that they are
    not decoded again.
    """
    coll.write_collection(rows.select(*coll.CACHE_ROWS.fieldNames()), f"{out}/rows", sort_by=SCAN_SORT, mode="append")
    stored = common.near_paths(rows.sparkSession.read.schema(coll.CACHE_ROWS).parquet(f"{out}/rows"), scans)
    finished = scans.join(_digests(stored), CACHE_KEY, "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    finished.select(*coll.CACHE_SCANS.fieldNames()).write.mode("append").parquet(f"{out}/scans")


def refresh_cache_run(study: Study, cache_root: str, previous: str | None = None, atlas: str = DEFAULT_ATLAS,
                      no_cache: bool = False, chunk_scans: int = CHUNK_SCANS) -> CacheRefresh:
    """Rebuild the unfiltered collection, recomputing only new or changed images.

    An image is unchanged when its path, size, modification time and the atlas (its name and its
    labels) match a stored fingerprint, and the stored rows of that scan still have the digest recorded
    with it. Images are reduced in chunks of neighbouring paths, each finished by its fingerprints. ``previous``
    may be the folder of a run that was stopped: its finished chunks are reused, and rows of an unfinished one
    are not trusted. Inputs no longer listed are dropped. ``no_cache`` recomputes everything and still writes a
    fresh cache.
    """
    spark = study.spark
    parcels.require_valid_atlases(study.table("atlas_voxels", "atlas", "voxel", "label"), [atlas])
    listing = study.table("dataset_files", "path", "size_bytes", "modified_at").dropDuplicates(["path"])
    scans = materialize(common.preset_scans(study, "preproc_image", atlas).join(listing, "path")
                        .withColumn("atlas", F.lit(atlas)).withColumn("atlas_content", F.lit(_atlas_content(study, atlas))),
                        "cache-scans")
    prev_rows, prev_scans = _read_previous(spark, None if no_cache else previous)
    intact = _digests(prev_rows).withColumnsRenamed({"n_rows": "_n", "digest": "_digest"})
    complete = prev_scans.join(intact, CACHE_KEY, "left").where(
        (F.coalesce("_n", F.lit(0)) == F.col("n_rows")) & F.col("digest").eqNullSafe(F.col("_digest")))
    reusable = materialize(scans.join(complete, FINGERPRINT, "left_semi"), "cache-reused")
    todo = with_ranks(scans.join(reusable, FINGERPRINT, "left_anti"), "path")

    out = f"{cache_root.rstrip('/')}/cache-{uuid.uuid4().hex[:12]}"
    _add_to_cache(out, prev_rows.join(reusable, CACHE_KEY, "left_semi"), reusable)
    for first in range(0, todo.count(), chunk_scans):
        chunk = materialize(todo.where(F.col("rank").between(first + 1, first + chunk_scans)).drop("rank"), "cache-chunk")
        means = common.parcel_series(study, atlas, paths=chunk)
        _add_to_cache(out, means.join(chunk.select(*SCAN_KEY, "path"), "path"), chunk)
    return CacheRefresh(out, spark.read.schema(coll.CACHE_ROWS).parquet(f"{out}/rows"), reusable.select(*SCAN_KEY),
                        todo.select(*SCAN_KEY))


def refresh_collection_cache(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Unfiltered parcel collection rebuilt twice: from nothing, then reusing the first run's cache.

    The second run finds every image unchanged and recomputes nothing; its rows are returned.
    """
    study = open_study(spark, tables_dir)
    root = job_dir(spark, "parcel-cache")
    first = refresh_cache_run(study, root, None, atlas)
    second = refresh_cache_run(study, root, first.path, atlas)
    return second.rows.select(*SCAN_KEY, "t", "parcel", "value")
