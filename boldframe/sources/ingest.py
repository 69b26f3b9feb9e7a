"""Building a study's tables from its folder tree.

One listing of the tree drives everything else: images (``.nii``/``.nii.gz``) are decoded once into
a staging table that is split into headers and voxel rows, atlas label images become atlas maps,
text tables become numbered lines, and JSON files become sidecar documents. Each table is written
as Parquet under ``out_dir`` with the names the jobs read, so a job runs on an ingested tree exactly
as on tables prepared any other way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.functions.entities import entity, file_name
from boldframe.sources import files, nifti
from boldframe.sources.tables import table_path


def _write(df: DataFrame, out_dir: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(table_path(out_dir, name))


def atlas_labels_from_lines(lines: DataFrame) -> DataFrame:
    """Atlas label tables (`index`, `label` columns) as ``(atlas, parcel_index, label)``."""
    cells = F.split(F.regexp_replace("line", "\r+$", ""), "\t")
    header = lines.where(F.col("line_no") == 0).select(
        "path", F.array_position(cells, "index").alias("_i"), F.array_position(cells, "label").alias("_l"))
    body = lines.where(F.col("line_no") > 0).select("path", cells.alias("_c"))
    atlas = entity(file_name("path"), "atlas")
    joined = body.join(header, "path").where((F.col("_i") > 0) & (F.col("_l") > 0))
    return joined.select(atlas.alias("atlas"), F.get("_c", F.col("_i") - 1).try_cast("int").alias("parcel_index"),
                         F.get("_c", F.col("_l") - 1).alias("label")).where(F.col("parcel_index").isNotNull())


def ingest_study(spark: SparkSession, study_root: str, out_dir: str) -> dict[str, str]:
    """Write the listing, image, atlas, text-table and sidecar tables of the tree under ``study_root``.

    Returns the written table paths by name. Each kind of file is read straight from the tree with a
    file-name glob, so no list of files passes through the driver. Atlas images are recognised by
    their ``atlas`` entity and ``dseg`` suffix; label tables by ``atlas`` and a ``_dseg.tsv`` ending.
    Images that cannot be decoded are listed in ``image_status``.
    """
    _write(files.list_files(spark, study_root), out_dir, "dataset_files")
    name = file_name("path")
    is_atlas = entity(name, "atlas").isNotNull() & F.substring_index(name, ".", 1).endswith("_dseg")

    staging = table_path(out_dir, "decoded_images")
    nifti.read_images(spark, study_root, glob="*.nii*", recursive=True).write.mode("errorifexists").parquet(staging)
    decoded = spark.read.parquet(staging)
    headers = nifti.image_headers(decoded)
    _write(headers.where(F.col("status") == "ok").drop("status"), out_dir, "image_headers")
    _write(headers.where(F.col("status") != "ok").select("path", "status"), out_dir, "image_status")
    voxels = nifti.voxel_values(decoded)
    scans = headers.where(F.size("dims") == 4).select("path")
    _write(voxels.join(scans, "path", "left_semi"), out_dir, "voxel_values")
    atlases = headers.where(is_atlas & (F.size("dims") == 3)).select("path", entity(name, "atlas").alias("atlas"))
    _write(voxels.join(atlases, "path").select("atlas", "voxel", F.col("value").alias("label")), out_dir,
           "atlas_voxels")

    lines = files.read_lines(spark, study_root, glob="*.tsv", recursive=True)
    label_table = entity(file_name("path"), "atlas").isNotNull() & F.col("path").endswith("_dseg.tsv")
    _write(lines.where(~label_table), out_dir, "tsv_lines")
    _write(atlas_labels_from_lines(lines.where(label_table)), out_dir, "atlas_labels")
    _write(files.read_sidecar_docs(spark, study_root, glob="*.json", recursive=True), out_dir, "sidecar_docs")
    written = ("dataset_files", "image_headers", "image_status", "voxel_values", "atlas_voxels", "tsv_lines",
               "atlas_labels", "sidecar_docs")
    return {n: table_path(out_dir, n) for n in written}
