"""File catalog of a study: one row per listed path with the entities of its file name.

The listing may repeat a path (identical rows); the catalog keeps it once. Selections ("presets")
are plain conjunctions of entity equalities, so Catalyst can evaluate them while it scans the
listing and no file is ever opened to choose it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boldframe.functions.entities import entity_columns

SPACE = "MNI152NLin6Asym"

# The six standard selections, in the order reports list them.
PRESETS = ("preproc_image", "denoised_image", "parcel_table", "atlas_image", "confounds", "outliers")


def catalog(listing: DataFrame) -> DataFrame:
    """Index listed files by the entities in their names; repeated listing rows count once."""
    files = listing.select("path", "size_bytes", "modified_at").dropDuplicates(["path"])
    return files.select("path", "size_bytes", "modified_at", *entity_columns("path"))


def preset_predicate(preset: str, atlas: str = "Coarse16") -> Column:
    """Entity equalities of a standard selection; files lacking an entity never match."""
    c = F.col
    image = (c("suffix") == "bold") & (c("space") == SPACE) & (c("res") == "2") & (c("extension") == ".nii.gz")
    if preset == "preproc_image":
        return image & (c("desc") == "preproc")
    if preset == "denoised_image":
        return image & (c("desc") == "denoisedSmoothed") & c("run").isNotNull()
    if preset == "parcel_table":
        return ((c("space") == SPACE) & (c("seg") == atlas) & (c("stat") == "mean") & (c("suffix") == "timeseries")
                & (c("extension") == ".tsv") & c("run").isNotNull())
    if preset == "atlas_image":
        return ((c("atlas") == atlas) & (c("suffix") == "dseg") & (c("space") == SPACE) & (c("res") == "2")
                & (c("extension") == ".nii.gz"))
    if preset == "confounds":
        return ((c("task") == "rest") & (c("suffix") == "timeseries") & (c("desc") == "confounds")
                & (c("extension") == ".tsv"))
    if preset == "outliers":
        return (c("task") == "rest") & (c("suffix") == "outliers") & (c("extension") == ".tsv")
    raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")


def select_preset(cat: DataFrame, preset: str, atlas: str = "Coarse16") -> DataFrame:
    return cat.where(preset_predicate(preset, atlas))


def preset_files(cat: DataFrame, atlas: str = "Coarse16", presets=PRESETS) -> DataFrame:
    """All presets in one pass over the catalog: one row per (preset, matching path)."""
    tagged = cat.select(
        "path", F.col("sub").alias("subject"), F.col("ses").alias("session"), F.col("run_int").alias("run"),
        F.array_compact(F.array(*[F.when(preset_predicate(p, atlas), F.lit(p)) for p in presets])).alias("_presets"),
    )
    return tagged.select(F.explode("_presets").alias("preset"), "path", "subject", "session", "run")


def image_dirs(listing: DataFrame, raw_root: str) -> DataFrame:
    """Raw image folders `I<digits>` exactly four levels below ``raw_root``, with their file counts."""
    root = re.escape(raw_root.rstrip("/"))
    pattern = rf"^({root}/[^/]+/[^/]+/[^/]+/I([0-9]+))/[^/]+$"
    found = listing.select(
        "path",
        F.regexp_extract("path", pattern, 1).alias("dir"),
        F.regexp_extract("path", pattern, 2).alias("image_id"),
    ).where(F.col("dir") != "")
    return found.groupBy("dir", "image_id").agg(F.count_distinct("path").alias("n_files"))


def subject_folders(listing: DataFrame, tree_root: str) -> DataFrame:
    """Subjects of a derivative tree: `sub-*` folders directly under ``tree_root`` holding a file.

    The label is the folder name after its last `-`. One row per distinct label.
    """
    root = tree_root.rstrip("/") + "/"
    pattern = rf"^{re.escape(root)}(sub-[^/]*)/"
    folder = F.regexp_extract("path", pattern, 1)
    return (listing.select(folder.alias("folder")).where(F.col("folder") != "")
            .select(F.substring_index("folder", "-", -1).alias("label")).distinct())