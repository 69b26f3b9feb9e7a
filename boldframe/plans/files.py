"""Jobs over the study's file listing: cataloguing, the standard selections and naming.

All of them read only the listing, so each is one scan of a narrow table with string expressions
and at most one aggregate; nothing here opens a data file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.functions import keys
from boldframe.functions.entities import declared_entity, file_name
from boldframe.operators.cohort import text_rank
from boldframe.plans.common import DEFAULT_ATLAS, catalog_of, open_study
from boldframe.sources import catalog as cat


def catalog_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file once, with the naming entities of its file name."""
    return catalog_of(open_study(spark, tables_dir))


def select_preset_files(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Files of the six standard selections, one row per selection and path."""
    return cat.preset_files(catalog_of(open_study(spark, tables_dir)), atlas)


def count_selected_inputs(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """File count of each standard selection (all six, even when empty) and whether it is non-empty.

    One aggregate pass counts all six selections at once; the single result row is then unpivoted.
    """
    files = catalog_of(open_study(spark, tables_dir))
    counts = files.agg(*[F.count_if(cat.preset_predicate(p, atlas)).alias(p) for p in cat.PRESETS])
    rows = F.array(*[F.struct(F.lit(p).alias("preset"), F.col(p).cast("bigint").alias("n")) for p in cat.PRESETS])
    return counts.select(F.inline(rows)).withColumn("ok", F.col("n") > 0)


def require_inputs(counts: DataFrame, required=("preproc_image", "confounds", "atlas_image")) -> dict[str, int]:
    """Raise ValueError when a selection a collection job needs is empty; returns the counts."""
    found = {r["preset"]: r["n"] for r in counts.collect()}
    empty = [p for p in required if not found.get(p)]
    if empty:
        raise ValueError(f"no input files selected for: {', '.join(empty)}")
    return found


def list_subjects(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Subject folders directly under a derivative root, by label in binary text order."""
    study = open_study(spark, tables_dir)
    labels = cat.subject_folders(study.table("dataset_files", "path"), root or study.preproc_root)
    return text_rank(labels, "label")


def match_quality_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each preprocessed or denoised image with its rest-task quality table, or a status saying why not."""
    files = catalog_of(open_study(spark, tables_dir))
    products = (("preproc", "preproc_image", "confounds"), ("denoised", "denoised_image", "outliers"))
    out = None
    for product, image_preset, table_preset in products:
        images = cat.select_preset(files, image_preset).select(
            F.col("path").alias("image_path"), F.col("sub").alias("subject"), F.col("ses").alias("session"),
            F.col("run_int").alias("run"))
        tables = (cat.select_preset(files, table_preset)
                  .where(F.col("sub").isNotNull() & F.col("ses").isNotNull() & F.col("run_int").isNotNull())
                  .groupBy(F.col("sub").alias("subject"), F.col("ses").alias("session"), F.col("run_int").alias("run"))
                  .agg(F.min("path").alias("qc_path")))
        has_run = F.col("run").isNotNull()
        keyed = images.select(
            "image_path", *[F.when(has_run, F.col(c)).alias(c) for c in ("subject", "session", "run")])
        joined = keyed.join(tables, ["subject", "session", "run"], "left")
        status = (F.when(F.col("run").isNull(), F.lit("no_run")).when(F.col("qc_path").isNull(), F.lit("no_qc_file"))
                  .otherwise(F.lit("ok")))
        part = joined.select(F.lit(product).alias("product"), "image_path", "subject", "session", "run", "qc_path",
                             status.alias("status"))
        out = part if out is None else out.unionByName(part)
    return out


def resolve_scan_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans with several preprocessed image files (any task), and the file that wins (greatest path)."""
    files = cat.select_preset(catalog_of(open_study(spark, tables_dir)), "preproc_image")
    keyed = files.where(F.col("run_int").isNotNull())
    grouped = keyed.groupBy(F.col("sub").alias("subject"), F.col("ses").alias("session"),
                            F.col("run_int").alias("run")).agg(
        F.count("*").alias("n_files"), F.max("path").alias("chosen_path"),
        F.array_sort(F.collect_set("task")).alias("tasks"))
    return grouped.where(F.col("n_files") >= 2)


def parse_scan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text scan key of each preprocessed image, checked to parse back to the same entities."""
    files = cat.select_preset(catalog_of(open_study(spark, tables_dir)), "preproc_image")
    complete = F.col("sub").isNotNull() & F.col("ses").isNotNull() & F.col("run").isNotNull()
    key = F.when(complete, keys.scan_key("sub", "ses", "run"))
    parsed = keys.parse_scan_key(key)
    round_trip = ((F.size(parsed) == 3) & (parsed["sub"] == F.col("sub")) & (parsed["ses"] == F.col("ses"))
                  & (parsed["run"] == F.col("run")))
    status = (F.when(~complete, F.lit("incomplete_key"))
              .when(F.coalesce(round_trip, F.lit(False)), F.lit("ok")).otherwise(F.lit("unparseable_key")))
    return files.select("path", key.alias("scan_key"), status.alias("status"))


def collection_name_column(source: str, atlas: Column, stage: str, product: str, fd_max=None, dvars_max=None) -> Column:
    """:func:`~boldframe.functions.keys.collection_name` with the atlas taken from a column."""
    marker = "\u0000"
    head, tail = keys.collection_name(source, marker, stage, product, fd_max, dvars_max).split(marker)
    return F.concat(F.lit(head), atlas, F.lit(tail))


@dataclass(frozen=True)
class CollectionLimits:
    """Limits of the two collection jobs: motion limits of the preprocessed collection, and the
    censoring limit that produced the denoised outputs."""

    fd_max: float = 0.5
    dvars_max: float = 50.0
    censor_fd_max: float = 0.2


def collection_names(spark: SparkSession, tables_dir: str, limits: CollectionLimits = CollectionLimits()) -> DataFrame:
    """Names of the saved collections for every atlas with a label table."""
    atlases = open_study(spark, tables_dir).table("atlas_labels", "atlas").distinct()
    atlas = F.col("atlas")
    specs = [
        ("preproc", "full", "bold", collection_name_column("fmriprep", atlas, "full", "bold")),
        ("preproc", "filtered", "bold",
         collection_name_column("fmriprep", atlas, "filtered", "bold", limits.fd_max, limits.dvars_max)),
        ("denoised", "filtered", "bold", collection_name_column("xcpd", atlas, "filtered", "bold", limits.censor_fd_max)),
        ("denoised", "filtered", "time", collection_name_column("xcpd", atlas, "filtered", "time", limits.censor_fd_max)),
    ]
    rows = F.array(*[F.struct(F.lit(s).alias("source"), F.lit(st).alias("stage"), F.lit(p).alias("product"),
                              name.alias("name")) for s, st, p, name in specs])
    return atlases.select("atlas", F.inline(rows))


def output_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stem of each listed `.nii.gz` file: its file name up to the first `.nii.gz`."""
    paths = open_study(spark, tables_dir).table("dataset_files", "path").distinct()
    return paths.where(file_name("path").contains(".nii.gz")).select("path", keys.output_stem("path").alias("stem"))


INVENTORY = (("preproc_images", "preproc_image"), ("confounds", "confounds"), ("denoised_images", "denoised_image"),
             ("parcel_tables", "parcel_table"), ("outliers", "outliers"))


def scan_inventory(spark: SparkSession, tables_dir: str, atlas: str = DEFAULT_ATLAS) -> DataFrame:
    """Per subject and session, how many files of each standard selection exist."""
    files = catalog_of(open_study(spark, tables_dir))
    flags = [cat.preset_predicate(p, atlas) for _, p in INVENTORY]
    any_flag = flags[0]
    for f in flags[1:]:
        any_flag = any_flag | f
    chosen = files.where(any_flag)
    return chosen.groupBy(F.col("sub").alias("subject"), F.col("ses").alias("session")).agg(
        *[F.count_if(f).cast("bigint").alias(name) for (name, _), f in zip(INVENTORY, flags)])


def list_image_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw image folders `I<id>` exactly four levels below the raw root, with their file counts."""
    study = open_study(spark, tables_dir)
    return cat.image_dirs(study.table("dataset_files", "path"), study.raw_root)


def entity_paths(spark: SparkSession, tables_dir: str, templates=None) -> DataFrame:
    """Each derivative file's path rebuilt from its entities with the declared templates.

    The first template that builds a path wins; ``matches`` tells whether the rebuilt path equals
    the listed one, which finds files named outside the conventions the jobs rely on.
    """
    from boldframe.functions.templates import DERIVATIVE_TEMPLATES, first_match

    files = catalog_of(open_study(spark, tables_dir))
    root = F.regexp_extract("path", r"^(.*?/derivatives/[^/]+)/", 1)
    derivatives = files.where(root != "").withColumn("_root", root)
    name, built = first_match(templates or DERIVATIVE_TEMPLATES)
    full = F.when(built.isNotNull(), F.concat(F.col("_root"), F.lit("/"), built))
    return derivatives.select("path", name.alias("template"), full.alias("built_path"),
                              F.coalesce(full == F.col("path"), F.lit(False)).alias("matches"))


# Entities of surface and template files: name, pattern of the value, and its type.
SURFACE_ENTITIES = (("hemi", "hemi-(L|R)", "text"), ("den", "den-([a-zA-Z0-9]+)", "text"), ("cohort", "cohort-([0-9]+)", "int"))


def index_declared_entities(spark: SparkSession, tables_dir: str, declared=SURFACE_ENTITIES) -> DataFrame:
    """One row for each surface file and declared entity in its name, all entities found in one pass over the listing."""
    name = file_name("path")
    values = [F.struct(F.lit(entity).alias("entity"), declared_entity(name, pattern, kind).alias("value"))
              for entity, pattern, kind in declared]
    paths = open_study(spark, tables_dir).table("surface_files", "path").distinct()
    return paths.select("path", F.explode(F.array(*values)).alias("found")).where("found.value is not null").select(
        "path", "found.entity", "found.value")
