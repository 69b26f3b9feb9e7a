"""Jobs that choose subjects for processing batches and track processing attempts and metadata."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.operators import cohort, jobs
from boldframe.plans.common import open_study
from boldframe.sources import catalog as cat
from boldframe.sources import manifest as man
from boldframe.sources import sidecars
from boldframe.sources.tables import Study


def _available(study: Study) -> DataFrame:
    """Subjects with a preprocessed output folder holding at least one listed file."""
    return cat.subject_folders(study.table("dataset_files", "path"), study.preproc_root)


def _owners(study: Study, root: str) -> DataFrame:
    """Subject labels with at least one listed path under ``root/sub-<label>/``."""
    pattern = "^" + re.escape(root.rstrip("/")) + "/sub-([^/]*)/"
    owners = study.table("dataset_files", "path").select(F.regexp_extract("path", pattern, 1).alias("label"))
    return owners.where(F.col("label") != "").distinct()


def read_requested_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject file lines without surrounding spaces and tabs; blank lines skipped, repeats kept."""
    return man.requested_subjects(open_study(spark, tables_dir).table("subject_requests"))


def select_requested_subjects(spark: SparkSession, tables_dir: str, on_unknown: str = "report") -> DataFrame:
    """Requested subjects marked `selected` or `unknown`; ``on_unknown="error"`` fails on unknown IDs."""
    study = open_study(spark, tables_dir)
    requested = cohort.requested_ids(study.table("subject_requests"))
    return cohort.select_requested(requested, _available(study), on_unknown)


def _full_range(available: DataFrame) -> tuple[str, str]:
    ends = available.agg(F.min("label").alias("lo"), F.max("label").alias("hi")).first()
    if ends["lo"] is None:
        raise cohort.SelectionError("no subjects are available")
    return ends["lo"], ends["hi"]


def select_subject_range(spark: SparkSession, tables_dir: str, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """Available subjects in an inclusive text-order range, with their rank in it.

    Without ``start`` and ``end`` the range spans every available subject.
    """
    available = _available(open_study(spark, tables_dir))
    if start is None or end is None:
        lo, hi = _full_range(available)
        start, end = start or lo, end or hi
    return cohort.select_range(available, start, end)


def pending_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available subjects split into `done` (denoised output exists) and `pending`."""
    study = open_study(spark, tables_dir)
    subjects = _available(study).select(F.col("label").alias("subject"))
    return cohort.with_output_status(subjects, _owners(study, study.denoise_root), "done", "pending")


def plan_preprocessing_batch(spark: SparkSession, tables_dir: str, on_existing: str = "skip") -> DataFrame:
    """Requested subjects checked against converted subjects and existing preprocessed outputs.

    ``on_existing="error"`` refuses the batch when any subject is unknown or already processed.
    """
    study = open_study(spark, tables_dir)
    requested = cohort.requested_ids(study.table("subject_requests"))
    available = cohort.converted_subjects(study.table("series_info", "subject_id"))
    return cohort.preprocessing_batch(requested, available, _owners(study, study.preproc_root), on_existing)


def preprocessing_job_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One preprocessing job configuration (12 threads) per queued subject."""
    return cohort.job_configs(plan_preprocessing_batch(spark, tables_dir, "skip"), "preprocess", threads=12)


def plan_denoising_batch(spark: SparkSession, tables_dir: str, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """A text-ordered range of preprocessed subjects, each `exists` (denoised already) or `queued`."""
    study = open_study(spark, tables_dir)
    available = _available(study)
    if start is None or end is None:
        lo, hi = _full_range(available)
        start, end = start or lo, end or hi
    chosen = cohort.select_range(available, start, end).select("subject")
    return cohort.with_output_status(chosen, _owners(study, study.denoise_root), "exists", "queued")


def denoising_job_configs(spark: SparkSession, tables_dir: str, start: str | None = None,
                          end: str | None = None) -> DataFrame:
    """One denoising job configuration (12 threads) per queued subject of a range."""
    return cohort.job_configs(plan_denoising_batch(spark, tables_dir, start, end), "denoise", threads=12)


def latest_job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest outcome per stage, subject and visit from out-of-order attempt records."""
    return jobs.latest_status(open_study(spark, tables_dir).table("job_outcomes"))


def retry_failed_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, subject and visit combinations whose latest attempt failed, with the reason."""
    return jobs.failed_units(latest_job_status(spark, tables_dir))


def job_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per stage and exit code; attempts that raised an error under a NULL code."""
    return jobs.outcome_summary(open_study(spark, tables_dir).table("job_outcomes"))


def parse_sidecars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON sidecars as typed fields, with references read from a string or an array."""
    return sidecars.parse_sidecars(open_study(spark, tables_dir).table("sidecar_docs"))


def scan_repetition_times(spark: SparkSession, tables_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Each scan's frame time from its header beside the value in its JSON sidecar."""
    study = open_study(spark, tables_dir)
    headers = study.table("image_headers", "path", "dims", "tr_seconds").where(F.size("dims") == 4)
    side = sidecars.sidecar_repetition_times(study.table("sidecar_docs"))
    keyed = headers.select("path", F.col("tr_seconds").alias("tr_header"),
                           F.regexp_replace("path", r"\.nii\.gz$", ".json").alias("_json"))
    joined = keyed.join(side.select(F.col("path").alias("_json"), F.col("repetition_time").alias("tr_sidecar")),
                        "_json", "left")
    agree = F.coalesce(F.abs(F.col("tr_header") - F.col("tr_sidecar")) <= F.lit(tolerance), F.lit(False))
    return joined.select("path", "tr_header", "tr_sidecar", agree.alias("agree"))


def visit_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and visit: which processing stages have succeeded, and the next one to run."""
    return jobs.visit_progress(latest_job_status(spark, tables_dir))
