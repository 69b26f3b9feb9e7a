"""Choosing which subjects a processing batch covers.

Subjects are chosen by an explicit request file or by an inclusive range in text order. Both check
the chosen IDs against the subjects that exist and against outputs already written, with semi and
anti joins rather than per-subject lookups. Positions in text order come from sorted ranges, so no
single task ever holds the whole subject list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boldframe.functions.keys import strip_non_alnum, trim_blanks
from boldframe.operators.ranking import with_ranks


class SelectionError(ValueError):
    """A batch request that names unknown subjects, a reversed range or subjects already processed."""


def text_rank(df: DataFrame, column: str, rank_name: str = "rank") -> DataFrame:
    """``df`` with a 1-based position of ``column`` in binary text order; values must be distinct."""
    return with_ranks(df, column, name=rank_name).withColumn(rank_name, F.col(rank_name).cast("int"))


def requested_ids(requests: DataFrame) -> DataFrame:
    """Distinct non-blank IDs of a subject file."""
    return requests.select(trim_blanks("line").alias("subject")).where(F.col("subject") != "").distinct()


def select_requested(requested: DataFrame, available: DataFrame, on_unknown: str = "error") -> DataFrame:
    """Requested IDs with status `selected` (available) or `unknown`.

    ``on_unknown="error"`` raises :class:`SelectionError` naming unknown IDs; ``"report"`` returns
    them as rows. ``available`` has one column ``label``.
    """
    marked = requested.join(available.select(F.col("label").alias("subject"), F.lit(True).alias("_known")),
                            "subject", "left")
    result = marked.select("subject", F.when(F.col("_known"), F.lit("selected")).otherwise(F.lit("unknown"))
                           .alias("status"))
    if on_unknown == "error":
        unknown = result.where(F.col("status") == "unknown")
        n_unknown = unknown.count()
        if n_unknown:
            # The message names a handful of the IDs; the count says how many there are.
            named = [r["subject"] for r in unknown.orderBy("subject").limit(20).collect()]
            raise SelectionError(f"{n_unknown} requested subjects not found, such as {named}")
    return result


def check_range(available: DataFrame, start: str, end: str) -> None:
    """Raise :class:`SelectionError` unless both ends are available labels and start <= end as text."""
    if start.encode() > end.encode():
        raise SelectionError(f"range start {start!r} sorts after end {end!r}")
    found = available.where(F.col("label").isin(start, end)).agg(
        F.count_if(F.col("label") == start).alias("s"), F.count_if(F.col("label") == end).alias("e")).first()
    missing = [v for v, n in ((start, found["s"]), (end, found["e"])) if not n]
    if missing:
        raise SelectionError(f"range ends are not available subjects: {missing}")


def select_range(available: DataFrame, start: str, end: str) -> DataFrame:
    """Available labels between ``start`` and ``end`` inclusive in binary text order, with their rank."""
    check_range(available, start, end)
    label = F.col("label").cast("binary")
    chosen = available.where((label >= F.lit(start.encode())) & (label <= F.lit(end.encode())))
    return text_rank(chosen.select(F.col("label").alias("subject")), "subject")


def with_output_status(subjects: DataFrame, has_output: DataFrame, present: str, absent: str) -> DataFrame:
    """``subjects`` (column ``subject``) with ``status`` = ``present`` when it already has output."""
    owners = has_output.select(F.col("label").alias("subject"), F.lit(True).alias("_has"))
    joined = subjects.join(owners, "subject", "left")
    return joined.select(*subjects.columns, F.when(F.col("_has"), F.lit(present)).otherwise(F.lit(absent))
                         .alias("status"))


def converted_subjects(series: DataFrame) -> DataFrame:
    """Subjects that have scanner series, written as folder labels (non-alphanumerics removed)."""
    return series.select(strip_non_alnum("subject_id").alias("label")).distinct()


def preprocessing_batch(requested: DataFrame, available: DataFrame, existing: DataFrame,
                        on_existing: str = "error") -> DataFrame:
    """Status of each requested subject: `unknown`, `exists` (output present) or `queued`.

    In ``error`` mode any `unknown` or `exists` row refuses the whole batch with
    :class:`SelectionError`; in ``skip`` mode the rows are returned and only `queued` ones run.
    """
    if on_existing not in ("error", "skip"):
        raise ValueError("on_existing must be 'error' or 'skip'")
    known = available.select(F.col("label").alias("subject"), F.lit(True).alias("_known"))
    done = existing.select(F.col("label").alias("subject"), F.lit(True).alias("_done"))
    joined = requested.join(known, "subject", "left").join(done, "subject", "left")
    status = (F.when(F.col("_known").isNull(), F.lit("unknown")).when(F.col("_done"), F.lit("exists"))
              .otherwise(F.lit("queued")))
    result = joined.select("subject", status.alias("status"))
    if on_existing == "error":
        refused = result.where(F.col("status") != "queued")
        n_refused = refused.count()
        if n_refused:
            # The message names a handful of the subjects; the count says how many there are.
            named = refused.orderBy("subject").limit(20).collect()
            raise SelectionError(f"batch refused for {n_refused} subjects, such as "
                                 + ", ".join(f"{r['subject']} ({r['status']})" for r in named))
    return result


def job_configs(batch: DataFrame, stage: str, threads: int = 12, **options: str) -> DataFrame:
    """One job configuration per queued subject, as a string map like those the outcome table records."""
    entries = [F.lit("subject_id"), F.col("subject"), F.lit("nthreads"), F.lit(str(threads))]
    for key, value in options.items():
        entries += [F.lit(key), F.lit(str(value))]
    return batch.where(F.col("status") == "queued").select(
        F.lit(stage).alias("stage"), "subject", F.create_map(*entries).alias("config"))
