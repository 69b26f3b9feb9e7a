"""Processing-attempt records: tallies, the latest outcome per unit of work, and what to resubmit.

Attempt rows arrive out of time order and some arrive twice. An attempt is identified by its job id;
the latest attempt of a (stage, subject, visit) is found with a ``max`` over a struct ordered by
finish time and job id, which Spark aggregates partially on the map side, so a unit with many
retries never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boldframe.functions.keys import strip_non_alnum

UNIT = ("stage", "subject", "visit")


def attempts(outcomes: DataFrame) -> DataFrame:
    """One row per attempt: job id, stage, subject (non-alphanumerics removed), visit and result."""
    once = outcomes.dropDuplicates(["job_id"])
    visit = F.coalesce(F.col("config")["visit"], F.col("config")["viscode"])
    return once.select("job_id", "stage", strip_non_alnum(F.col("config")["subject_id"]).alias("subject"),
                       visit.alias("visit"), "exit_code", "error", "finished_at")


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Attempts per stage and exit code; attempts that raised an error count under a NULL code."""
    return (outcomes.select("job_id", "stage", "exit_code").dropDuplicates(["job_id"])
            .groupBy("stage", "exit_code").agg(F.count("*").alias("n")))


def latest_status(outcomes: DataFrame) -> DataFrame:
    """Latest attempt per (stage, subject, visit): greatest finish time, then greatest job id."""
    latest = F.max(F.struct("finished_at", "job_id", "exit_code", "error"))
    agg = attempts(outcomes).groupBy(*UNIT).agg(F.count("*").alias("attempts"), latest.alias("_l"))
    return agg.select(
        *UNIT, F.col("attempts").cast("bigint"), F.col("_l.job_id").alias("last_job_id"),
        F.col("_l.exit_code").alias("exit_code"), F.col("_l.error").alias("error"),
        F.coalesce(F.col("_l.exit_code") == 0, F.lit(False)).alias("succeeded"))


def failed_units(status: DataFrame) -> DataFrame:
    """Units whose latest attempt failed, with the error text or `exit <code>` as the reason."""
    reason = F.when(F.col("exit_code").isNull(), F.col("error")).otherwise(
        F.concat(F.lit("exit "), F.col("exit_code").cast("string")))
    return status.where(~F.col("succeeded")).select(*UNIT, "last_job_id", reason.alias("reason"))


# Processing stages in the order a visit goes through them.
STAGES = ("convert", "preprocess", "denoise")


def visit_progress(status: DataFrame, stages=STAGES) -> DataFrame:
    """Per subject and visit: whether each stage's latest attempt succeeded (NULL when never tried)
    and the first stage that has not succeeded yet (NULL when all have)."""
    flags = [F.max(F.when(F.col("stage") == s, F.col("succeeded"))).alias(f"{s}_ok") for s in stages]
    per_visit = status.groupBy("subject", "visit").agg(*flags)
    next_stage = F.lit(None).cast("string")
    for s in reversed(stages):
        next_stage = F.when(~F.coalesce(F.col(f"{s}_ok"), F.lit(False)), F.lit(s)).otherwise(next_stage)
    return per_visit.withColumn("next_stage", next_stage)
