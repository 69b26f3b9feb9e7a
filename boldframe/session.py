"""Session helpers: building a session and finding shared storage for job state.

Jobs that write intermediate tables (collections, caches, streaming checkpoints) put them under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must point at storage every
executor can reach; it is read from the session and never replaced. Only a local session without
the setting gets a fresh private folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "boldframe",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` of the session.

    A local session without the setting gets a private folder made here, and the setting is
    recorded on the session so that every later job reuses it. A cluster session without it is an
    error, because a machine-local folder would be invisible to the other executors.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        value = tempfile.mkdtemp(prefix="boldframe-")
        spark.conf.set(CHECKPOINT_CONF, value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    Used for small key tables (one row per image) before they are joined to the large voxel table:
    the read-back table carries no predicates from the plan that produced it, so the optimizer does
    not copy an expensive selection on file names onto every voxel row through the join, and the
    lineage is cut at a table every executor can read. Nothing reads the shuffle files behind it any
    more, so Spark removes them at once instead of when the driver next collects its garbage.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES_CONF, "false")
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
