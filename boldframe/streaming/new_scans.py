"""Streaming parcellation: reduce each preprocessed image as its listing row arrives.

The file listing is read as a file stream. Every micro-batch selects the new preprocessed images,
drops paths that earlier batches already handled, reduces them with the batch parcellation, and
writes its rows, status rows and handled paths into a partition named by the batch id. Writing a
batch replaces only that batch's partition, so a batch that is run again after a stop (Spark
replays the last uncommitted batch from the checkpoint) leaves no duplicate rows. Quality filtering
stays a batch job over the stored collection, so a quality table that arrives late needs no state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.utils import AnalysisException

from boldframe.operators import parcels
from boldframe.plans.common import near_paths
from boldframe.session import job_dir
from boldframe.sources import catalog as cat
from boldframe.sources.tables import Study, table_path

LISTING_SCHEMA = StructType([
    StructField("path", StringType()), StructField("size_bytes", LongType()),
    StructField("modified_at", TimestampType()),
])


@dataclass
class StreamTargets:
    """Folders of a streaming parcellation: output tables and the stream's checkpoint."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def status(self) -> str:
        return f"{self.root}/status"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote to ``path``; empty before the first write."""
    try:
        return spark.read.schema(f"{schema}, batch bigint").parquet(path).where(F.col("batch") < batch_id)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch bigint")

ROWS_SCHEMA = "path string, t int, parcel int, value double, batch bigint"


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch=<batch_id>`` partition of ``path``, replacing only that partition."""
    (df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def batch_processor(study: Study, targets: StreamTargets, atlas: str):
    """The ``foreachBatch`` function that reduces the new images of one micro-batch."""
    spark = study.spark
    atlas_voxels = study.table("atlas_voxels", "atlas", "voxel", "label")
    parcels.require_valid_atlases(atlas_voxels, [atlas])

    def process(batch: DataFrame, batch_id: int) -> None:
        files = cat.catalog(batch)
        images = cat.select_preset(files, "preproc_image", atlas).where(F.col("run").isNotNull()).select("path")
        seen = _earlier(spark, targets.seen, batch_id, "path string")
        write_batch_partition(images.join(seen.select("path"), "path", "left_anti").distinct(), targets.seen, batch_id)
        # Read this batch's paths back from storage: a plain table, cheap to join to the voxels.
        new = spark.read.schema("path string, batch bigint").parquet(targets.seen) \
            .where(F.col("batch") == batch_id).select("path")
        voxels = near_paths(study.table("voxel_values", "path", "t", "voxel", "value"), new).join(new, "path", "left_semi")
        headers = study.table("image_headers", "path", "dims").join(new, "path", "left_semi")
        means, integrity = parcels.parcellate(voxels, headers, atlas_voxels, atlas, study.grid, with_status=True)
        write_batch_partition(means.select("path", "t", "parcel", "value"), targets.rows, batch_id)
        status = new.join(integrity.select("path", "status"), "path", "left").select(
            "path", F.coalesce(F.col("status"), F.lit("no_header")).alias("status"))
        write_batch_partition(status.where(F.col("status") != "ok"), targets.status, batch_id)

    return process


def parcellate_new_scans_stream(study: Study, listing_dir: str, targets: StreamTargets, atlas: str = "Coarse16",
                                glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Run the stream over every listing file available now, then stop; restartable from its checkpoint."""
    study.spark.createDataFrame([], ROWS_SCHEMA).write.mode("append").partitionBy("batch").parquet(targets.rows)
    reader = study.spark.readStream.schema(LISTING_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    listing = reader.parquet(listing_dir)
    query = (listing.writeStream.foreachBatch(batch_processor(study, targets, atlas))
             .option("checkpointLocation", targets.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream_rows(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """The collection the stream has built: one row per image path, frame and parcel."""
    return spark.read.schema(ROWS_SCHEMA).parquet(targets.rows) \
        .select("path", "t", "parcel", "value")


def parcellate_new_scans(spark: SparkSession, tables_dir: str, atlas: str = "Coarse16") -> DataFrame:
    """Stream the study's file listing through the parcellation and return the collection it built.

    The listing table's Parquet files in ``tables_dir`` are the stream's source; the output and the
    checkpoint live in a new folder under the session's shared job folder.
    """
    study = Study(spark, tables_dir)
    targets = StreamTargets(job_dir(spark, "new-scans"))
    # A pattern matches a single Parquet file as well as a folder of part files; a plain path must be a folder.
    listing = table_path(tables_dir, "dataset_files")
    parcellate_new_scans_stream(study, f"{listing[:-1]}[{listing[-1]}]", targets, atlas)
    return read_stream_rows(spark, targets)
