"""Streaming parcellation straight from image files as they land in a folder tree.

A ``binaryFile`` stream picks up each new ``.nii``/``.nii.gz`` file once (the stream's file log
remembers what it has read). Every micro-batch decodes its files into a staging partition, reduces
the usable images to parcel means with the batch parcellation, and writes rows and status rows into
partitions named by the batch id; rewriting a batch replaces only its own partitions, so a batch
replayed after a stop leaves no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.operators import parcels
from boldframe.sources import nifti
from boldframe.streaming.new_scans import StreamTargets, write_batch_partition

# Columns of Spark's binaryFile source, which a stream must be given up front.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def image_batch_processor(spark: SparkSession, targets: StreamTargets, atlas_voxels: DataFrame, atlas: str, grid):
    """The ``foreachBatch`` function: decode, store, parcellate and report one micro-batch of files."""
    parcels.require_valid_atlases(atlas_voxels, [atlas])
    staging = f"{targets.root}/decoded"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(nifti.decode_files(batch), staging, batch_id)
        decoded = spark.read.schema(f"{nifti.DECODED_SCHEMA}, batch bigint").parquet(staging) \
            .where(F.col("batch") == batch_id)
        headers = nifti.image_headers(decoded)
        means, integrity = parcels.parcellate(nifti.voxel_values(decoded), headers.where(F.col("status") == "ok"),
                                              atlas_voxels, atlas, grid, with_status=True)
        write_batch_partition(means.select("path", "t", "parcel", "value"), targets.rows, batch_id)
        status = headers.join(integrity.select("path", F.col("status").alias("_integrity")), "path", "left").select(
            "path", F.when(F.col("status") != "ok", F.col("status"))
            .otherwise(F.coalesce(F.col("_integrity"), F.lit("not_a_scan"))).alias("status"))
        write_batch_partition(status.where(F.col("status") != "ok"), targets.status, batch_id)

    return process


def parcellate_image_stream(spark: SparkSession, image_root: str, atlas_voxels: DataFrame, targets: StreamTargets,
                            atlas: str = "Coarse16", grid=(6, 7, 5), glob: str = "*.nii*",
                            max_files_per_trigger: int | None = None) -> None:
    """Parcellate every image file under ``image_root`` not seen by earlier runs, then stop.

    The checkpoint under ``targets`` makes the next run start where this one ended.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(image_root)
    query = (files.writeStream.foreachBatch(image_batch_processor(spark, targets, atlas_voxels, atlas, grid))
             .option("checkpointLocation", targets.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
