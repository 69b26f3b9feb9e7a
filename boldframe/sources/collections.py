"""Parcel collections stored as Parquet: written partitioned by atlas, read back with an explicit schema.

A collection replaces a single-file archive of per-scan matrices: one row per scan, frame and parcel,
sorted within files by scan and time so that a reader of one scan touches few row groups. Reading
back with the schema keeps text keys such as `001` as written instead of letting partition
discovery turn them into numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from boldframe.session import job_dir

SCAN_COLLECTION = StructType([
    StructField("subject", StringType()), StructField("session", StringType()), StructField("run", IntegerType()),
    StructField("t", IntegerType()), StructField("parcel", IntegerType()), StructField("value", DoubleType()),
    StructField("atlas", StringType()),
])

PATH_COLLECTION = StructType([
    StructField("path", StringType()), StructField("t", IntegerType()), StructField("parcel", IntegerType()),
    StructField("value", DoubleType()), StructField("atlas", StringType()),
])

# Rows of a cached collection: the scan key, the image they came from, and the parcel series.
CACHE_ROWS = StructType([
    StructField("subject", StringType()), StructField("session", StringType()), StructField("run", IntegerType()),
    StructField("path", StringType()), StructField("t", IntegerType()), StructField("parcel", IntegerType()),
    StructField("value", DoubleType()), StructField("atlas", StringType()),
])

# Per-scan fingerprint rows stored beside a cached collection.
CACHE_SCANS = StructType([
    StructField("subject", StringType()), StructField("session", StringType()), StructField("run", IntegerType()),
    StructField("path", StringType()), StructField("size_bytes", LongType()),
    StructField("modified_at", TimestampType()), StructField("n_rows", LongType()), StructField("digest", LongType()),
    StructField("atlas", StringType()), StructField("atlas_content", StringType()),
])


def write_collection(rows: DataFrame, path: str, sort_by=("subject", "session", "run", "t", "parcel"),
                     partition_by: str = "atlas", mode: str = "errorifexists") -> None:
    """Write ``rows`` partitioned by ``partition_by``, sorted within files by ``sort_by``."""
    (rows.sortWithinPartitions(partition_by, *sort_by)
     .write.mode(mode).partitionBy(partition_by).parquet(path))


def read_collection(spark: SparkSession, path: str, schema: StructType = SCAN_COLLECTION) -> DataFrame:
    """Read a collection back with its schema; the atlas partition column stays text."""
    return spark.read.schema(schema).parquet(path)


def stored(rows: DataFrame, name: str, schema: StructType, sort_by, partition_by: str = "atlas") -> DataFrame:
    """Write ``rows`` to a new folder for this run under the shared job folder and read them back.

    Reading the written table cuts the lineage: later stages start from stored files, and a lost
    executor re-reads them instead of recomputing the whole reduction.
    """
    spark = rows.sparkSession
    path = job_dir(spark, name)
    write_collection(rows.select(*schema.fieldNames()), path, sort_by=sort_by, partition_by=partition_by)
    return read_collection(spark, path, schema)
