"""Reading a study straight from its folder tree into the tables the jobs use.

The listing comes from Spark's ``binaryFile`` source without selecting the ``content`` column, so
listing a large tree reads no file bodies. Text files (tables, subject lists) are read with the same
source, which keeps their ``path`` identical to the listing's (the ``_metadata.file_path`` of other
sources is URL-encoded), then split into numbered lines with ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """``(path, size_bytes, modified_at)`` of every file under ``root``, content unread.

    ``glob`` filters file names (``pathGlobFilter``). Spark's file listing skips empty files and
    names starting with `_` or `.`.
    """
    files = binary_files(spark, root, glob, recursive)
    return files.select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def binary_files(spark: SparkSession, paths, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Spark's ``binaryFile`` source over files or folders, optionally filtered by a file-name glob."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(paths)


def _text(spark: SparkSession, paths, glob: str | None = None, recursive: bool = False) -> DataFrame:
    files = binary_files(spark, paths, glob, recursive)
    return files.select("path", F.decode("content", "UTF-8").alias("_text"))


def read_lines(spark: SparkSession, paths, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Text files as ``(path, line_no, line)``; ``line_no`` 0 is the first line.

    ``paths`` are files or folders; with ``glob`` only matching file names are read, and with
    ``recursive`` folders are searched to any depth. A final newline does not make an extra empty
    line; carriage returns stay in the text, so the table parsers drop them as they do for lines
    from any other source.
    """
    text = _text(spark, paths, glob, recursive)
    lines = F.split(F.regexp_replace("_text", "\n$", ""), "\n")
    return text.select("path", F.posexplode(lines).alias("line_no", "line")) \
        .select("path", F.col("line_no").cast("int"), "line")


def read_subject_file(spark: SparkSession, path: str) -> DataFrame:
    """A subject file as ``(line_no, line)`` with lines numbered from 1."""
    return read_lines(spark, path).select((F.col("line_no") + 1).alias("line_no"), "line")


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """A visit manifest CSV as text: the first two columns by position are the subject and the visit,
    and the two image-ID lists are taken by name."""
    raw = spark.read.option("header", "true").option("escape", '"').option("inferSchema", "false").csv(path)
    first, second = raw.columns[0], raw.columns[1]
    return raw.select(F.col(f"`{first}`").alias("subject_id"), F.col(f"`{second}`").alias("viscode"),
                      F.col("fmri_images"), F.col("mri_images"))


def read_sidecar_docs(spark: SparkSession, paths, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """JSON sidecar files as ``(path, body)`` text, parsed later by the sidecar reader."""
    return _text(spark, paths, glob, recursive).select("path", F.col("_text").alias("body"))
