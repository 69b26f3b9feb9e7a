"""Column expressions that the text operators share; all of them stay in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.sources.tables import table_path

BLANKS = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def as_documents(docs: DataFrame) -> DataFrame:
    """One column ``document`` holding each whole input row, and ``text`` without nulls.

    Operators add their own columns beside ``document``, so input columns of any name survive.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def blank_separated_words(text: Column) -> Column:
    """Words between ASCII blanks; an empty array for a text without any."""
    return F.array_remove(F.split(text, BLANKS), "")


def chained_hashes(column: str, distance: int) -> Column:
    """Each hash of an array combined with the one ``distance`` places on (null past the end).

    Chaining distances 1, 2 and 4 turns word hashes into hashes of 2, 4 and 8 words.
    """
    return F.transform(column, lambda value, i: F.xxhash64(value, F.get(F.col(column), i + distance)))
