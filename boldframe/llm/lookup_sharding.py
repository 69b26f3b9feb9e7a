"""Sharding by a lookup table that every shard filled in its own order.

Each shard has a preference order over the slots of a prime-sized table. Shards take turns claiming their next
free slot, so all get almost equally many, and adding or removing a shard moves few slots. A row belongs to
the shard that owns the slot of its key's hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.llm.columns import as_documents, corpus_table

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def preferences(spark: SparkSession, shards: tuple[str, ...], slots: int) -> list[tuple[str, int, int]]:
    """Name, first slot and step of each shard's walk through the table, from two hashes of its name."""
    names = spark.createDataFrame([(name,) for name in sorted(set(shards))], "shard string")
    walk = names.select("shard", F.pmod(F.xxhash64("shard", F.lit("first")), F.lit(slots)),
                        F.pmod(F.xxhash64("shard", F.lit("step")), F.lit(slots - 1)) + 1)
    return [tuple(row) for row in walk.orderBy("shard").collect()]


def lookup_table(spark: SparkSession, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``slot`` and ``shard`` for every slot. ``slots`` must be prime, so that each walk visits all of them.

    The table's size depends on the parameters alone, never on the data.
    """
    if not shards:
        raise ValueError("at least one shard is needed")
    if slots < len(set(shards)) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime number, no smaller than the number of shards")
    walks = preferences(spark, shards, slots)
    place = [first for _, first, _ in walks]
    owner: list[str | None] = [None] * slots
    free = slots
    while free:
        for i, (name, _, step) in enumerate(walks):
            while owner[place[i]] is not None:
                place[i] = (place[i] + step) % slots
            owner[place[i]] = name
            free -= 1
            if not free:
                break
    return spark.createDataFrame(list(enumerate(owner)), "slot int, shard string")


def assign_shards(docs: DataFrame, table: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each row of ``docs`` as ``document`` with its ``slot`` and ``shard``.

    Placement depends on ``doc_id`` alone, so repeated rows stay together. Rows without an id are placed by
    their text. An empty table gives an empty result.
    """
    key = F.when(F.col("document.doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("document.doc_id"))
    rows = as_documents(docs).select("document", F.pmod(key, F.lit(slots)).cast("int").alias("slot"))
    return rows.join(F.broadcast(table), "slot").select("document", "slot", "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document."""
    placed = assign_shards(corpus_table(spark, tables_dir, "documents"), lookup_table(spark))
    return placed.select("document.doc_id", "document.source", "document.n_chars", "slot", "shard")
