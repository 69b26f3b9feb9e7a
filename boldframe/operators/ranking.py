"""Ranks over a whole table without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boldframe.session import materialize

# ``monotonically_increasing_id`` counts rows in its lower 33 bits and partitions above.
ROW_BITS = 33


def with_ranks(rows: DataFrame, *order: str | Column, name: str = "rank") -> DataFrame:
    """``rows`` with ``name``: 1, 2, 3 and so on in the given order; equal rows are ranked in any order.

    Rows are sorted within ranges, written to the shared folder with their place in their range, and shifted by the
    sizes of the ranges before. Only those sizes, one for each task, meet in one place.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ordered.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("own"),
                                        F.monotonically_increasing_id().alias("place")), "ranked-rows")
    placed = placed.select("own", F.shiftright("place", ROW_BITS).alias("part"),
                           F.col("place").bitwiseAND(2 ** ROW_BITS - 1).alias("at"))
    sizes = placed.groupBy("part").count()
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    ranked = placed.join(F.broadcast(before), "part")
    return ranked.select("own.*", (F.col("before") + F.col("at") + 1).alias(name))
