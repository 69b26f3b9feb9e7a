"""Mixing sources to target weights by Poisson replication.

A source's target repetition rate is the number of rows it should have, divided by the rows that it has.
Each row is repeated a number of times drawn from the Poisson distribution with that mean: the row's hash
gives a uniform number, and inverting the distribution turns it into a count. Every run gives the same
result, no row needs to know of another, and the mixed rows are dealt out anew in hashed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.llm.columns import as_documents, corpus_table

TEMPERATURE = 0.7
SEED = 17
STEP = 8.0
TERMS = 80
BROADCAST_SOURCES = 100_000


def tempered_weights(docs: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """Share of each source (a null source is one of its own): its row count to the power ``temperature``.

    Below 1, small sources are repeated and large ones thinned out.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("rows"))
    return counts.select("source", F.pow("rows", F.lit(temperature)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, total: int | None = None) -> DataFrame:
    """``mix_source`` and ``rate``: the mean number of copies of a source's rows, ``total`` rows in all (default:
    as many as there are). Weights are relative; a source without a positive weight gets the rate 0."""
    counts = docs.groupBy(F.col("source").alias("mix_source")).agg(F.count("*").alias("rows"))
    joined = counts.join(weights, F.col("mix_source").eqNullSafe(weights["source"]), "left").select(
        "mix_source", "rows", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sums = joined.agg(F.sum("weight"), F.sum("rows").cast("double")).first()
    wanted = sums[1] if total is None else float(total)
    share = F.col("weight") / F.lit(sums[0] or 1.0)
    return joined.select("mix_source", (share * F.lit(wanted) / F.col("rows")).alias("rate"))


def poisson_count(rate: Column, *key: Column) -> Column:
    """A Poisson count with mean ``rate``, fixed by the hash of ``key``.

    A sum of Poisson counts is one itself, so a large rate is split into equal parts of at most ``STEP``, each
    with a hash of its own. A part's count is the number of terms whose running sum stays below its uniform
    number; beyond ``TERMS`` terms that sum is 1 to the last bit of a double, so nothing is cut off.
    """
    parts = F.greatest(F.ceil(rate / STEP), F.lit(1)).cast("int")
    mean = rate / parts

    def one(total: Column, part: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(*key, part), 11) + 0.5) * F.lit(2.0 ** -53)
        first = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("below"), F.lit(0).alias("count"), uniform.alias("u"))
        walked = F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), first, lambda at, i: F.when(at["below"] >= at["u"], at).otherwise(
            F.struct((at["term"] * mean / i).alias("term"), (at["below"] + at["term"] * mean / i).alias("below"),
                     (at["count"] + 1).alias("count"), at["u"].alias("u"))), lambda at: at["count"])
        return total + walked

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), one)).otherwise(0)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Each chosen row of ``docs`` as ``document`` once per copy (``copy`` counts from 1), in hashed order.

    Counts depend on ``doc_id`` and the text, so repeated rows get equal counts. Null ids, texts and sources
    are values like any other; an empty table gives an empty result.
    """
    rows = as_documents(docs).withColumn("key", F.xxhash64("document.doc_id", "text", F.lit(seed)))
    # A list of sources is nearly always short; a long one is joined by a shuffle, where Spark splits hot sources.
    rates = F.broadcast(rates) if rates.count() <= BROADCAST_SOURCES else rates
    rated = rows.join(rates, F.col("document.source").eqNullSafe(F.col("mix_source")))
    counted = rated.withColumn("copies", poisson_count(F.col("rate"), F.col("key")))
    copies = counted.where("copies > 0").select("document", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    order = copies.withColumn("order", F.xxhash64("key", "copy"))
    return order.repartition("order").sortWithinPartitions("order").select("document", "copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources mixed to tempered weights: whole documents, repeated or left out, and shuffled."""
    docs = corpus_table(spark, tables_dir, "documents")
    return mix_sources(docs, repetition_rates(docs, tempered_weights(docs))).select("document.*", "copy")
