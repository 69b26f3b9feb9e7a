"""Prepares a document corpus for training: filters it, removes repeats, mixes its sources and packs it.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before it kept. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.llm.columns import corpus_table
from boldframe.llm.gap_packing import TOKENIZER, pack, token_pieces
from boldframe.llm.jaccard_join import link_similar
from boldframe.llm.line_index import drop_frequent_lines
from boldframe.llm.poisson_mixing import mix_sources, repetition_rates, tempered_weights
from boldframe.llm.target_likelihood import judge_documents, trusted_ids
from boldframe.session import materialize

FIRST_OWN_KEY = 1 << 62


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the text rules and read like trusted ones."""
    judged = judge_documents(docs, trusted_ids(corpus_table(spark, tables_dir, "labels")))
    return judged.where("kept").select("document.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many different texts share; ``n_chars`` follows the text.

    Copies of one text count once, so that the text is still there when one copy of it is chosen.
    """
    kept = drop_frequent_lines(docs, copies_count=False)
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[columns.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Documents without an id take part under keys of their own, and stay only where no copy has an id.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    named = docs.where("doc_id is not null").select(whole, F.col("doc_id").cast("long").alias("row_key"), "text")
    own_key = (F.monotonically_increasing_id() + F.lit(FIRST_OWN_KEY)).alias("row_key")
    keyed = named.union(materialize(docs.where("doc_id is null").select(whole, own_key, "text"), "documents-without-id"))
    groups = link_similar(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(first, "row_key", "left_semi").select("document.*")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out until every source has its target weight, in a new order."""
    return mix_sources(docs, repetition_rates(docs, tempered_weights(docs))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 4096 tokens."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed corpus: all stages applied to ``documents``, each one's result written before the next begins."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
