"""License scans: known license wording found by voting along diagonals.

All rolling word grams of a text are joined to the positions where the same grams stand in the templates.
Matches of one occurrence share the difference of text and template position, their diagonal. Votes are
counted per diagonal, neighbouring diagonals (a word more or less on the way) are merged, and a span counts
once enough of its template stands in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boldframe.llm.columns import as_documents, corpus_table, lower_ascii

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license wherever they stand.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Opening sentences of public license texts and notices, and short notices.
NOTICES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction", "mit"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
     "with the License", "apache"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution", "cc-by"),
)

MIN_COVER = 0.7
MAX_SHIFT = 3


def template_grams(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per rolling gram of each template: ``first`` and ``second`` word (the join key), the third and
    fourth where the template has grams of four words, and its place. Grows with the templates only."""
    texts = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases, *notices])]
    frame = spark.createDataFrame(texts, "template int, wording string, label string, exact boolean")
    words = frame.withColumn("words", _words(F.col("wording")))
    words = words.withColumn("size", F.least(F.size("words"), F.when(F.col("exact"), 2).otherwise(4)))
    starts = words.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("place"))
    gram = [F.when(F.col("size") > i, F.get("words", F.col("place") + i)).alias(f"word{i}") for i in range(4)]
    return starts.select("template", "label", "exact", "size", "place", F.size("words").alias("length"),
                         (F.size("words") - F.col("size") + 1).alias("grams"), *gram,
                         _gram(F.get("words", F.col("place")), F.get("words", F.col("place") + 1)).alias("gram"))


def _words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), "")


def _gram(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def scan_licenses(docs: DataFrame, grams: DataFrame, min_cover: float = MIN_COVER, max_shift: int = MAX_SHIFT) -> DataFrame:
    """License spans of each document: ``doc_id``, ``copies``, ``n_words``, ``spans`` (template, label, exact, first,
    last, cover).

    Rows alike in ``doc_id`` and text form one row with their number in ``copies``, a null ``doc_id`` included.
    Null and empty texts have no words and no spans, and an empty table gives an empty result.
    """
    texts = as_documents(docs).select("document.doc_id", F.xxhash64("text").alias("text_hash"),
                                     _words(F.col("text")).alias("words"))
    places = texts.select("*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("at"))
    word = [F.get("words", F.col("at") + i) for i in range(4)]
    # The place after the last word matches a row that stands for the document itself, so each one keeps a row.
    end = F.size("words") == F.col("at")
    places = places.withColumn("gram", F.when(end, F.lit(0).cast("long")).otherwise(_gram(word[0], word[1])))
    blank = grams.sparkSession.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in grams.dtypes if c != "gram"],
                                               F.lit(0).cast("long").alias("gram"))
    index = grams.unionByName(blank).withColumnRenamed("gram", "template_gram")
    same = (F.col("gram") == F.col("template_gram")) & (end == F.col("template").isNull())
    for i in range(4):
        same = same & (F.col(f"word{i}").isNull() | F.coalesce(word[i] == F.col(f"word{i}"), F.lit(False)))
    votes = places.join(F.broadcast(index), same).select(
        "doc_id", "text_hash", "template", "label", "exact", "length", "grams", "place", "at",
        (F.col("at") - F.col("place")).alias("diagonal"), "size")
    document = ["doc_id", "text_hash"]
    lanes = votes.repartition(*document).groupBy(*document, "template", "label", "exact", "length", "grams", "diagonal").agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max(F.col("at") + F.col("size") - 1).alias("last"))
    order = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > max_shift) | (
        F.abs(F.col("first") - F.lag("first").over(order)) > 2 * F.col("length"))
    lanes = lanes.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("starts").over(order))
    merged = lanes.groupBy(*document, "template", "label", "exact", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("length").alias("length"),
        F.max("votes").alias("copies"), (F.sum("votes") / F.max("grams")).alias("cover"))
    head = F.col("template").isNull()
    # Repeated rows vote together, so a span's votes count for one copy of the text.
    copies = F.max(F.when(head, F.col("copies"))).over(Window.partitionBy(*document))
    merged = merged.withColumn("copies", copies).withColumn("cover", F.least(F.lit(1.0), F.col("cover") / F.col("copies")))
    whole = F.when(F.col("exact"), F.col("cover") >= 1).otherwise(
        (F.col("cover") >= min_cover) & (F.col("last") - F.col("first") < 2 * F.col("length")))
    spans = F.array_sort(F.collect_list(F.when(whole, F.struct("template", "label", "exact", "first", "last", "cover"))))
    return merged.groupBy(*document).agg(F.max("copies").alias("copies"),
                                         F.max(F.when(head, F.col("first"))).cast("long").alias("n_words"),
                                         spans.alias("spans")).drop("text_hash")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: places of license phrases, and the labels of phrases and of merged, verified notices."""
    found = scan_licenses(corpus_table(spark, tables_dir, "documents"), template_grams(spark))
    base = F.filter("spans", lambda span: span["exact"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    firsts = F.transform(base, lambda span: span["first"].cast("long"))
    return found.select("doc_id", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"), "n_words",
                        F.size(base).cast("long").alias("n_base"), F.array_min(firsts).alias("first_word"),
                        F.array_max(firsts).alias("last_word"), labels(base).alias("base_labels"),
                        labels(F.col("spans")).alias("labels"), F.coalesce(F.array_max(
                            F.transform("spans", lambda span: span["cover"])), F.lit(0.0)).alias("score")).drop("copy")
