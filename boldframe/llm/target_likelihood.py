"""Quality rules: plain text rules, and the likelihood ratio of trusted text to the raw corpus.

Every document gets the mean log ratio of two multinomials over hashed words and word pairs. One is
fitted on trusted documents, the other on the whole corpus. Text that trusted documents hardly ever
contain scores below zero, however long it is, and goes when it falls below a fixed threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.llm.columns import as_documents, blank_separated_words, chained_hashes, corpus_table

BUCKETS = 1 << 15
MIN_SCORE = -0.15
PRIOR = 1 << 18
SCALE = 1000
TRUSTED_DOCUMENTS = 20_000
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled good and not toxic: at most ``limit``, chosen by a hash of the id.

    The bound keeps the list small enough to broadcast at any corpus size.
    """
    good = labels.where((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0))
    ids = good.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("trusted_id")).distinct()
    return ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(limit)


def _hashed(docs: DataFrame) -> DataFrame:
    """Adds ``words``, their hashes ``h1`` and the hashes ``h2`` of neighbouring pairs (the last is of one word)."""
    words = as_documents(docs).withColumn("words", blank_separated_words(F.col("text")))
    single = words.withColumn("h1", F.transform("words", lambda word: F.xxhash64(word)))
    return single.withColumn("h2", chained_hashes("h1", 1))


def _bucket(value: Column, buckets: int) -> Column:
    return F.pmod(value, F.lit(buckets)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with an array of log(trusted share / corpus share) in thousandths, one value per bucket.

    Counts cover every word and word pair of ``docs``. The trusted shares start from the corpus shares, with
    the weight of ``PRIOR`` words: a small trusted set moves the ratios little, and none leaves them at 0.
    """
    rows = _hashed(docs).join(F.broadcast(trusted), F.col("document.doc_id") == F.col("trusted_id"), "left")
    hashes = rows.select(F.col("trusted_id").isNotNull().alias("good"), F.explode(F.concat("h1", "h2")).alias("hash"))
    counted = hashes.groupBy(_bucket(F.col("hash"), buckets).alias("bucket")).agg(
        F.count("*").alias("raw"), F.count_if("good").alias("target"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"),
                                                    F.lit(0).alias("raw"), F.lit(0).alias("target"))
    table = counted.unionByName(every).groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    packed = table.agg(F.array_sort(F.collect_list(F.struct("bucket", "raw", "target"))).alias("cells"),
                       F.sum("raw").alias("raws"), F.sum("target").alias("targets"))

    def ratio(cell: Column) -> Column:
        share = (cell["raw"] + 0.5) / (F.col("raws") + 0.5 * buckets)
        trusted_share = (cell["target"] + PRIOR * share) / (F.col("targets") + PRIOR)
        return F.round(SCALE * F.log(trusted_share / share)).cast("smallint")

    return packed.select(F.transform("cells", ratio).alias("ratios"))


def judge_documents(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE,
                    buckets: int = BUCKETS) -> DataFrame:
    """Each row of ``docs`` as ``document``, its rule counts, ``base_failed``, ``score`` and ``kept``.

    A null text counts as empty. Texts without words score 0 and fail the rule of 20 words. Repeated rows
    are judged alike, each on its own, and an empty table gives an empty result. ``trusted`` has one column
    ``trusted_id``; without trusted documents every score is 0 and only the rules decide.
    """
    ratios = log_ratios(docs, trusted, buckets).scalar()
    rows = _hashed(docs).withColumn("h4", chained_hashes("h2", 2)).withColumn("h8", F.slice(
        chained_hashes("h4", 4), F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("h8")) < F.size("h8")
    rows = rows.withColumn("ranked", F.when(repeats, F.sort_array(
        F.transform("h8", lambda value, i: F.struct(value.alias("hash"), i.alias("at"))))))
    twice = F.transform("ranked", lambda item, i: F.when(
        (item["hash"] == F.get("ranked", i - 1)["hash"]) | (item["hash"] == F.get("ranked", i + 1)["hash"]), item["at"]))
    rows = rows.withColumn("starts", F.sort_array(F.array_compact(twice)))
    covered = F.aggregate(F.transform("starts", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda total, n: total + n)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    summed = F.aggregate(F.concat("h1", "h2"), F.lit(0).cast("long"), lambda total, value: total + F.get("ratios", _bucket(value, buckets)))
    counted = rows.withColumn("lines", lines).withColumn("ratios", ratios).select(
        "document", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.when(F.size("words") > 0, summed / (2 * SCALE * F.size("words"))).otherwise(0.0).alias("score"))
    # A generated row keeps a caller's filter on the verdict above this plan; pushed down, it would copy the nested
    # expressions of every step into one.
    results = [c for c in counted.columns if c != "document"]
    counted = counted.select("document", F.inline(F.array(F.struct(*results))))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= min_score))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, likelihood score and verdict of every document."""
    judged = judge_documents(corpus_table(spark, tables_dir, "documents"),
                             trusted_ids(corpus_table(spark, tables_dir, "labels")))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "score", "kept")
