"""Importance resampling against a plain version with Python counters and a full sort."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from boldframe.llm import importance_resampling as ir


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _features(text, longest):
    words = _words(text)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _plain(rows, target, longest, buckets):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in _features(text, longest))

    corpus, wanted = counts(row[1] for row in rows), counts(target)
    all_corpus, all_wanted = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    found = []
    for doc_id, text, *_ in rows:
        weight = 0
        for feature in _features(text, longest):
            b = zlib.crc32(feature.encode()) % buckets
            weight += math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        found.append([doc_id, len(_words(text)), len(_features(text, longest)), weight, score])
    return found


def _drawn(scored, percent):
    long = sorted((row for row in scored if row[1] >= 20), key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    return [(row[0], row[4]) for row in long[:len(long) * percent // 100]]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of nonsense words in two kinds, copies under other ids and the same one, null and empty texts."""
    rng = random.Random(8)
    plain, rare = [["".join(rng.choices(letters, k=4)) for _ in range(60)] for letters in ("abcdE", "xyzÉ9")]
    texts = [" ".join(rng.choices(plain if i % 4 else rare, k=rng.randint(5, 60))) + "." for i in range(400)]
    texts += [texts[0]] * 30 + [None, "", "?! --", "word " * 50_000]
    return [(i, text, "x", 1) for i, text in enumerate(texts)] + [(5, texts[5], "x", 1)] * 20 + [(None, texts[1], "x", 1)] * 3, [
        " ".join(rare), None, ""]


@pytest.mark.parametrize("longest", [1, 2])
def test_scores_and_draws_match_the_plain_version(spark, rows, longest):
    docs = spark.createDataFrame(rows[0], "doc_id long, text string, own string, rank int").repartition(7)
    target = spark.createDataFrame([(text,) for text in rows[1]], "text string")
    scored = ir.scored_documents(docs, target, longest, buckets=500)
    found = ir.draw(scored.select("document.doc_id", "n_words", "n_features", "weight", "score"), percent=30).collect()
    expected = _plain(rows[0], rows[1], longest, 500)
    assert sorted(map(repr, (list(row)[:5] for row in found))) == sorted(map(repr, expected))
    drawn = sorted((row for row in found if row.rank), key=lambda row: row.rank)
    assert [row.rank for row in drawn] == list(range(1, len(drawn) + 1))
    assert [(row.doc_id, row.score) for row in drawn] == _drawn(expected, 30)


def test_cutoff_is_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr(ir, "FEW_KEYS", 3)
    rng = random.Random(2)
    keys = [(rng.choice([-5, 0, 0, 0, 7, rng.randint(-99, 99)]), rng.randint(0, 40)) for _ in range(700)]
    table = spark.createDataFrame(keys, "low_score long, doc_id long").repartition(5)
    for rank in (1, 2, 350, 699, 700):
        key = ir.cutoff_key(table, rank)
        assert (key.low_score, key.doc_id) == sorted(keys)[rank - 1]


def test_the_draw_resembles_the_target(spark, rows):
    docs = spark.createDataFrame(rows[0], "doc_id long, text string, own string, rank int")
    target = spark.createDataFrame([(text,) for text in rows[1]], "text string")
    drawn = ir.draw(ir.scored_documents(docs, target).select("document.doc_id", "n_words", "score")).where("rank is not null")
    ids = [row.doc_id for row in drawn.collect()]
    assert sum(i % 4 == 0 for i in ids) > 0.9 * len(ids)


def test_nothing_to_draw(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert ir.resampled_documents(spark, str(tmp_path)).count() == 0
