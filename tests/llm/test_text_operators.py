"""Text operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from boldframe.llm import (gap_packing, jaccard_join, license_scan, line_index, lookup_sharding, personal_data,
                           poisson_mixing, suffix_repeats, target_likelihood)

SCHEMA = "doc_id long, text string, source string, kept string, words string"


def _texts() -> list[str | None]:
    """Made-up texts: nonsense words, copies with small changes, shared lines, and texts without words."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(40)]
    near = [" ".join(w if rng.random() > 0.02 else "Changed" for w in text.split()) for text in base[:15] for _ in range(3)]
    lines = [f"{text}\n  Shared LINE \nend" for text in base[:12]]
    passage = " ".join(rng.choices(words, k=60))
    return [*base, *near, *lines, base[0], base[0].upper(), None, "", " \n\t", "one", "a b c d",
            f"{base[3]} {passage} {base[4]}", f"{passage}\nlast"]


@pytest.fixture(scope="module")
def rows():
    return [(i, text, None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = _words(_lower(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_similar(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_rows_without_an_id_carry_links(spark):
    texts = [(i, " ".join(f"w{k}" for k in range(size))) for i, size in ((1, 100), (None, 80), (3, 64))]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.link_similar(rows).collect()} == {1}
    apart = jaccard_join.link_similar(rows.where("doc_id is not null")).collect()
    assert {r.component_id for r in apart} == {1, 3}


@pytest.mark.parametrize("best_only", [False, True])
def test_close_rows_match_all_pairs(best_only):
    rng = np.random.default_rng(4)
    tile, size = np.sort(rng.integers(0, 12, 200)), rng.integers(40, 64, 200)
    size = size[np.lexsort((size, tile))]
    bits = rng.integers(0, 1 << 20, (200, 2), np.uint64)
    close = {}
    for a in range(200):
        for b in range(a + 1, 200):
            apart = sum(int(x ^ y).bit_count() for x, y in zip(bits[a].tolist(), bits[b].tolist()))
            if tile[a] == tile[b] and (a + b) % 3 and 3 * size[b] <= 4 * size[a] and 7 * apart <= size[a] + size[b]:
                close.setdefault(a, []).append((apart, b))
    expected = {(a, b) for a, found in close.items() for _, b in (sorted(found)[:1] if best_only else found)}
    a, b = jaccard_join.close_rows(tile, size, bits, lambda a, b: (a + b) % 3 != 0, best_only)
    assert expected and set(zip(a.tolist(), b.tolist())) == expected


def test_repeated_passages_match_all_windows(docs, rows):
    windows = {i: [tuple(w[k:k + 50]) for k in range(len(w) - 49)] for i, text, *_ in rows for w in [_words(_lower(text))]}
    counts = Counter(window for found in windows.values() for window in found)
    expected = {(i, at + k) for i, found in windows.items() for at, window in enumerate(found) if counts[window] > 1
                for k in range(50)}
    found = {(r.doc_id, k) for r in suffix_repeats.repeated_passages(docs).collect() for k in range(r.first_word, r.last_word + 1)}
    assert expected and found == expected


def test_first_copy_of_each_passage_stays(docs, rows):
    first, covered = {}, set()
    for i, text, *_ in rows:
        w = _words(_lower(text))
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at:at + 50]), []).append((i, at))
    for places in first.values():
        covered |= {(i, at + k) for i, at in places for k in range(50) if len(places) > 1}
    stays = {(places[0][0], places[0][1] + k) for places in first.values() for k in range(50) if len(places) > 1}
    found = [(r.doc_id, k) for r in suffix_repeats.repeated_passages(docs).collect() for part in r.cut
             for k in range(part.first_word, part.last_word + 1)]
    assert found and len(found) == len(set(found)) and set(found) == covered - stays


def test_frequent_lines_go(docs, rows):
    def key(line: str) -> str:
        return _lower(line.strip(" \t\n\v\f\r"))

    counts = Counter(k for _, text, *_ in rows for k in {key(line) for line in (text or "").split("\n")} if k)
    expected = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 10]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = {r.rest.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_index.drop_frequent_lines(docs).collect()}
    assert found == expected and sum(dropped for _, _, dropped in found.values()) >= 24


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.unique(np.random.default_rng(1).integers(1, 2 ** 63, 20_000, np.uint64))
    slots = line_index.hash_slots(line_index.perfect_hash(keys), keys)
    assert sorted(slots) == list(range(len(keys)))


def test_packing_keeps_every_token(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], gap_packing.TOKENIZER)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = set()
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected |= {(i, n, at, len(ids[at:at + 64]), zlib.crc32(np.array(ids[at:at + 64], "<u4").tobytes()))
                     for n, at in enumerate(range(0, len(ids), 64))}
    packed = gap_packing.pack(gap_packing.token_pieces(docs, path, max_tokens=64), max_tokens=64).collect()
    assert {tuple(r)[:5] for r in packed} == expected
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(ends.values()) // 64) + 1


def test_quality_counts_match_plain_rules(docs, rows, spark):
    trusted = spark.createDataFrame([(i,) for i in range(10)], "trusted_id long")
    found = {r.document.doc_id: r for r in target_likelihood.judge_documents(docs, trusted, buckets=256).collect()}
    for i, text, *_ in rows:
        w = _words(text)
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        twice = {at + k for at, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if _words(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(twice))
        assert r.kept <= (not r.base_failed) and r.base_failed == (len(w) < 20 or 100 * len(twice) > 30 * len(w))


def test_license_phrases_and_notices(spark):
    notice = license_scan.NOTICES[3][0].replace("forms, with", "forms, either with")
    texts = ["the MIT License and the mit license", notice, "general public license", None, "", "mit"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, [(s.label, s.exact, s.first) for s in r.spans])
             for r in license_scan.scan_licenses(docs, license_scan.template_grams(spark)).collect()}
    assert found[0] == (7, [("mit", True, 1), ("mit", True, 5)])
    assert [span[:2] for span in found[1][1]] == [("bsd", False)]
    assert found[2] == (3, [("gpl", True, 0)]) and found[3] == found[4] == (0, []) and found[5] == (1, [])


def test_repeated_rows_do_not_vote_for_a_license_together(spark):
    texts = ["the general public domain is open", "general public license v3", license_scan.NOTICES[3][0]]
    once = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    grams = license_scan.template_grams(spark)
    one, three = ({r.doc_id: (r.copies, r.spans) for r in license_scan.scan_licenses(docs, grams).collect()}
                  for docs in (once, once.union(once).union(once)))
    assert not one[0][1] and one[1][1] and one[2][1]
    assert three == {doc_id: (3, spans) for doc_id, (_, spans) in one.items()}


def test_personal_data_patterns():
    plain = {1: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 2: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             4: r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(5)
    for _ in range(3000):  # Made-up strings of the signs that matter.
        text = "".join(rng.choices("a1.@+- 9(5)4x", k=40))
        found = personal_data.pattern_spans(text)
        for kind, pattern in plain.items():
            spans = [m.span() for m in re.finditer(pattern, text)
                     if kind == 1 or kind == 2 and all(int(p) < 256 for p in m[0].split("."))
                     or kind == 4 and 9 <= sum(map(str.isdigit, m[0])) <= 15]
            assert [span[1:] for span in found if span[0] == kind] == spans


def test_distant_mentions_share_their_label():
    local = np.log([[0.5, 0.01, 0.01, 0.01, 0.47], [1e-9, 1e-9, 1e-9, 1e-9, 1.0]])
    alone = personal_data.label_probabilities(local, np.zeros((0, 2), int), np.zeros(0))
    linked = personal_data.label_probabilities(local, np.array([[0, 1]]), np.array([4.0]))
    assert alone[0].argmax() == 0 and linked[0, 4] > 0.9


def test_numbers_in_other_groups_are_found(spark):
    # Made-up phone numbers.
    texts = ["call +1 555 123 4567 today or 555 123 4567 later", "+15551234567 and 20 55 5123 4567 3 times", "ring 555 987 6543 now",
             "in 2019 we sold 12 of 40"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = np.zeros((personal_data.FEATURES, personal_data.LABELS))
    weights[zlib.crc32(b"any") % personal_data.FEATURES, 0] = 1
    weights[zlib.crc32(b"digits 10") % personal_data.FEATURES, 4] = 5
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.added if s.kind == 4]
             for r in personal_data.find_personal_data(docs, weights).collect()}
    assert found == {0: ["555 123 4567"], 1: ["55 5123 4567"], 2: ["555 987 6543"], 3: []}


def test_poisson_counts_have_the_right_mean(spark):
    from pyspark.sql import functions as F

    for rate in (0.4, 30.0):
        counts = spark.range(20_000).select(poisson_mixing.poisson_count(F.lit(rate), F.col("id")).alias("n"))
        mean, variance = counts.agg(F.avg("n"), F.var_samp("n")).first()
        assert abs(mean - rate) < 0.05 * rate and abs(variance - rate) < 0.08 * rate


def test_mixing_and_sharding_keep_odd_rows(docs, rows, spark):
    rates = poisson_mixing.repetition_rates(docs, poisson_mixing.tempered_weights(docs), total=2000)
    mixed = poisson_mixing.mix_sources(docs, rates).select("document.*").collect()
    assert {r.source for r in mixed} == {row[2] for row in rows} and 1700 < len(mixed) < 2300
    table = lookup_sharding.lookup_table(spark, ("a", "b", "c"), 101)
    sizes = Counter(r.shard for r in table.collect())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert lookup_sharding.assign_shards(docs, table, 101).count() == len(rows)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    trusted = spark.createDataFrame([], "trusted_id long")
    assert jaccard_join.link_similar(none).isEmpty() and suffix_repeats.repeated_passages(none).isEmpty()
    assert line_index.drop_frequent_lines(none).isEmpty() and target_likelihood.judge_documents(none, trusted, buckets=64).isEmpty()
    assert personal_data.find_personal_data(none, personal_data.fit_potentials(none)).isEmpty()


def test_links_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    # Made-up texts: six groups of near copies that share a passage with each other.
    shared = " ".join(f"common{i}" for i in range(30))
    rows = [(10 * group + copy, " ".join(f"w{group}x{i}" for i in range(120)) + f" {shared} end{copy}") for group in range(6) for copy in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "LEAST_PAIRS", 8)
    monkeypatch.setattr(jaccard_join, "LEAST_BITMAPS", 400)
    passes, run = [], jaccard_join.in_passes
    monkeypatch.setattr(jaccard_join, "in_passes", lambda work, share, part: run(work, share, lambda i, n: passes.append(n) or part(i, n)))
    found = {r.doc_id: r.component_id for r in jaccard_join.link_similar(docs).collect()}
    assert max(passes) > 1 and found == {doc: doc - doc % 10 for doc, _ in rows}


def test_a_common_passage_is_compared_once(spark, monkeypatch):
    # Made-up texts: 12 pairs that share a long passage but are not similar, and 6 texts of far smaller or larger size than a partner's.
    def text(name: str, shared: str, size: int) -> str:
        return " ".join([f"{shared}x{i}" for i in range(100)] + [f"{name}y{i}" for i in range(size)])

    rows = [(2 * pair + side, text(f"p{pair}s{side}", f"p{pair}", 100)) for pair in range(12) for side in (0, 1)]
    rows += [(100 + 2 * pair + side, text(f"q{pair}s{side}", f"q{pair}", 300 * side)) for pair in range(3) for side in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    work, run = [], jaccard_join.in_passes
    monkeypatch.setattr(jaccard_join, "in_passes", lambda amount, share, part: work.append(amount) or run(amount, share, part))
    found = {r.doc_id: r.component_id for r in jaccard_join.link_similar(docs).collect()}
    assert found == {doc: doc for doc, _ in rows}
    assert max(work) == 24
