"""Personal data: patterns for four kinds of it, and a skip-chain conditional random field for what they miss.

Patterns find e-mail and IP addresses, payment cards and phone numbers. The same number often stands in a text
again without its country code, or broken up differently, where no pattern applies. So all words with a digit or
an ``@`` form a random field over each document, the groups of one number together as one mention: neighbouring
mentions are linked, and so are distant ones with equal or similar digits. Messages pass along these links until each mention has a probability for every kind,
and confident ones are added to what the patterns found.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boldframe.llm.batches import text_slices
from boldframe.llm.columns import corpus_table

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is no personal data

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DIGIT_GROUP = re.compile(r"[+().0-9-]+")
PUNCTUATION = ".,;:!?\"'"
TAIL_DIGITS = 7
PHONE_DIGITS = 15
CARD_DIGITS = 19

TRAINING_MENTIONS = 20_000
FEATURES = 1 << 12
CHAIN_LINK = 0.7
SKIP_LINK = 4.0
MIN_PROBABILITY = 0.9
ROUNDS = 10

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all pattern matches, by kind and start, in code points. Work grows with the length alone."""
    spans = [(1, start, end) for start, end in _emails(text)]
    spans += [(2, *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split("."))]
    spans += [(3, *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d)]
    spans += [(4, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _number_groups(digits: list[str], known: set[str]) -> Iterator[int]:
    """How many of the neighbouring digit groups belong to each number, in order.

    Groups that together end a ``known`` number are one. What is left between them is one number if it has the digits
    of a phone number, and else every group is its own.
    """

    def rest(start: int, end: int) -> Iterator[int]:
        together = TAIL_DIGITS <= sum(map(len, digits[start:end])) <= PHONE_DIGITS
        yield from [end - start] if together else [1] * (end - start)

    done = at = 0
    while at < len(digits):
        joined, end = "", at
        while end < len(digits) and len(joined) + len(digits[end]) <= CARD_DIGITS and joined.lstrip("0") not in known:
            joined += digits[end]
            end += 1
        if joined.lstrip("0") in known:
            yield from rest(done, at)
            yield end - at
            done = at = end
        else:
            at += 1
    yield from rest(done, at)


def mentions(text: str, spans: list[Span]) -> list[tuple[int, int, int, int, str, list[int]]]:
    """Words with a digit or ``@``: start, end, place among all words, label by pattern, digits, and hashed features.

    The groups of a number, as in ``555 123 4567``, are one mention and count as one word.
    """
    words = list(WORD.finditer(text))
    ordered = sorted(spans, key=lambda span: span[1])
    telling, at = [], 0
    for i, word in enumerate(words):
        if not TELLING.search(word[0]):
            continue
        while at < len(ordered) and ordered[at][2] <= word.start():
            at += 1
        owner = at if at < len(ordered) and ordered[at][1] < word.end() else -1
        start = word.start() + len(word[0]) - len(word[0].lstrip(PUNCTUATION))
        telling.append((i, start, start + len(word[0].strip(PUNCTUATION)), owner))

    numbers = [_digits(text[start:end]) for kind, start, end in spans if KINDS[kind - 1] in ("card", "phone")]
    known = {number[k:] for number in numbers for k in range(len(number) - TAIL_DIGITS + 1)}

    def follows(before: tuple, after: tuple) -> bool:
        """Whether two words may be groups of one number."""
        if before[3] >= 0 or after[3] >= 0:
            return before[3] == after[3]
        return (after[0] == before[0] + 1 and before[2] == words[before[0]].end() and after[1] == words[after[0]].start()
                and all(DIGIT_GROUP.fullmatch(text, word[1], word[2]) for word in (before, after)))

    found, at, spared = [], 0, 0
    while at < len(telling):
        end = at + 1
        while end < len(telling) and follows(telling[end - 1], telling[end]):
            end += 1
        run = telling[at:end]
        sizes = [len(run)] if run[0][3] >= 0 else _number_groups([_digits(text[word[1]:word[2]]) for word in run], known)
        for size in sizes:
            (i, start, _, owner), (last, _, stop, _) = telling[at], telling[at + size - 1]
            core = text[start:stop]
            shape = re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", core[:40]))
            before = words[i - 1][0][-20:].lower() if i else ""
            traits = (f"shape {shape}", f"digits {min(20, len(_digits(core[:40])))}", f"before {re.sub('[0-9]', '9', before)}", "any")
            found.append((start, stop, i - spared, ordered[owner][0] if owner >= 0 else 0, _digits(core) if "@" not in core else core.lower(),
                          [zlib.crc32(trait.encode("utf-8", "replace")) % FEATURES for trait in traits]))
            spared += last - i
            at += size
    return found


def possible_labels(mention: str) -> list[bool]:
    """Which labels the signs of a mention leave open, however it is broken up."""
    groups = re.findall(r"[0-9]+", mention)
    digits = sum(map(len, groups))
    return [True, "@" in mention, len(groups) == 4 and max(map(len, groups)) <= 3, 13 <= digits <= CARD_DIGITS,
            TAIL_DIGITS <= digits <= PHONE_DIGITS]


def fit_potentials(docs: DataFrame, limit: int = TRAINING_MENTIONS) -> np.ndarray:
    """Weight of each feature for each label: logistic regression on the labels that patterns give to mentions.

    Trained on at most ``limit`` mentions of the corpus, chosen by a hash.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [(m[5], m[3]) for text in batch.column(0).to_pylist() if text and TELLING.search(text)
                    for m in mentions(text, pattern_spans(text))]
            yield pa.record_batch({"features": pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                   "label": pa.array([r[1] for r in rows], pa.int32())})

    # Equal mentions are counted once per task and label, so the sample also has rare ones.
    sample = docs.select("text").mapInArrow(label, "features array<int>, label int").groupBy("features", "label").count()
    rows = sample.orderBy(F.xxhash64("features", "label"), "features", "label").limit(limit).collect()
    weights = np.zeros((FEATURES, LABELS))
    if not rows:
        return weights
    features = np.array([row["features"] for row in rows])
    truth = np.eye(LABELS)[[row["label"] for row in rows]]
    share = np.log1p([row["count"] for row in rows])[:, None]
    for _ in range(300):
        error = share * (truth - _softmax(weights[features].sum(axis=1))) / share.sum()
        step = np.zeros_like(weights)
        for column in features.T:
            np.add.at(step, column, error)
        weights += 20 * step - 1e-4 * weights
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def field_links(found: list[tuple]) -> tuple[list[tuple[int, int]], list[float]]:
    """Links between a document's mentions: neighbouring ones, and each mention with the last one of equal digits
    or of the same last seven digits. One link back per key joins a whole group without all of its pairs."""
    links, strength, last = [], [], {}
    for i, (_, _, place, _, digits, _) in enumerate(found):
        if i and found[i - 1][2] == place - 1:
            links.append((i - 1, i))
            strength.append(CHAIN_LINK)
        for key in {digits, digits[-TAIL_DIGITS:]} if len(digits) >= TAIL_DIGITS else ():
            if key in last and last[key] != i:
                links.append((last[key], i))
                strength.append(SKIP_LINK)
            last[key] = i
    return links, strength


def label_probabilities(local: np.ndarray, links: np.ndarray, strength: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Probability of each label for each mention, by loopy message passing over links that favour equal labels."""
    if not len(links):
        return _softmax(local)
    source, target = np.concatenate([links, links[:, ::-1]]).T
    back = np.roll(np.arange(len(source)), len(links))
    same = np.expm1(np.concatenate([strength, strength]))[:, None]
    messages = np.zeros((len(source), local.shape[1]))
    for _ in range(rounds):
        belief = local.copy()
        np.add.at(belief, target, messages)
        sent = _softmax(belief[source] - messages[back])
        new = np.log((1 + same * sent) / (local.shape[1] + same))
        messages = 0.5 * messages + 0.5 * new
    belief = local.copy()
    np.add.at(belief, target, messages)
    return _softmax(belief)


def find_personal_data(docs: DataFrame, weights: np.ndarray, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``doc_id``, ``base`` and ``added``: spans by pattern and by the random field, each (kind, start, end).

    Kinds count from 1 in the order of ``KINDS``; positions are code points, the end exclusive. Null and empty texts
    have no spans, repeated rows are judged alike, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = "array<struct<kind: int, start: int, end: int>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        potentials = shared.value
        for batch in text_slices(batches):
            base, added = [], []
            for text in batch.column("text").to_pylist():
                telling = bool(text) and TELLING.search(text) is not None
                base.append(pattern_spans(text) if telling else [])
                added.append(inferred(text, base[-1], potentials) if telling else [])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "base": spans(base), "added": spans(added)})

    def inferred(text: str, base: list[Span], potentials: np.ndarray) -> list[Span]:
        found = mentions(text, base)
        labels = np.array([m[3] for m in found])
        links, strength = field_links(found)
        if labels.all():
            return []
        local = potentials[np.array([m[5] for m in found])].sum(axis=1)
        local[~np.array([possible_labels(text[m[0]:m[1]]) for m in found])] = -30
        local[labels > 0] = 30 * np.eye(LABELS)[labels[labels > 0]]
        chance = label_probabilities(local, np.array(links, int).reshape(-1, 2), np.array(strength))
        best = chance.argmax(axis=1)
        sure = (labels == 0) & (best > 0) & (chance.max(axis=1) >= min_probability)
        return sorted((int(best[i]), found[i][0], found[i][1]) for i in np.flatnonzero(sure) if found[i][0] < found[i][1])

    def spans(rows: list[list[Span]]) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in row] for row in rows], pa.list_(
            pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, f"doc_id long, base {kind}, added {kind}")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data by kind, a digest of the pattern matches, and all spans."""
    docs = corpus_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, fit_potentials(docs))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(names, s["kind"] - 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS, 1)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
