"""Token ids of many texts at once: each distinct word of a batch is tokenized once, then ids are gathered by NumPy.

Only for tokenizers that lower-case their input, treat blanks as borders between tokens, and mark the last token of a
word in their vocabulary.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT_WORDS = 250_000
WORDS_PER_CALL = 10_000
WORD_END = "</w>"

# Latin letters, then ASCII signs other than the apostrophe: two groups that need no normalizing but lower case.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<signs>[!-&(-/:-@\[-`{-~]*)$"


class WordTokens:
    """Tokenizes texts word by word. The first ``KEPT_WORDS`` distinct words are remembered, as little-endian ids."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_file(tokenizer_file)
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _stem_ids(self, stems: list[str]) -> list[bytes]:
        """Ids of stems that need no normalizing: many in one call, cut where a word ends."""
        found = []
        for first in range(0, len(stems), WORDS_PER_CALL):
            joined = " ".join(stems[first:first + WORDS_PER_CALL])
            ids = np.array(self.plain.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            found += cut(ids, np.flatnonzero(self.ends_word[ids]) + 1)
        return found

    def _word_ids(self, words: pa.Array) -> list[bytes]:
        """Ids of words: plain ones through their stems, the rest through the whole tokenizer."""
        groups = pc.extract_regex(words, PLAIN_WORD)
        is_plain = groups.is_valid()
        stems = pa.concat_arrays([pc.utf8_lower(pc.struct_field(groups.filter(is_plain), i)) for i in (0, 1)])
        stems = stems.dictionary_encode()
        in_words = stems.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, ends = gathered(self._remembered(stems.dictionary, self._stem_ids, strings), in_words)
        plain_ids = iter(cut(ids, ends[2::2]))
        others = strings(words.filter(pc.invert(is_plain)))
        full_ids = iter(self.full.encode_batch_fast(others, add_special_tokens=False))
        return [next(plain_ids) if plain else np.array(next(full_ids).ids, "<u4").tobytes()
                for plain in is_plain.to_numpy(zero_copy_only=False).tolist()]

    def _remembered(self, words: pa.Array, encode: Callable, prepared: Callable = lambda words: words) -> list[bytes]:
        """Ids of distinct words, of which ``encode`` is given those not met before."""
        names = strings(words)
        parts = list(map(self.known.get, names))
        new = [i for i, part in enumerate(parts) if part is None]
        if new:
            found = encode(prepared(words.take(pa.array(new))))
            for i, part in zip(new, found, strict=True):
                parts[i] = part
            if len(self.known) < KEPT_WORDS:
                self.known.update(zip(map(names.__getitem__, new), found))
        return parts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids begin (one entry more than texts).

        Null counts as empty. Memory follows the texts given, whatever their number of distinct words.
        """
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        ids, ends = gathered(self._remembered(words.dictionary, self._word_ids), words.indices.to_numpy())
        return ids, ends[lists.offsets.to_numpy()]


def strings(words: pa.Array) -> list[str]:
    """Python strings of words without line breaks; many times faster than a conversion one by one."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pc.binary_join(whole, "\n")[0].as_py().split("\n") if len(words) else []


def cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of ``ids`` in pieces that end at ``ends``."""
    data, ends = ids.tobytes(), (4 * ends).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def gathered(parts: list[bytes], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the parts in the given order, one after another, and where each begins (and the last ends)."""
    pool = np.frombuffer(b"".join(parts), "<u4")
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    length = sizes[order]
    ends = np.concatenate([[0], np.cumsum(length)])
    return pool[np.repeat((np.cumsum(sizes) - sizes)[order] - ends[:-1], length) + np.arange(ends[-1])], ends


def word_tokens(tokenizer_file: str) -> WordTokens:
    """The tokenizer of this Python worker: Spark reuses workers, so words that one task met serve the next."""
    kept = vars(sys.modules.setdefault("_word_tokens", ModuleType("_word_tokens")))
    if tokenizer_file not in kept:
        kept[tokenizer_file] = WordTokens(tokenizer_file)
    return kept[tokenizer_file]
