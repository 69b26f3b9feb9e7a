"""64-bit hashes of all words and word windows of many texts at once, with NumPy on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from boldframe.llm.batches import text_bytes

BASE = 0xD6E8FEB86659FD93
SPREAD = np.uint64(0xFF51AFD7ED558CCD)
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


# A random number for each byte, the same for A-Z and a-z.
LETTERS = np.random.default_rng(20).integers(1, 2 ** 63, 256, np.uint64)
LETTERS[65:91] = LETTERS[97:123]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * SPREAD
    return values ^ (values >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span, from running sums: the cost does not grow with span length."""
    powers, back = (np.cumprod(np.full(len(values) + 1, base, np.uint64)) for base in (BASE, pow(BASE, -1, 2 ** 64)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[:-1], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the blank-separated words of all texts (A-Z as a-z), and where each text's words begin.

    The second array has one more entry than there are texts. Null counts as empty.
    """
    parts = text_bytes(texts)
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    borders = np.cumsum([0, *(len(part) + 1 for part in parts)])
    inside = np.concatenate([[False], ~BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(LETTERS[data], starts, ends), np.searchsorted(starts, borders)
