"""Word-aligned coding of token ids: a varying number of ids in each 64-bit word.

The top four bits of a word select how many ids it holds and how wide they are; the other 60 bits hold the ids. An id
too wide for its slot leaves the escape there, a slot of ones alone, and stands in a list of its own, so one rare id
does not widen its neighbours. Ids are coded in blocks of ``BLOCK`` with the first word and the first escape of each
block, so that blocks can be read alone and all blocks can be coded and decoded side by side by NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024
# Ids a word holds, by selector, and the bits of each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPES = (np.uint64(1) << WIDTHS.astype(np.uint64)) - np.uint64(1)
PAYLOAD_BITS = np.uint64(60)
WORD_COST, ESCAPE_COST = 64, 32
LARGEST_ID = 2 ** 32 - 1


@dataclass
class IdWords:
    """Coded ids: ``words`` (64 bits), ``escaped`` ids (32 bits), and per block its first word and first escape."""

    n_ids: int
    words: np.ndarray
    escaped: np.ndarray
    first_word: np.ndarray
    first_escape: np.ndarray


def best_selectors(ids: np.ndarray) -> np.ndarray:
    """For each place, the selector that needs the fewest bits for each id when a word begins there, escapes included."""
    padded = np.concatenate([ids, np.zeros(COUNTS[0], np.uint32)])
    best, lowest = np.zeros(len(ids), np.uint8), np.full(len(ids), np.inf, np.float32)
    too_wide = np.zeros(len(padded) + 1, np.int32)
    for selector, (count, escape) in enumerate(zip(COUNTS, ESCAPES)):
        np.cumsum(padded >= np.uint32(min(escape, LARGEST_ID)), out=too_wide[1:])
        escapes = too_wide[count:count + len(ids)] - too_wide[:len(ids)]
        cost = escapes.astype(np.float32) * np.float32(ESCAPE_COST / count) + np.float32(WORD_COST / count)
        np.copyto(best, selector, where=cost < lowest)
        np.minimum(lowest, cost, out=lowest)
    return best


def pack_ids(ids: np.ndarray) -> IdWords:
    """Codes ids below 2^32; walks through all blocks at once, a word at a time."""
    ids = np.asarray(ids, np.uint32)
    n = len(ids)
    best = best_selectors(ids)
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    starts, chosen = [], []
    while len(at):
        starts.append(at)
        chosen.append(best[at])
        at = at + COUNTS[chosen[-1]]
        at, ends = at[at < ends], ends[at < ends]
    if not starts:
        nothing = np.zeros(0, np.int64)
        return IdWords(0, nothing.astype(np.uint64), ids, nothing, nothing)
    starts, chosen = np.concatenate(starts), np.concatenate(chosen)
    order = np.argsort(starts)
    starts, chosen = starts[order], chosen[order]
    # A word that ends a block early fills up with the ids that follow; a reader knows the block's size and skips them.
    padded = np.concatenate([ids, np.zeros(COUNTS[0], np.uint32)]).astype(np.uint64)
    words = chosen.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        for place in range(COUNTS[selector]):
            values = np.minimum(padded[starts[rows] + place], ESCAPES[selector])
            words[rows] |= values << np.uint64(place * WIDTHS[selector])
    is_escaped = ids >= np.repeat(ESCAPES[chosen], np.diff(starts, append=n))
    blocks = np.arange(0, n, BLOCK)
    before = np.concatenate([[0], np.cumsum(is_escaped)])
    return IdWords(n, words, ids[is_escaped], np.searchsorted(starts, blocks), before[blocks])


def unpack_ids(packed: IdWords, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first`` up to ``last`` (default: all blocks), as unsigned 32-bit integers."""
    last = len(packed.first_word) if last is None else last
    n = min(last * BLOCK, packed.n_ids) - first * BLOCK
    if n <= 0:
        return np.zeros(0, np.uint32)
    edges = [np.append(edge, size)[first:last + 1] for edge, size in (
        (packed.first_word, len(packed.words)), (packed.first_escape, len(packed.escaped)))]
    words = packed.words[edges[0][0]:edges[0][-1]]
    chosen = (words >> PAYLOAD_BITS).astype(np.int64)
    # Where a word's ids begin: the sizes of the words before it in its block, added up.
    before = np.cumsum(COUNTS[chosen]) - COUNTS[chosen]
    block_starts = edges[0][:-1] - edges[0][0]
    starts = before + np.repeat(np.arange(last - first) * BLOCK - before[block_starts], np.diff(edges[0]))
    sizes = np.diff(starts, append=n)
    ids = np.zeros(n, np.uint32)
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        for place in range(COUNTS[selector]):
            rows = rows[sizes[rows] > place]
            ids[starts[rows] + place] = (words[rows] >> np.uint64(place * WIDTHS[selector])) & ESCAPES[selector]
    ids[ids == np.repeat(ESCAPES[chosen], sizes)] = packed.escaped[edges[1][0]:edges[1][-1]]
    return ids
