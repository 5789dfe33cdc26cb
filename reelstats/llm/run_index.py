"""A run-length index of texts and the matching statistics it gives.

The Burrows-Wheeler transform of repetitive texts has few runs of equal
bytes. Only at the ends of runs is a match with the neighbouring suffix
measured; between them the match of each position is the one before, less
one byte. So match lengths for all positions stream from the samples.
"""

from __future__ import annotations

import numpy as np

from reelstats.llm.hashing import byte_prefix, span_hash


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of ``text`` by the suffixes that begin there, each up to its own end.

    ``text`` is UTF-8 and ``ends`` has the end of each position's text. The order is refined by
    doubling the compared length, for suffixes that are still equal only.
    """
    n = len(text)
    # Zero stands for a text's end, and 255, which UTF-8 never has, for a zero byte.
    padded = np.concatenate([np.where(text == 0, 255, text), np.zeros(8, np.int64)]).astype(np.uint64)
    key, left = np.zeros(n, np.uint64), ends - np.arange(n)
    for i in range(8):
        key = (key << np.uint64(8)) | np.where(left > i, padded[i : i + n], np.uint64(0))
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, np.diff(np.append(first, n)))
    size, tied = 8, np.repeat(np.diff(np.append(first, n)) > 1, np.diff(np.append(first, n)))
    slots = np.flatnonzero(tied)
    while len(slots):
        at = order[slots]
        beyond = at + size
        # What lies past a text's end is smaller than any suffix, and different each time.
        follow = np.where(beyond < ends[at], rank[np.minimum(beyond, n - 1)] + n, n - 1 - at)
        by = np.argsort(rank[at] * (2 * n) + follow, kind="stable")
        at, follow, old = at[by], follow[by], rank[at[by]]
        order[slots] = at
        first = np.flatnonzero((np.diff(old, prepend=-1) != 0) | (np.diff(follow, prepend=-1) != 0))
        length = np.diff(np.append(first, len(at)))
        rank[at] = np.repeat(slots[first], length)
        slots = slots[np.repeat(length > 1, length)]
        size *= 2
    return order


def _match_lengths(sums: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes are equal from ``a`` and from ``b`` on, by halving steps over hashes."""
    length = np.zeros(len(a), np.int64)
    most = np.minimum(ends[a] - a, ends[b] - b)
    step = 1 << max(0, int(most.max(initial=1)).bit_length() - 1)
    while step:
        reach = length + step
        open_ones = np.flatnonzero(reach <= most)
        x, y, l = a[open_ones] + length[open_ones], b[open_ones] + length[open_ones], step
        equal = open_ones[span_hash(sums, x, x + l) == span_hash(sums, y, y + l)]
        length[equal] += step
        step //= 2
    return length


def matching_statistics(texts: list[bytes], least: int = 1) -> np.ndarray:
    """For each byte of the joined ``texts``: the longest match from there with any other place.

    Matches end where a text ends; those shorter than ``least`` count as 0.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    if not len(text):
        return np.zeros(0, np.int64)
    sizes = np.array([len(t) for t in texts])
    ends = np.repeat(np.cumsum(sizes), sizes)
    starts = ends - np.repeat(sizes, sizes)
    order, sums = suffix_order(text, ends), byte_prefix(text)
    # The transform: the byte before each suffix; a text's first suffix has none and ends any run.
    before = np.where(order == starts[order], -1 - np.arange(len(order)), text[order - 1].astype(np.int64))
    best = np.zeros(len(text), np.int64)
    run_end = np.diff(before) != 0
    for at, neighbour, alone in ((order[1:], order[:-1], order[:1]), (order[:-1], order[1:], order[-1:])):
        sampled, other = at[run_end], neighbour[run_end]
        heads = np.concatenate([alone, sampled])
        lengths = np.zeros(len(sampled), np.int64)
        long = np.flatnonzero(np.maximum(sampled - ends[sampled], other - ends[other]) <= -least)
        long = long[span_hash(sums, sampled[long], sampled[long] + least) == span_hash(sums, other[long], other[long] + least)]
        lengths[long] = _match_lengths(sums, ends, sampled[long], other[long])
        values = np.concatenate([[0], lengths])
        by = np.argsort(heads)
        heads, values = heads[by], values[by]
        # Each position streams from the last sample at or before it.
        spans = np.diff(np.append(heads, len(text)))
        since = np.arange(len(text)) - np.repeat(heads, spans)
        np.maximum(best, np.repeat(values, spans) - since, out=best)
    return np.where(best >= least, best, 0)
