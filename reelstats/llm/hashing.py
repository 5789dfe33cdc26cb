"""Vectorised word and byte hashes for batches of texts.

Texts are joined into one byte buffer and hashed with a polynomial modulo
2**64 over random byte values, so that a hash of any span comes from two
prefix sums. All functions are deterministic across machines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Words are cut at these bytes: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: As above, and all other ASCII characters but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Bytes hashed in one step; longer texts are cut at white space.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


@lru_cache(maxsize=6)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """base**0 to base**(size - 1) modulo 2**64, at least ``size`` of them."""
    return _powers(1 << max(20, int(size).bit_length()), _INVERSE if inverse else _BASE)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values, another one for each seed."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def encode(texts: Sequence[str | None]) -> list[bytes]:
    """UTF-8 bytes of each text; a null text counts as empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def byte_prefix(buffer: np.ndarray, fold: bool = False) -> np.ndarray:
    """Prefix sums from which span_hash takes the hash of any span of ``buffer``."""
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[buffer] * powers(len(buffer))[: len(buffer)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (sums[ends] - sums[starts]) * powers(len(sums), True)[starts]


def text_groups(texts: Sequence[bytes], most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``most`` bytes together."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def word_part_hashes(
    texts: Sequence[bytes], parts: Sequence[int], fold: bool = False, between: np.ndarray = WHITE_SPACE
) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of a part of every word, and for each text the index of its first word (one more at the end).

    Each of ``parts`` gives one array of hashes: over the whole words for 0,
    their first n bytes for n, their last n for -n. ``fold`` reads the letters
    A to Z as a to z; ``between`` marks the bytes that separate words, line
    feeds among them.
    """
    out: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in parts]
    counts = np.zeros(len(texts) + 1, np.int64)
    for first, last in text_groups(texts):
        joined = b"\n".join(texts[first:last]) + b"\n"
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[first:last]])
        buffer, at, starts = np.frombuffer(joined, np.uint8), 0, []
        while at < len(buffer):
            end = min(at + 2 * PIECE_BYTES, len(buffer))
            while not between[buffer[end - 1]]:
                end += 1
            piece = buffer[at:end]
            edges = np.flatnonzero(np.diff(between[piece], prepend=True)).reshape(-1, 2)
            sums = byte_prefix(piece, fold)
            for part, hashes in zip(parts, out, strict=True):
                lows = np.maximum(edges[:, 0], edges[:, 1] + part) if part < 0 else edges[:, 0]
                highs = np.minimum(edges[:, 1], edges[:, 0] + part) if part > 0 else edges[:, 1]
                hashes.append(mix(span_hash(sums, lows, highs)))
            starts.append(edges[:, 0] + at)
            at = end
        counts[first + 1 : last + 1] = np.diff(np.searchsorted(np.concatenate(starts), begins))
    return [np.concatenate(x) for x in out], np.cumsum(counts)


def word_hashes(texts: Sequence[bytes], fold: bool = False, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """As word_part_hashes, for whole words."""
    (words,), starts = word_part_hashes(texts, [0], fold, between)
    return words, starts


def gram_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hashes of all runs of ``size`` words, those across texts included."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    factor = 1
    for i in range(size):
        total += words[i : i + n] * np.uint64(factor)
        factor = factor * (0xC2B2AE3D27D4EB4F + 2 * seed) % (1 << 64)
    return mix(total, seed)


def rolling(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = pick(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return pick(x[: len(x) - rest], x[rest:]) if rest else x


def picked(grams: np.ndarray, lowest: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Whether each of the odd hashes ``grams`` is the lowest of a window.

    ``lowest`` has the lowest of each window's grams, and ``inside`` tells
    which windows count.
    """
    width = len(grams) - len(lowest) + 1
    edge = np.zeros(width - 1, np.uint64)
    return rolling(np.concatenate([edge, np.where(inside, lowest, 0), edge]), width, np.maximum) == grams
