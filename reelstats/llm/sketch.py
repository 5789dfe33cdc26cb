"""A count-min sketch of hashes, merged from the partitions' own sketches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import stored

#: Rows of the sketch. Each has 2**bits cells.
DEPTH = 2

#: A merged sketch has one bit for a cell: at most 2 * 2**28 bits, or 64 MB, at any data size.
#: Beyond some 10**9 hashes it lets more single ones pass; it never holds back a repeated one.
MAX_BITS = 28
_SLICE_BITS = 16

#: Hashes that a task holds before it passes its counts on.
_HELD = 1 << 22


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    factor = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)[row]
    return (hashes * np.uint64(factor)) >> np.uint64(64 - bits)


class RepeatSketch:
    """Tells which hashes may have been counted ``least`` times or more; those that were always pass."""

    def __init__(self, bits: int, least: tuple[int, ...], flags: Broadcast) -> None:
        self.bits, self.least, self._flags = bits, least, flags

    def may_repeat(self, hashes: np.ndarray, least: int = 2) -> np.ndarray:
        out, flags = np.ones(len(hashes), bool), self._flags.value[self.least.index(least)]
        for row in range(DEPTH):
            cell = _cells(hashes, row, self.bits)
            out &= (flags[row][cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return out


def sketch_repeats(
    documents: DataFrame, hashes_of: Callable[[pd.DataFrame], Iterator[np.ndarray]], expected: int, least: tuple[int, ...] = (2,)
) -> RepeatSketch:
    """Count what ``hashes_of`` finds in batches of ``documents``, about ``expected`` hashes in all.

    Every partition counts its own hashes; the counts of a cell are then
    added up over the partitions, and only whether they reach each of the
    numbers in ``least`` is kept.
    """
    bits = min(MAX_BITS, max(_SLICE_BITS, int(4 * expected).bit_length()))
    schema = "slice long, cells binary"

    def packed(held: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        hashes = np.concatenate(held)
        for row in range(DEPTH):
            cells = np.sort(_cells(hashes, row, bits))
            # Enough of a cell's hashes to reach every number in ``least`` by themselves; more tell nothing.
            cells = cells[np.arange(len(cells)) - np.searchsorted(cells, cells) < max(least)]
            slices, first = np.unique(cells >> np.uint64(_SLICE_BITS), return_index=True)
            parts = np.split(cells.astype(np.uint16), first[1:]) if len(slices) else []
            yield pd.DataFrame({"slice": slices.astype(np.int64) + (row << (bits - _SLICE_BITS)), "cells": [p.tobytes() for p in parts]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                size += len(hashes)
                if size >= _HELD:
                    yield from packed(held)
                    held, size = [np.zeros(0, np.uint64)], 0
        yield from packed(held)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << _SLICE_BITS, np.int64)
        for cells in rows["cells"]:
            total += np.bincount(np.frombuffer(cells, np.uint16), minlength=1 << _SLICE_BITS)
        reached = np.concatenate([np.packbits(total >= n, bitorder="little") for n in least])
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "flags": [reached.tobytes()]})

    flags = np.zeros((len(least), DEPTH << (bits - _SLICE_BITS), 1 << (_SLICE_BITS - 3)), np.uint8)
    merged = documents.mapInPandas(count, schema).groupBy("slice").applyInPandas(add, "slice long, flags binary")
    # Stored first, since an iterator would run the partitions one after the other.
    for row in stored(merged, "repeat-sketch").toLocalIterator():
        flags[:, row.slice] = np.frombuffer(row.flags, np.uint8).reshape(len(least), -1)
    return RepeatSketch(bits, least, documents.sparkSession.sparkContext.broadcast(flags.reshape(len(least), DEPTH, -1)))


def text_bytes(documents: DataFrame) -> int:
    """Bytes of all texts together."""
    return documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
