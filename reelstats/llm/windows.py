"""Finding equal windows of texts across many tasks, packed as arrays.

A task first settles what is equal among its own windows. One of each kind
then goes, with others of its hash, to the task that compares all of them;
so a window that millions of texts share sends one row for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def planes(numbers: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones, and so on: so a codec finds the zeros."""
    return numbers.reshape(-1, 1).view(np.uint8).T.tobytes()


def values(packed: pd.Series, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(p, np.uint8).reshape(size, -1).T for p in packed]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, size), np.uint8), *parts])).view(kind).reshape(-1)


#: Columns of packed places: the text's doc_id and tag, the first place and the number of places.
PLACES = "doc binary, tag binary, place binary, length binary"


def text_tags(texts: list[bytes]) -> np.ndarray:
    """A byte for each text that tells most texts with the same doc_id apart."""
    return np.array([sum(t[:: len(t) // 64 + 1]) + len(t) & 255 for t in texts], np.uint8)


#: A prime and a factor below it: ids with a common divisor spread over all buckets too.
_PRIME, _FACTOR = 2**31 - 1, 1_103_515_245


def _spread(residues: np.ndarray | Column, buckets: int) -> np.ndarray | Column:
    return residues * _FACTOR % _PRIME % buckets


def bucket_of(documents: Column, texts: Column, buckets: int) -> Column:
    """The bucket that a document is dealt to, by its doc_id or, where that is null, by its text."""
    return F.coalesce(_spread(F.pmod(documents, F.lit(_PRIME)), buckets), F.pmod(F.xxhash64(texts), F.lit(buckets)))


def in_chunks(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """The batches' rows again, with about ``most`` characters of text at a time, by doc_id."""
    held, size = [], 0
    for batch in batches:
        length = batch["text"].str.len().fillna(0).to_numpy(np.int64)
        at = 0
        for end in range(1, len(batch) + 1):
            size += length[end - 1]
            if size >= most or end == len(batch):
                held.append(batch.iloc[at:end])
                at = end
            if size >= most:
                yield pd.concat(held).sort_values("doc_id", kind="stable")
                held, size = [], 0
    if held:
        yield pd.concat(held).sort_values("doc_id", kind="stable")


def ends_of_runs(first: np.ndarray, total: int) -> np.ndarray:
    """The lengths of runs that begin at ``first``."""
    return np.diff(np.append(first, total))


def joined(ids: np.ndarray, tags: np.ndarray, text: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """doc, tag, place and length of the spans that windows of ``length`` at these places cover, neighbours in one."""
    order = np.lexsort((place, text))
    text, place = text[order], place[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(place.astype(np.int64), prepend=-2) != 1))
    covered = (ends_of_runs(first, len(text)) + length - 1).astype(np.uint32)
    return ids[text[first]], tags[text[first]], place[first], covered


def deal_windows(
    ids: np.ndarray, tags: np.ndarray, windows: tuple[np.ndarray, ...], length: int, slots: int, later_only: bool
) -> Iterator[pd.DataFrame]:
    """Rows to group by slot for the ``windows`` (hash, check, text and place) of one task.

    ``text`` is an index into ``ids`` and ``tags``; ids ascend. With
    ``later_only`` a window counts as repeated where a smaller doc_id has it,
    else where it starts anywhere else. Those known to be come with slot -1
    and no hash.
    """
    hashes, check, text, place = windows
    order = np.argsort(hashes, kind="stable")
    hashes, check, text, place = hashes[order], check[order], text[order], place[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    size = ends_of_runs(first, len(hashes))
    if later_only:
        known = ids[text] > np.repeat(ids[text[first]], size)
        sent = np.flatnonzero(~known)
    else:
        known = np.repeat(size > 1, size)
        sent = first
    spans = joined(ids, tags, text[known], place[known], length)
    yield pd.DataFrame(
        [(-1, None, None, *(planes(x[part]) for x in spans)) for part in np.array_split(np.arange(len(spans[0])), slots) if len(part)], columns=COLUMNS
    )
    slot = (hashes[sent] >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)
    rows = []
    for i, part in enumerate(np.split(sent, np.searchsorted(slot, np.arange(1, slots)))):
        if len(part):
            steps = np.diff(hashes[part], prepend=np.uint64(0))
            lengths = np.full(len(part), length, np.uint32)
            rows.append((i, *map(planes, (steps, check[part], ids[text[part]], tags[text[part]], place[part], lengths))))
    yield pd.DataFrame(rows, columns=COLUMNS)


COLUMNS = ["slot", "hash", "check", "doc", "tag", "place", "length"]


def unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """doc, tag, place and length of packed places."""
    kinds = (np.int64, np.uint8, np.uint32, np.uint32)
    return tuple(values(rows[c], kind) for c, kind in zip(COLUMNS[3:], kinds, strict=True))


def repeated_windows(rows: pd.DataFrame, buckets: int, later_only: bool) -> pd.DataFrame:
    """The repeated ones of all windows of a slot, by the buckets of their documents."""
    spans = unpacked(rows)
    if rows["slot"].iloc[0] >= 0:
        hashes = np.concatenate([np.cumsum(values(pd.Series([h]), np.uint64)) for h in rows["hash"]])
        check, doc = values(rows["check"], np.uint16), spans[0]
        order = np.lexsort((doc, check, hashes))
        new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
        new[1:] |= check[order][1:] != check[order][:-1]
        first = np.flatnonzero(new)
        size = ends_of_runs(first, len(order))
        chosen = order[doc[order] > np.repeat(doc[order][first], size)] if later_only else order[np.repeat(size > 1, size)]
        spans = tuple(x[chosen] for x in spans)
    return by_bucket(spans, buckets)


def by_bucket(spans: tuple[np.ndarray, ...], buckets: int) -> pd.DataFrame:
    """Packed places with the bucket that their documents are dealt to."""
    bucket = _spread(spans[0] % _PRIME, buckets)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    parts = np.split(order, first[1:]) if len(found) else []
    return pd.DataFrame([(b, *(planes(x[p]) for x in spans)) for b, p in zip(found, parts, strict=True)], columns=["bucket", *COLUMNS[3:]])


class Marks:
    """Spans of the texts of one bucket, to be looked up by document."""

    def __init__(self, rows: pd.DataFrame) -> None:
        spans = unpacked(rows)
        order = np.argsort(spans[0], kind="stable")
        self.doc, self.tag, self.place, self.length = (x[order] for x in spans)

    def covered(self, doc_id: int | None, tag: int, total: int) -> np.ndarray | None:
        """Which of a text's ``total`` places are covered; None if none is."""
        if pd.isna(doc_id):
            return None
        low, high = np.searchsorted(self.doc, [doc_id, doc_id + 1])
        own = self.tag[low:high] == tag
        starts = self.place[low:high][own].astype(np.int64)
        ends = starts + self.length[low:high][own]
        starts, ends = starts[ends <= total], ends[ends <= total]
        if not len(starts):
            return None
        steps = np.bincount(starts, minlength=total + 1) - np.bincount(ends, minlength=total + 1)
        return np.cumsum(steps[:total]) > 0
