"""Remove long byte strings that occur more than once in the corpus.

Every window of ``LENGTH`` bytes belongs to the lowest hash of its short
grams, so equal windows meet in one task. A sketch first drops the windows
whose gram occurs once. The stretches of text that are left go by their gram
to tasks that build a run-length index over them and stream match lengths
from it. Where a gram is so frequent that its texts would crowd one task,
its windows are compared by hash instead, which spreads them evenly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import hashing
from reelstats.llm.run_index import matching_statistics
from reelstats.llm.sketch import RepeatSketch, sketch_repeats, text_bytes
from reelstats.llm.tables import read_table, texts_of
from reelstats.llm.windows import COLUMNS, PLACES, Marks, bucket_of, by_bucket, deal_windows, ends_of_runs, in_chunks, planes, repeated_windows, text_tags, unpacked, values

LENGTH = 400
GRAM = 32

#: A gram picked so often is frequent.
FREQUENT = 300

#: Texts that a task looks at together, and texts for each index, in bytes.
CHUNK_BYTES = 4 << 20
INDEX_BYTES = 1 << 19


def _windows(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts: the first text's index, the edges of the texts in their bytes, and of those
    the hashes' prefix sums, the grams, each window's lowest gram, and whether it lies within a text."""
    for first, last in hashing.text_groups(texts):
        edges = np.cumsum([0] + [len(t) for t in texts[first:last]])
        if edges[-1] < length:
            continue
        sums = hashing.byte_prefix(np.frombuffer(b"".join(texts[first:last]), np.uint8))
        at = np.arange(edges[-1] - GRAM + 1)
        grams = hashing.mix(hashing.span_hash(sums, at, at + GRAM)) | np.uint64(1)
        lowest = hashing.rolling(grams, length - GRAM + 1, np.minimum)
        ends = np.repeat(edges[1:], np.diff(edges))[: len(lowest)]
        yield first, edges, sums, grams, lowest, at[: len(lowest)] + length <= ends


def _sketched(batch: pd.DataFrame, length: int) -> Iterator[np.ndarray]:
    for _, _, _, grams, lowest, inside in _windows(hashing.encode(batch["text"]), length):
        yield grams[hashing.picked(grams, lowest, inside)]


def _holds_twice(grams: np.ndarray, own: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether the lowest gram, ``own``, of each stretch from ``low`` to ``high`` stands there more than once.

    Only then can a window repeat within its own stretch. ``places`` has all
    places of lowest grams.
    """
    kinds, kind = np.unique(grams[places], return_inverse=True)
    width = len(grams) + 1
    keys = np.sort(kind * width + places)
    wanted = np.searchsorted(kinds, own) * width
    return (np.searchsorted(keys, wanted + high) - np.searchsorted(keys, wanted + low) > 1).astype(np.uint16)


def _stretches(docs: pd.DataFrame, sketch: RepeatSketch, length: int, slots: int, indexes: int) -> Iterator[pd.DataFrame]:
    """What a chunk of documents sends on: single windows of frequent grams by hash, and other texts to index.

    Of texts that are equal within the chunk one is sent, and all are known repeats.
    """
    texts, ids = hashing.encode(docs["text"]), docs["doc_id"].to_numpy(np.int64)
    tags, single, pieces = text_tags(texts), [], []
    for first, edges, sums, grams, lowest, inside in _windows(texts, length):
        run = np.flatnonzero((np.diff(lowest, prepend=~lowest[:1]) != 0) | (np.diff(inside, prepend=False)))
        size = ends_of_runs(run, len(lowest))
        repeated = inside[run] & sketch.may_repeat(lowest[run])
        frequent = repeated & sketch.may_repeat(lowest[run], max(sketch.least))
        at = np.flatnonzero(np.repeat(frequent, size))
        text = np.searchsorted(edges, at, "right") - 1
        hashes = hashing.mix(hashing.span_hash(sums, at, at + length), 1)
        check = hashing.mix(hashing.span_hash(sums, at, at + length // 2), 2).astype(np.uint16)
        single.append((hashes, check, text + first, (at - edges[text]).astype(np.uint32)))
        low, high = run[repeated & ~frequent], (run + size)[repeated & ~frequent] + length - 1
        text = np.searchsorted(edges, low, "right") - 1
        again = _holds_twice(grams, lowest[low], np.flatnonzero(hashing.picked(grams, lowest, inside)), low, high - GRAM + 1)
        pieces.append((lowest[low], hashing.span_hash(sums, low, high), text + first, low - edges[text], high - low, again))
    if not single:
        return
    windows = tuple(map(np.concatenate, zip(*single, strict=True)))
    if len(windows[0]):
        yield from (part.assign(text=None) for part in deal_windows(ids, tags, windows, length, slots, False))
    columns = [np.concatenate(x) for x in zip(*pieces, strict=True)]
    # The lowest hashes are all small; mixed again they spread over the indexes.
    columns[0] = hashing.mix(columns[0], 3)
    order = np.lexsort(columns[1::-1])
    gram, content, text, place, size, again = (x[order] for x in columns)
    first = np.flatnonzero(np.diff(content, prepend=~content[:1]) | (np.diff(gram, prepend=~gram[:1])))
    copies = np.repeat(ends_of_runs(first, len(gram)) > 1, ends_of_runs(first, len(gram)))
    spans = (ids[text], tags[text], place.astype(np.uint32), size.astype(np.uint32))
    if copies.any():
        yield pd.DataFrame([(-1, None, None, *(planes(x[copies]) for x in spans), None)], columns=[*COLUMNS, "text"])
    slot = ((gram[first] >> np.uint64(32)) * np.uint64(indexes) >> np.uint64(32)).astype(np.int64)
    rows = []
    found, begin = np.unique(slot, return_index=True)
    for i, part in zip(found, np.split(first, begin[1:]) if len(found) else [], strict=True):
        joined = b"".join(texts[text[j]][place[j] : place[j] + size[j]] for j in part)
        rows.append((slots + i, planes(gram[part]), planes(again[part]), *(planes(x[part]) for x in spans), joined))
    yield pd.DataFrame(rows, columns=[*COLUMNS, "text"])


def _indexed(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, ...]:
    """Spans of the texts sent to one index that occur elsewhere in it too."""
    grams, again, (doc, tag, place, size) = values(rows["hash"], np.uint64), values(rows["check"], np.uint16), unpacked(rows)
    texts = []
    for joined, sizes in zip(rows["text"], (values(pd.Series([x]), np.uint32) for x in rows["length"]), strict=True):
        edges = np.cumsum([0, *sizes.tolist()])
        texts += [joined[a:b] for a, b in zip(edges, edges[1:], strict=False)]
    # Stretches of one document that overlap become one: the bytes they share are no repeat.
    # The same stretch twice comes from a repeated row.
    stretches: list[list] = []
    found: list[tuple] = []
    before = -1
    for i in np.lexsort((size, place, tag, doc)):
        last, start = stretches[-1] if stretches else None, int(place[i])
        same = before >= 0 and all(x[before] == x[i] for x in (doc, tag, place, size))
        before = i
        if same:
            found.append((doc[i], tag[i], start, int(size[i])))
        elif last and last[0] == doc[i] and last[1] == tag[i] and start <= last[2] + len(last[3]):
            last[3] += texts[i][last[2] + len(last[3]) - start :]
            last[4] = [*last[4], grams[i]]
            last[5] |= bool(again[i]) or grams[i] in last[4][:-1]
        else:
            stretches.append([doc[i], tag[i], start, texts[i], [grams[i]], bool(again[i])])
    by_text: dict[bytes, list[list]] = {}
    for stretch in stretches:
        by_text.setdefault(stretch[3], []).append(stretch)
    # A stretch whose gram no other has can't share a window with any.
    shared = Counter(gram for text, group in by_text.items() for gram in group[0][4])
    indexed = [text for text, group in by_text.items() if group[0][5] or any(shared[gram] > 1 for gram in group[0][4])]
    repeated = matching_statistics(indexed, length) > 0
    at = 0
    for text in indexed:
        edges = np.flatnonzero(np.diff(repeated[at : at + len(text)], prepend=False, append=False)).reshape(-1, 2)
        found += [(d, t, start + a, b - a + length - 1) for d, t, start, *_ in by_text[text] for a, b in edges.tolist()]
        at += len(text)
    found += [(d, t, start, len(text)) for text, group in by_text.items() if len(group) > 1 for d, t, start, *_ in group]
    kinds_of = (np.int64, np.uint8, np.uint32, np.uint32)
    return tuple(np.array([x[i] for x in found], kind) for i, kind in enumerate(kinds_of))


def _cut(docs: pd.DataFrame, marks: Marks) -> pd.DataFrame:
    """The bytes of each document that no marked span covers."""
    texts, out = hashing.encode(docs["text"]), []
    for doc_id, text, tag in zip(docs["doc_id"], texts, text_tags(texts), strict=True):
        covered, spans, kept = marks.covered(doc_id, tag, len(text)), 0, text
        if covered is not None:
            spans = int(np.diff(covered, prepend=False, append=False).sum()) // 2
            kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
        out.append((doc_id, len(text), len(text) - len(kept), spans, kept))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def remove_long_repeats(documents: DataFrame, length: int = LENGTH, frequent: int = FREQUENT) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts anywhere else.

    Returns one row for each input row: doc_id, n_bytes, n_removed, n_spans
    (removed runs) and kept (the UTF-8 bytes left). All occurrences go, the
    first one too, and overlapping ones count; no match crosses documents. A
    null text is empty. Grams that are picked ``frequent`` times or more have
    their windows compared by hash. A row without a doc_id stays whole and takes nothing
    from others.
    """
    docs = texts_of(documents)
    total = text_bytes(docs)
    sketch = sketch_repeats(docs, lambda batch: _sketched(batch, length), total // 100, (2, frequent))
    slots = buckets = max(8, total // CHUNK_BYTES + 1)
    indexes = max(8, total // INDEX_BYTES + 1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in in_chunks(batches, CHUNK_BYTES):
            yield from _stretches(chunk, sketch, length, slots, indexes)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["slot"].iloc[0] < slots:
            return repeated_windows(rows, buckets, False)
        return by_bucket(_indexed(rows, length), buckets)

    found = docs.where("doc_id is not null").mapInPandas(search, f"slot long, hash binary, check binary, {PLACES}, text binary")
    # Known repeats need no comparing and may go anywhere.
    turn = F.when(F.col("slot") < 0, F.pmod(F.xxhash64("doc"), F.lit(slots))).otherwise(0)
    marks = found.groupBy("slot", turn.alias("turn")).applyInPandas(compare, f"bucket long, {PLACES}")
    dealt = docs.withColumn("bucket", bucket_of(F.col("doc_id"), F.col("text"), buckets))
    return (
        dealt.groupBy("bucket")
        .cogroup(marks.groupBy("bucket"))
        .applyInPandas(lambda rows, marked: _cut(rows, Marks(marked)), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without long repeated strings: how much went, and a digest of what is left."""
    left = remove_long_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
