"""Remove passages that an earlier document has already.

A passage is a run of ``WINDOW`` words. A count-min sketch, merged from all
partitions, first tells which windows may occur twice; only those are then
grouped exactly. The sketch errs on one side alone, so no repeat is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import hashing
from reelstats.llm.sketch import RepeatSketch, sketch_repeats, text_bytes
from reelstats.llm.tables import read_table, texts_of
from reelstats.llm.windows import PLACES, Marks, bucket_of, deal_windows, in_chunks, repeated_windows, text_tags

WINDOW = 13

#: The sketch counts one run of GRAM words for each window: the one that hashes lowest. Equal
#: windows have equal ones, so a window's count is never underestimated.
GRAM = 5

#: Texts that are looked at together in a task, and that the last step cuts together, in bytes.
CHUNK_BYTES = 8 << 20


def _lowest_grams(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all grams; for each window its lowest one, and whether it lies within one text."""
    grams = hashing.gram_hashes(words, GRAM) | np.uint64(1)
    lowest = hashing.rolling(grams, window - GRAM + 1, np.minimum)
    text_end = np.repeat(starts[1:], np.diff(starts))[: len(lowest)]
    return grams, lowest, np.arange(len(lowest)) + window <= text_end


def _sketched(batch: pd.DataFrame, window: int) -> Iterator[np.ndarray]:
    texts = hashing.encode(batch["text"])
    for first, last in hashing.text_groups(texts):
        words, starts = hashing.word_hashes(texts[first:last])
        if len(words) >= window:
            grams, lowest, inside = _lowest_grams(words, starts, window)
            yield grams[hashing.picked(grams, lowest, inside)]


def _candidates(docs: pd.DataFrame, sketch: RepeatSketch, window: int, slots: int) -> Iterator[pd.DataFrame]:
    """Windows of a chunk of documents that may be repeated, for deal_windows' rows."""
    texts, ids = hashing.encode(docs["text"]), docs["doc_id"].to_numpy(np.int64)
    tags, found = text_tags(texts), []
    for first, last in hashing.text_groups(texts):
        words, starts = hashing.word_hashes(texts[first:last])
        if len(words) < window:
            continue
        _, lowest, inside = _lowest_grams(words, starts, window)
        changes = np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))
        repeated = np.repeat(sketch.may_repeat(lowest[changes]), np.diff(np.append(changes, len(lowest))))
        at = np.flatnonzero(repeated & inside)
        text = np.searchsorted(starts, at, "right") - 1
        check = hashing.gram_hashes(words, window, 1)[at].astype(np.uint16)
        found.append((hashing.gram_hashes(words, window)[at], check, text + first, (at - starts[text]).astype(np.uint32)))
    if found:
        yield from deal_windows(ids, tags, tuple(map(np.concatenate, zip(*found, strict=True))), window, slots, True)


def _cut(docs: pd.DataFrame, marks: Marks) -> pd.DataFrame:
    """The words of each document that no marked window covers."""
    texts, out = hashing.encode(docs["text"]), []
    for doc_id, text, tag in zip(docs["doc_id"], texts, text_tags(texts), strict=True):
        words = text.split()
        total, covered = len(words), marks.covered(doc_id, tag, len(words))
        if covered is not None:
            words = [words[i] for i in np.flatnonzero(~covered)]
        out.append((doc_id, total, total - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "text"]).astype({"doc_id": "Int64"})


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a run of ``window`` words that also starts in a document with a smaller doc_id.

    Returns one row for each input row: doc_id, n_words, n_removed and text
    (the words left, joined by one blank). Words lie between ASCII white
    space; a null text has none. A row without a doc_id stays whole and takes
    nothing from others. Rows that share a doc_id don't take from each other.
    """
    docs = texts_of(documents)
    size = text_bytes(docs)
    sketch = sketch_repeats(docs, lambda batch: _sketched(batch, window), size // 25)
    slots = buckets = max(8, size // CHUNK_BYTES + 1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in in_chunks(batches, CHUNK_BYTES):
            yield from _candidates(docs, sketch, window, slots)

    found = docs.where("doc_id is not null").mapInPandas(search, f"slot long, hash binary, check binary, {PLACES}")
    # Known repeats need no comparing and may go anywhere.
    turn = F.when(F.col("slot") < 0, F.pmod(F.xxhash64("doc"), F.lit(slots))).otherwise(0)
    marks = found.groupBy("slot", turn.alias("turn")).applyInPandas(lambda rows: repeated_windows(rows, buckets, True), f"bucket long, {PLACES}")
    dealt = docs.withColumn("bucket", bucket_of(F.col("doc_id"), F.col("text"), buckets))
    return (
        dealt.groupBy("bucket")
        .cogroup(marks.groupBy("bucket"))
        .applyInPandas(lambda rows, marked: _cut(rows, Marks(marked)), "doc_id long, n_words long, n_removed long, text string")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of earlier ones: how much went, and a digest of what is left."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
