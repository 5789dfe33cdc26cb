"""Pack documents into token sequences of a fixed length, with few gaps.

Pieces are dealt to groups, and each group is packed best-fit decreasing.
Dual-feasible functions give a lower bound on the sequences that a group
needs; where the packing meets it, only the least filled sequence is left
open. The others open more. Groups put the pieces of open sequences together
and pack those again.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.tables import read_table, stored, texts_of

SEQUENCE_LENGTH = 2048

#: Stands at the end of every document.
END_ID = 0

#: Pieces in a group on average, sequences that a group passes on, groups that pack them
#: together, and how often that is repeated at most.
GROUP_PIECES = 50_000
PASSED_ON = 4_000
TOGETHER = 4
ROUNDS = 4

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _read_ranks(tokenizer_dir: str) -> dict[bytes, int]:
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_pieces(documents: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Cut each document's token ids, END_ID last, into pieces of at most ``length``.

    Returns doc_id, piece, start, length and ids_crc32 (over the ids as
    little-endian 32-bit numbers), and ids if ``with_ids``. Only the first
    piece of a longer document is shorter than ``length``. A null text is an
    empty one and gives END_ID alone.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(_read_ranks(tokenizer_dir))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={"<|endoftext|>": len(ranks.value)}
        )
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END_ID).astype("<u4")
                edges = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    part = ids[start:end]
                    out.append((doc_id, piece, start, end - start, zlib.crc32(part.tobytes()), *([part] if with_ids else [])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return texts_of(documents).mapInPandas(cut, schema)


def fewest_sequences(lengths: np.ndarray, most: int) -> int:
    """A lower bound on the sequences of ``most`` tokens that pieces of these lengths need.

    Each dual-feasible function maps lengths so that any that fit together
    still do; the sum of the mapped lengths then bounds the number.
    """
    counts = np.bincount(lengths, minlength=most + 1)
    x = np.arange(most + 1)
    bound = -(-int(counts @ x) // most)
    for small in range(1, most // 2 + 1):
        kept = counts[small : most - small + 1] @ x[small : most - small + 1]
        bound = max(bound, int(counts[most - small + 1 :].sum()) - (-int(kept) // most))
    for k in range(1, 21):
        steps = (k + 1) * x
        mapped = np.where(steps % most == 0, k * x, steps // most * most)
        bound = max(bound, -(-int(counts @ mapped) // (k * most)))
    return bound


def best_fit_decreasing(lengths: np.ndarray, most: int) -> np.ndarray:
    """The sequence of each piece, counted from 0: longest first, each where the least room is left."""
    place = np.empty(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(most + 1)]
    rooms, used = 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_with[room].pop()
            if not open_with[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = most, used, used + 1
        place[i] = chosen
        open_with[room - size].append(chosen)
        if room > size:
            rooms |= 1 << (room - size)
    return place


def _pack_group(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Columns sequence_id, offset and settled for the pieces of one group.

    A sequence is named by the key of one of its pieces. An earlier packing
    of the same pieces stays unless the new one needs fewer sequences.
    """
    rows = rows.sort_values("key", ignore_index=True)
    lengths = rows["length"].to_numpy()
    place = best_fit_decreasing(lengths, most)
    before = rows["sequence_id"].to_numpy()
    if before.min() >= 0 and len(np.unique(before)) <= place.max() + 1:
        place = np.unique(before, return_inverse=True)[1]
    order = np.argsort(place, kind="stable")
    first = np.flatnonzero(np.diff(place[order], prepend=-1))
    ends = np.cumsum(lengths[order])
    offset = np.empty(len(rows), np.int64)
    offset[order] = ends - lengths[order] - np.repeat((ends - lengths[order])[first], np.diff(np.append(first, len(rows))))
    filled = np.bincount(place, lengths).astype(np.int64)
    passed_on = np.zeros(len(filled), bool)
    # The last sequence of a group is seldom full, so it goes on even where no group could need fewer.
    spare = PASSED_ON if len(filled) > fewest_sequences(lengths, most) else 1
    passed_on[np.argsort(filled, kind="stable")[:spare]] = True
    return rows.assign(sequence_id=rows["key"].to_numpy()[order][first][place], offset=offset, settled=~passed_on[place])


def pack_documents(documents: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Place every piece of token_pieces in a sequence of at most ``length`` tokens.

    Adds sequence_id and offset (the place in the sequence, without gaps from
    0) to the columns of token_pieces. Every input row is packed, rows that
    repeat a doc_id too; an empty table gives no rows. Columns other than
    doc_id and text are ignored.
    """
    pieces = token_pieces(documents, tokenizer_dir, length, with_ids).withColumn("key", F.monotonically_increasing_id())
    pieces = stored(pieces, "token-pieces")
    partial = pieces.where(F.col("length") < length)
    groups = max(1, round(partial.count() / GROUP_PIECES))
    schema = "key long, length long, group long, sequence_id long, offset long, settled boolean"
    waiting = partial.select(
        "key", "length", F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group"), F.lit(-1).cast("long").alias("sequence_id")
    )
    placed = pieces.where(F.col("length") == length).select("key", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    for remaining in range(ROUNDS, 0, -1):
        packed = stored(waiting.groupBy("group").applyInPandas(lambda rows: _pack_group(rows, length), schema), "packed")
        last = groups == 1 or remaining == 1
        placed = placed.union(packed.where(F.lit(last) | F.col("settled")).select("key", "sequence_id", "offset"))
        if last:
            break
        groups = -(-groups // TOGETHER)
        waiting = packed.where(~F.col("settled")).select(
            "key", "length", F.floor(F.col("group") / TOGETHER).cast("long").alias("group"), "sequence_id"
        )
    return pieces.join(placed, "key").drop("key")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences; TOKENIZER_DIR names the folder of the tokenizer's files."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
