"""Align the tokens of two tokenizers and count which ids stand for the same text.

Both tokenizers cover the same bytes, so each gives an ascending list of token
ends. The merge of the two lists is cut into pieces of equal length by binary
searches along its diagonals; pieces are merged on their own, and a group that
reaches across a cut is put together again. A group ends where a token of
either side ends, and every token of one side is linked with all of the other
side in its group.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.hashing import encode, text_groups
from reelstats.llm.packing import RANKS_FILE, SPLIT_PATTERN
from reelstats.llm.tables import read_table, stored, texts_of

PIECE_MODEL_FILE = "piece_bpe_32k.model"

#: Token ends in a piece of the merge, text bytes aligned at a time, and links of a group
#: from which equal ids are put together before they are linked.
PIECE_ENDS = 1 << 16
BATCH_BYTES = 1 << 20
LARGE_GROUP = 4_096

#: An id pair is one number, with the B id in its lowest bits and the A id above it.
BITS_A, BITS_B = 24, 16

#: Id pairs, of those in most documents, whose counts go to every task. The others are joined.
FREQUENT_PAIRS = 400_000


def cut_merge(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two strictly ascending arrays so that each piece merges about ``piece`` of their numbers.

    Numbers that both have are never cut apart.
    """
    diagonals = np.arange(piece, len(a) + len(b), piece)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        searching = low < high
        more = searching & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(searching & ~more, middle, high)
    others = diagonals - low
    others += (low > 0) & (others < len(b)) & (a[low - 1] == b[np.minimum(others, len(b) - 1)])
    return np.concatenate([[0], low, [len(a)]]), np.concatenate([[0], others, [len(b)]])


def common_groups(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """For each end in ``a`` and ``b`` the number of its group, counted from 0."""
    cuts_a, cuts_b = cut_merge(a, b, piece)
    groups_a, groups_b, before = [], [], 0
    for i in range(len(cuts_a) - 1):
        mine, theirs = a[cuts_a[i] : cuts_a[i + 1]], b[cuts_b[i] : cuts_b[i + 1]]
        both = np.intersect1d(mine, theirs, assume_unique=True)
        groups_a.append(before + np.searchsorted(both, mine))
        groups_b.append(before + np.searchsorted(both, theirs))
        before += len(both)
    return np.concatenate(groups_a), np.concatenate(groups_b)


@dataclass
class Vocabulary:
    """The bytes of every token of the two tokenizers, by id, and what encodes texts."""

    ranks: dict[bytes, int]
    model: bytes

    def load(self) -> None:
        import sentencepiece
        import tiktoken

        self.byte_tokens = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.bytes_a = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.bytes_a[rank] = token
        self.size_a, self.size_b = len(self.bytes_a), len(self.bytes_b)
        if self.size_a > 1 << BITS_A or self.size_b > 1 << BITS_B:
            raise ValueError(f"vocabularies of {self.size_a} and {self.size_b} tokens are too large")
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # Ids as text with the mark that follows them: in a group, and at the end of its first and second half.
        texts = [f"{i}," for i in range(self.size_a)] + [f"{i}|" for i in range(self.size_a)]
        self.marked = np.array(texts + [f"{i}," for i in range(self.size_b)] + [f"{i};" for i in range(self.size_b)], object)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids that each text has in either vocabulary; none if those don't spell it."""
        for text, ids_b in zip(texts, self.pieces.encode(texts, num_threads=1), strict=True):
            ids_a = self.byte_tokens.encode_ordinary(f" {text}")
            (raw,) = encode([f" {text}"])
            spelled = text and all(b"".join(map(t.__getitem__, i)) == raw for t, i in ((self.bytes_a, ids_a), (self.bytes_b, ids_b)))
            yield np.array(ids_a if spelled else [], np.int64), np.array(ids_b if spelled else [], np.int64)


def _linked_pairs(ids: tuple, groups_a: np.ndarray, counts: tuple, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys (document, then id pair) of all links, and how often each occurs."""
    (ids_a, ids_b), (n_a, n_b) = ids, counts
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    large = n_a * n_b > LARGE_GROUP
    partners = np.where(large, 0, n_b)[groups_a]
    left = np.repeat(np.arange(len(ids_a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - first_b[groups_a], partners)
    keys, times = np.unique((document[groups_a[left]] << BITS_A | ids_a[left]) << BITS_B | ids_b[right], return_counts=True)
    if not large.any():
        return keys, times
    keys, times = [keys], [times]
    for group in np.flatnonzero(large):
        mine, often_a = np.unique(ids_a[first_a[group] : first_a[group] + n_a[group]], return_counts=True)
        theirs, often_b = np.unique(ids_b[first_b[group] : first_b[group] + n_b[group]], return_counts=True)
        keys.append(np.add.outer((document[group] << BITS_A | mine) << BITS_B, theirs).ravel())
        times.append(np.multiply.outer(often_a, often_b).ravel())
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate(times)).astype(np.int64)


def align_batch(texts: list[str | None], vocabulary: Vocabulary) -> pd.DataFrame:
    """n_a, n_b, n_groups, n_links, groups, pairs and times of each text, as align_tokens has them."""
    encoded = list(vocabulary.encode([t or "" for t in texts]))
    tokens_a, tokens_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
    out = {"n_a": tokens_a, "n_b": tokens_b}
    if not tokens_a.any():
        nothing = np.zeros(len(texts), np.int64)
        empty = [[] for _ in texts]
        return pd.DataFrame(out | {"n_groups": nothing, "n_links": nothing, "groups": "", "pairs": empty, "times": empty})
    ids_a, ids_b = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
    # Texts stand behind each other, so that the ends of all ascend and no group reaches beyond its text.
    ends = np.cumsum(vocabulary.lengths_a[ids_a]), np.cumsum(vocabulary.lengths_b[ids_b])
    groups_a, groups_b = common_groups(*ends)
    n_a, n_b = np.bincount(groups_a), np.bincount(groups_b)
    document = np.repeat(np.arange(len(texts)), tokens_a)[np.cumsum(n_a) - 1]
    out["n_groups"] = np.bincount(document, minlength=len(texts))
    out["n_links"] = np.bincount(document, n_a * n_b, len(texts)).astype(np.int64)

    last_a, last_b = np.diff(groups_a, append=-1) != 0, np.diff(groups_b, append=-1) != 0
    marked = np.empty(len(ids_a) + len(ids_b), np.int64)
    size_a, size_b = vocabulary.size_a, vocabulary.size_b
    marked[np.arange(len(ids_a)) + (np.cumsum(n_b) - n_b)[groups_a]] = ids_a + size_a * last_a
    marked[np.arange(len(ids_b)) + np.cumsum(n_a)[groups_b]] = 2 * size_a + ids_b + size_b * last_b
    written = vocabulary.marked[marked].tolist()
    ends = np.cumsum(tokens_a + tokens_b)
    out["groups"] = ["".join(written[end - n : end])[:-1] for end, n in zip(ends, tokens_a + tokens_b, strict=True)]

    keys, times = _linked_pairs((ids_a, ids_b), groups_a, (n_a, n_b), document)
    cuts = np.searchsorted(keys, np.arange(1, len(texts)) << BITS_A + BITS_B)
    out["pairs"], out["times"] = np.split(keys & (1 << BITS_A + BITS_B) - 1, cuts), np.split(times, cuts)
    return pd.DataFrame(out)


def align_tokens(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The tokens of every text in two vocabularies, A and B, in groups that cover the same bytes.

    Returns doc_id and the number of tokens (n_a, n_b), groups and links
    (pairs of an A and a B token in one group); ``groups`` as text, with
    commas between the ids of one side, '|' between A and B and ';' between
    groups; and each linked id pair once, as ``pairs`` (the A id shifted by
    BITS_B, plus the B id), with how often it is linked, as ``times``. Texts that are null or
    empty, or that a tokenizer doesn't spell byte by byte, have no tokens.
    """
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(tokenizer_dir, PIECE_MODEL_FILE), "rb") as model:
        shared = documents.sparkSession.sparkContext.broadcast((ranks, model.read()))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(*shared.value)
        vocabulary.load()
        for batch in batches:
            for first, last in text_groups(encode(batch["text"]), BATCH_BYTES):
                part = batch[first:last]
                found = align_batch([t if isinstance(t, str) else None for t in part["text"]], vocabulary)
                yield found.assign(doc_id=part["doc_id"].astype("Int64").to_numpy())

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
    return texts_of(documents).mapInPandas(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each id pair the documents that link it, and whether no other pair of its A id is in more.

    Returns pair, n_documents and best; reads the ``pairs`` of align_tokens.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_documents"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", BITS_B)), "pair-counts")
    # One row for each id of the vocabulary, so its size is bounded.
    most = F.broadcast(counts.groupBy("a").agg(F.max("n_documents").alias("most")))
    return counts.join(most, "a").select("pair", "n_documents", (F.col("n_documents") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """How common the links of each row of ``aligned`` are in the corpus.

    Takes row, pairs and times, and the result of pair_counts. Returns row,
    n_best (links whose pair is the best of its A id) and count_sum (the
    number of documents with the pair, added up over all links); rows without
    links are left out. The counts of the most frequent pairs are sent to the
    links; only links of the others are sent to their counts.
    """
    link = F.explode(F.arrays_zip("pairs", "times")).alias("link")
    links = aligned.select("row", link).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    rare = max(0.0, 1 - FREQUENT_PAIRS / max(1, counts.count()))
    edge = F.lit(counts.agg(F.percentile_approx("n_documents", rare, 100_000)).first()[0])
    frequent = F.broadcast(counts.where(F.col("n_documents") > edge))
    others = links.join(frequent.select("pair"), "pair", "left_anti").join(counts.where(F.col("n_documents") <= edge), "pair")
    sums = [
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_documents")).alias("count_sum"),
    ]
    parts = links.join(frequent, "pair").groupBy("row").agg(*sums).unionByName(others.groupBy("row").agg(*sums))
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document correspond in two vocabularies; TOKENIZER_DIR names their folder."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(
        aligned.select(F.monotonically_increasing_id().alias("row"), *aligned.drop("groups").columns, digest), "aligned-tokens"
    )
    weights = weigh_links(aligned, stored(pair_counts(aligned), "pair-weights"))
    weight = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(weights, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *weight, "groups_sha256")
