"""Link documents whose word shingles largely agree, with signature trees.

Documents that agree share one of the few shingles that come first in a
fixed order, so only those with such a shingle in common meet in a task.
There a tree holds, for ever larger groups of documents, the union of their
shingles as a bitmap and the range of their sizes. Walking the tree against
itself drops pairs of groups that can't overlap enough; what remains is
compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm import hashing
from reelstats.llm.components import connected_components
from reelstats.llm.sketch import RepeatSketch, sketch_repeats, text_bytes
from reelstats.llm.tables import plain_names, read_table, stored, texts_of

SHINGLE = 4
PERCENT = 85

#: Shingles seen so often come last in the order, so that they seldom bring documents together.
FREQUENT = 20

#: Documents that a task compares, on average.
GROUP = 1_000

#: Bits of a signature, and nodes below a node of the tree.
SIGNATURE_BITS = 1 << 14
FANOUT = 4


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's different runs of ``size`` words; of all words if there are fewer."""
    out = []
    for first, last in hashing.text_groups(texts):
        words, starts = hashing.word_hashes(texts[first:last], fold=True)
        grams = hashing.gram_hashes(words, size)
        for low, high in zip(starts, starts[1:], strict=False):
            if high - low >= size:
                out.append(np.unique(grams[low : high - size + 1]))
            else:
                out.append(hashing.gram_hashes(words[low:high], int(high - low), 1) if high > low else grams[:0])
    return out


def _prefix_length(size: int, percent: int) -> int:
    """So many first shingles of two sets hold a common one if the sets agree to ``percent``."""
    return size - -(-size * percent // 100) + 1 if size else 0


def _reach(size: int, places: np.ndarray, percent: int) -> np.ndarray:
    """For each place of a set's first common shingle: the size of the largest set that can agree with it."""
    return (100 + percent) * (size - places) // percent - size


def _lowest(batch: pd.DataFrame, size: int, percent: int) -> Iterator[np.ndarray]:
    """Twice the prefix of each text in the order of hashes alone."""
    for shingles in shingle_sets(hashing.encode(batch["text"]), size):
        yield shingles[: 2 * _prefix_length(len(shingles), percent)]


def _prefix(shingles: np.ndarray, common: RepeatSketch, percent: int) -> np.ndarray:
    """The first shingles in the order that puts ``common`` ones last, and else goes by hash."""
    order = np.argsort(common.may_repeat(shingles, FREQUENT), kind="stable")
    return shingles[order[: _prefix_length(len(shingles), percent)]]


class SignatureTree:
    """Levels of nodes with bitmaps of all shingles below them, sizes, and shingles lost to shared bits."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), SIGNATURE_BITS), bool)
        for row, shingles in zip(bits, sets, strict=True):
            row[shingles >> np.uint64(64 - 14)] = True
        words = np.packbits(bits, axis=1).view(np.uint64)
        level = (words, self.sizes, self.sizes, self.sizes - bits.sum(1))
        self.levels = [level]
        while len(level[0]) > FANOUT:
            first = np.arange(0, len(level[0]), FANOUT)
            level = tuple(f.reduceat(x, first) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level, strict=True))
            self.levels.append(level)

    def candidates(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets (the first before the second) that may agree to ``percent``."""
        top = len(self.levels[-1][0])
        a, b = np.triu_indices(top)
        for depth in range(len(self.levels) - 1, -1, -1):
            kept = [self._may_agree(depth, a[i : i + 20_000], b[i : i + 20_000], percent) for i in range(0, len(a), 20_000)]
            kept = np.concatenate(kept) if kept else np.zeros(0, bool)
            a, b = a[kept], b[kept]
            if depth:
                below = len(self.levels[depth - 1][0])
                x, y = (i.reshape(-1) for i in np.divmod(np.arange(FANOUT * FANOUT), FANOUT))
                a, b = (a[:, None] * FANOUT + x).reshape(-1), (b[:, None] * FANOUT + y).reshape(-1)
                inside = (a <= b) & (b < below)
                a, b = a[inside], b[inside]
        return a[a < b], b[a < b]

    def _may_agree(self, depth: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        words, low, high, lost = self.levels[depth]
        fits = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        common = np.zeros(len(a), np.int64)
        at = np.flatnonzero(fits)
        common[at] = np.bitwise_count(words[a[at]] & words[b[at]]).sum(1, dtype=np.int64)
        # Shingles in common are at most the common bits, and those that share a bit with another.
        most = common + np.minimum(lost[a], lost[b])
        return fits & ((100 + percent) * most >= percent * (low[a] + low[b]))


def _links(rows: pd.DataFrame, shingle: int, percent: int) -> pd.DataFrame:
    """Links that connect all documents of a group that agree, over others if need be.

    Documents that links connect already, or that ``part`` says are, need no link of their own.
    """
    rows = rows.drop_duplicates(["rep", "text_key"]).sort_values(["leader", "rep", "text_key"], ignore_index=True)
    sets = shingle_sets(hashing.encode(rows["text"]), shingle)
    reps, above = rows["rep"].to_numpy(), list(range(len(rows)))

    def root(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    if "part" in rows:
        first: dict[int, int] = {}
        above = [first.setdefault(part, i) for i, part in enumerate(rows["part"])]
    found = []
    for a, b in zip(*(x.tolist() for x in SignatureTree(sets).candidates(percent)), strict=True):
        x, y = root(a), root(b)
        if x != y:
            common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                above[max(x, y)] = min(x, y)
                found.append((reps[a], reps[b]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _meetings(known: DataFrame) -> DataFrame:
    """``known`` with a row for each ``group`` in which a document of a crowd meets others.

    Each crowd is cut by size into blocks of some GROUP documents, those that
    are ``settled`` apart from the others. A group holds two blocks, or one,
    so it stays small however large the crowd is. Blocks don't meet if both
    are settled, or if none of one can agree with any of the other.
    """
    sizes = known.groupBy("leader", "settled", "size").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("leader", "settled").orderBy("size")) - F.col("n")
    sizes = sizes.select("leader", "settled", "size", F.floor(before / GROUP).alias("first"), F.ceil(F.col("n") / GROUP).alias("blocks"))
    dealt = known.join(sizes, ["leader", "settled", "size"]).withColumn("block", F.col("first") + F.pmod(F.xxhash64("rep"), "blocks"))
    dealt = stored(dealt.select("rep", "text_key", "leader", "part", "settled", "block", "size", "reach"), "shingle-blocks")
    blocks = dealt.groupBy("leader", "settled", "block").agg(F.min("size").alias("least"), F.max("reach").alias("most"))
    a, b = (blocks.select("leader", *(F.col(c).alias(f"{c}_{side}") for c in ("settled", "block", "least", "most"))) for side in "ab")
    pairs = a.join(b, "leader").where(
        "not settled_a and (settled_b or block_a <= block_b) and least_a <= most_b and least_b <= most_a"
    )
    pairs = pairs.withColumn("group", F.xxhash64("leader", "block_a", "settled_b", "block_b"))
    sides = F.array_distinct(F.array(*(F.struct(F.col(f"settled_{s}").alias("settled"), F.col(f"block_{s}").alias("block")) for s in "ab")))
    return dealt.join(pairs.select("leader", "group", F.explode(sides).alias("side")).select("leader", "group", "side.*"), ["leader", "settled", "block"])


def link_documents(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs have a Jaccard similarity of ``percent`` or more.

    Returns one row for each input row: doc_id, n_shingles and component_id,
    the smallest doc_id that links lead to. Words lie between ASCII white
    space, A to Z count as a to z, and a text of fewer words is one run. A
    text without words, a null one, or a row without a doc_id links with
    nothing. Rows that share a doc_id count as one document.
    """
    docs = texts_of(documents)
    expected = text_bytes(docs) // 20
    # Any order will do if all texts are read in the same; this one keeps shared phrases out of the prefixes.
    common = sketch_repeats(docs, lambda batch: _lowest(batch, shingle, percent), expected, (FREQUENT,))

    def prefixes(batch: pd.DataFrame) -> Iterator[np.ndarray]:
        for shingles in shingle_sets(hashing.encode(batch["text"]), shingle):
            yield _prefix(shingles, common, percent)

    sketch = sketch_repeats(docs, prefixes, expected)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            sets = shingle_sets(hashing.encode(batch["text"]), shingle)
            for doc_id, text_key, shingles in zip(batch["doc_id"], batch["text_key"], sets, strict=True):
                prefix = _prefix(shingles, common, percent)
                places = np.flatnonzero(sketch.may_repeat(prefix))
                keys = [int(hashing.mix(shingles, seed).sum(dtype=np.uint64).view(np.int64)) for seed in (1, 2)]
                out.append((doc_id, text_key, len(shingles), *keys, prefix[places].view(np.int64), _reach(len(shingles), places, percent)))
            yield pd.DataFrame(out, columns=["doc_id", "text_key", "n_shingles", "k1", "k2", "prefix", "reach"]).astype({"doc_id": "Int64"})

    docs = docs.withColumn("text_key", F.xxhash64("text"))
    described = docs.mapInPandas(describe, "doc_id long, text_key long, n_shingles long, k1 long, k2 long, prefix array<long>, reach array<long>")
    described = stored(described, "shingle-sets")
    # Equal sets are compared once, under their smallest doc_id.
    linkable = described.where("doc_id is not null and n_shingles > 0")
    classes = linkable.where(F.size("prefix") > 0).groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "text_key", "prefix", "reach", "n_shingles")).alias("first"))
    # Sizes fall into bands so wide that sets which agree lie in the same one or in neighbours.
    # Each set enters its own band, and the next if a larger set can agree with it, which brings both together.
    band = F.floor(F.log("size") / (1.001 * math.log(100 / percent)))
    tokens = classes.select(
        F.col("first.doc_id").alias("rep"), "first.text_key", F.col("first.n_shingles").alias("size"), F.explode(F.arrays_zip("first.prefix", "first.reach")).alias("at")
    ).select("rep", "text_key", "size", F.col("at.prefix").alias("token"), F.col("at.reach").alias("reach"))
    tokens = tokens.withColumn("band", F.explode(F.when(F.col("reach") > F.col("size"), F.array(band, band + 1)).otherwise(F.array(band))))
    tokens = stored(tokens, "shingle-prefixes")
    # Of two sets that agree, the smaller one reaches its own size at least. Without such a set nobody
    # has to meet, however many share the shingle; the others need one within reach.
    able = F.col("reach") >= F.col("size")
    leaders = (
        tokens.groupBy("token", "band")
        .agg(F.min(F.when(able, F.col("rep"))).alias("leader"), F.min(F.when(able, F.col("size"))).alias("least"), F.max(F.when(able, F.col("reach"))).alias("most"), F.count("*").alias("n"))
        .where("n > 1 and leader is not null")
        .drop("n")
    )
    members = tokens.join(leaders, ["token", "band"]).where("reach >= least and size <= most")
    members = stored(members.groupBy("rep", "text_key", "leader", "size").agg(F.max("reach").alias("reach")), "shingle-groups")

    # Whoever shares a shingle of the prefix and a band shares a leader. Large groups are split, each part with the leader.
    crowds = members.groupBy("leader").agg(F.count("*").alias("n")).where(F.col("n") > GROUP).select("leader", F.ceil(F.col("n") / GROUP).alias("parts"))
    crowds = stored(crowds, "shingle-crowds")
    groups = F.lit(max(1, members.count() // GROUP))
    every_part = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    part_of = F.array(F.pmod(F.xxhash64("rep"), F.col("parts")))
    texts = docs.withColumnRenamed("doc_id", "rep")

    def compared(rows: DataFrame, *more: str) -> DataFrame:
        # Texts travel lighter than their shingles, which are made again where they are compared.
        dealt = rows.groupBy("rep", "text_key", "group", *more).agg(F.min("leader").alias("leader"))
        grouped = dealt.join(texts, ["rep", "text_key"]).groupBy("group")
        return stored(grouped.applyInPandas(lambda part: _links(part, shingle, percent), "a long, b long"), "shingle-links")

    in_crowd = members.join(crowds, "leader").withColumn("at", F.explode(F.when(F.col("rep") == F.col("leader"), every_part).otherwise(part_of)))
    in_crowd = in_crowd.withColumn("group", -1 - F.abs(F.xxhash64("leader", "at") / 2).cast("long"))
    alone = members.join(crowds, "leader", "left_anti").withColumn("group", F.pmod(F.xxhash64("leader"), groups))
    links = compared(alone.select("rep", "text_key", "leader", "group").union(in_crowd.select("rep", "text_key", "leader", "group")))
    components = connected_components(links)
    if not crowds.isEmpty():
        # In a split group, most belong to one component by now. Only the others still have to meet each other and those.
        known = members.join(crowds.select("leader"), "leader").join(components.withColumnRenamed("node", "rep"), "rep", "left")
        known = known.withColumn("part", F.coalesce("component_id", "rep"))
        largest = known.groupBy("leader", "part").count().groupBy("leader").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
        known = known.join(largest, "leader").withColumn("settled", F.col("part") == F.col("largest"))
        more = compared(_meetings(known).select("rep", "text_key", "leader", "group", "part"), "part")
        components = connected_components(links.union(more))

    firsts = linkable.groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"))
    of_class = firsts.join(components.withColumnRenamed("node", "rep"), "rep", "left").select(
        "k1", "k2", F.coalesce("component_id", "rep").alias("component_id")
    )
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return described.select("doc_id", "n_shingles", "k1", "k2").join(of_class, ["k1", "k2"], "left").select(
        "doc_id", "n_shingles", F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: the one with the smallest doc_id.

    Rows without a doc_id stay, and so do texts without words. Different texts
    that share a doc_id are documents of their own. Of rows that share both,
    the one with the smallest hash of all columns stays.
    """
    names, documents = documents.columns, plain_names(documents)
    columns, key = documents.columns, F.xxhash64("text")
    shared = documents.where("doc_id is not null").groupBy(F.col("doc_id").alias("_shared")).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    shared = stored(shared.where("_first <> _last").drop("_last"), "shared-ids")
    rows = documents.withColumn("_id", F.col("doc_id").cast("long"))
    if not shared.isEmpty():
        # One of the texts keeps the doc_id; the others get a number made from both.
        own = F.xxhash64("doc_id", key).bitwiseAND(F.lit(2**63 - 1))
        rows = documents.join(shared, documents["doc_id"] == F.col("_shared"), "left")
        rows = rows.withColumn("_id", F.when(key != F.col("_first"), own).otherwise(F.col("doc_id").cast("long"))).drop("_shared", "_first")
    linked = link_documents(rows.select(F.col("_id").alias("doc_id"), "text"), shingle, percent)
    linked = linked.where("component_id <> doc_id").select(F.col("doc_id").alias("_copy")).distinct()
    left = rows.join(linked, F.col("_id") == F.col("_copy"), "left_anti")
    named, unnamed = left.where("_id is not null"), left.where("_id is null")
    one = named.groupBy("_id").agg(F.min_by(F.struct(*columns), F.xxhash64(*columns)).alias("row")).select("row.*")
    return one.unionByName(unnamed.drop("_id")).toDF(*names)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return link_documents(read_table(spark, data_dir, "documents"))
