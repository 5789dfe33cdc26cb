"""A Merkle tree over a data set, with a proof for every row.

Rows are leaves. Each group of rows has a tree of its own, and the groups'
roots are the leaves of one more tree. Of the nodes only every SPAN-th level
is stored. A proof needs the levels between too: those of one aligned subtree
are computed again from its stored leaves, used and forgotten, so that a task
never holds more than 2**SPAN leaves and their parents.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.tables import read_table, stored
from reelstats.operators.recommend import global_row_number

#: Levels from one stored level to the next.
SPAN = 8

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of the values: '-' for null, else byte count, ':' and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _layers(digests: list[str], size: int, span: int) -> list[list[str]]:
    """All levels of an aligned subtree, its leaves first, up to the next stored level.

    ``size`` counts the nodes that the whole tree has on the leaves' level.
    """
    layers = [digests]
    for _ in range(min(span, (size - 1).bit_length())):
        below = layers[-1]
        layers.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return layers


def _subtree_root(key: tuple, nodes: pd.DataFrame, span: int) -> pd.DataFrame:
    tree, above = key
    size = int(nodes["size"].iloc[0])
    root = _layers(nodes.sort_values("position")["digest"].tolist(), size, span)[-1]
    return pd.DataFrame({"tree": [tree], "position": [above], "size": [-(-size >> span)], "digest": root})


def _subtree_proofs(nodes: pd.DataFrame, above: pd.DataFrame, span: int) -> pd.DataFrame:
    """Add ``turns`` and ``siblings`` to the nodes, given those of the subtree's root in ``above``."""
    nodes = nodes.sort_values("position", ignore_index=True)
    layers = _layers(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), span)[:-1]
    turns, higher = int(above["turns"].iloc[0]) << len(layers), list(above["siblings"].iloc[0])
    padded = [[*layer, ""] for layer in layers]
    siblings = [[layer[i >> k ^ 1] for k, layer in enumerate(padded)] + higher for i in range(len(nodes))]
    return nodes.assign(turns=[turns + i for i in range(len(nodes))], siblings=siblings)


def _above(span: int) -> Column:
    return F.shiftright("position", span).alias("above")


def _stored_levels(leaves: DataFrame, largest: int, span: int) -> list[DataFrame]:
    """The stored levels over ``leaves`` (tree, position, size, digest), the roots last.

    ``largest`` is the number of leaves in the largest tree.
    """
    levels = [leaves]
    while largest > 1:
        nodes = levels[-1].select("tree", "position", "size", "digest")
        roots = nodes.groupBy("tree", _above(span)).applyInPandas(
            lambda key, part: _subtree_root(key, part, span), "tree long, position long, size long, digest string"
        )
        levels.append(stored(roots, "merkle-level"))
        largest = -(-largest >> span)
    return levels


def _proven(levels: list[DataFrame], roots: DataFrame, span: int) -> DataFrame:
    """The leaves of ``levels`` with turns and siblings, given those of the trees' ``roots`` (tree, turns, siblings)."""
    known = roots.withColumn("position", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema)
        known = (
            level.groupBy("tree", _above(span))
            .cogroup(known.select("tree", "position", "turns", "siblings").groupBy("tree", "position"))
            .applyInPandas(lambda nodes, above: _subtree_proofs(nodes, above, span), f"{fields}, turns long, siblings array<string>")
        )
    return known if len(levels) > 1 else levels[0].join(known.drop("position"), "tree")


def prove(rows: DataFrame, group: str, order: list[str], digest: str = "leaf", span: int = SPAN) -> DataFrame:
    """Build the trees over ``rows`` and prove every row.

    ``group`` names the column whose values have a tree each, ordered by it
    with null first; within a tree, rows stand in the order of the columns
    ``order``, null first, and rows that are equal there by ``digest``. Two
    nodes that follow each other have a parent, and a last one without a
    partner has one alone: the SHA-256 of their digests as hex text.

    Adds to the rows: subroot (the root of the group's tree), root (that of
    all), siblings (one for each level from the leaf to the root, '' where
    there is none) and turns, whose lowest bit tells whether the leaf is the
    right one of its pair, the next bit the same of its parent, and so on.
    Repeated rows have a leaf each. An empty table gives no rows. Columns of
    ``rows`` other than those named are kept, whatever their names. Every
    ``span``-th level is stored.
    """
    named = {c: f"column_{i}" for i, c in enumerate(rows.columns)}
    first = [F.col(named[c]).asc_nulls_first() for c in (group, *order, digest)]
    placed = global_row_number(rows.toDF(*named.values()), first, "row_number")
    groups = placed.groupBy(F.col(named[group]).alias("value")).agg(F.min("row_number").alias("tree"), F.count("*").alias("size"))
    groups = stored(groups, "merkle-groups")
    leaves = placed.join(groups, F.col(named[group]).eqNullSafe(F.col("value"))).select(
        *named.values(), "tree", (F.col("row_number") - F.col("tree")).alias("position"), "size", F.col(named[digest]).alias("digest")
    )
    total, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    levels = _stored_levels(stored(leaves, "merkle-level"), largest, span)

    subroots = global_row_number(levels[-1].select("tree", "digest"), [F.col("tree").asc()], "row_number")
    subroots = subroots.select(
        F.lit(0).cast("long").alias("tree"),
        (F.col("row_number") - 1).alias("position"),
        F.lit(total).cast("long").alias("size"),
        "digest",
        F.col("tree").alias("group_tree"),
    )
    top = _stored_levels(stored(subroots, "merkle-level"), total, span)
    root = top[-1].select("tree", F.lit(0).cast("long").alias("turns"), F.array().cast("array<string>").alias("siblings"))
    tops = _proven(top, root, span).select(F.col("group_tree").alias("tree"), F.col("digest").alias("subroot"), "turns", "siblings")
    tops = stored(tops, "merkle-subroots")
    found = [r.digest for r in top[-1].select("digest").take(1)]
    return (
        _proven(levels, tops.drop("subroot"), span)
        .join(tops.select("tree", "subroot"), "tree")
        .select(
            *(F.col(name).alias(c) for c, name in named.items()),
            "subroot",
            F.lit(found[0] if found else None).cast("string").alias("root"),
            "turns",
            "siblings",
        )
    )


def folded_root(leaf: Column, turns: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    def parent(node: Column, sibling: Column) -> Column:
        right = F.getbit(node["turns"], F.lit(0)) == 1
        digest = F.sha2(F.when(right, F.concat(sibling, node["digest"])).otherwise(F.concat(node["digest"], sibling)), 256)
        return F.struct(digest.alias("digest"), F.shiftright(node["turns"], 1).alias("turns"))

    start = F.struct(leaf.alias("digest"), turns.alias("turns"))
    return F.aggregate(siblings, start, parent, lambda node: node["digest"])


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document, one tree for each language, and whether it exposes altered documents.

    One document in seven is checked with a character count that is one too
    high, as if it had been altered after the manifest was made; ``verified``
    is false for these, unless they have no count.
    """
    documents = read_table(spark, data_dir, "documents").select(*DOCUMENT_COLUMNS)
    values = {c: F.col(c) for c in DOCUMENT_COLUMNS}
    altered = row_digest(*(values | {"n_chars": F.col("n_chars").cast("decimal(20,0)") + 1}).values())
    leaf = row_digest(*values.values())
    is_altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = documents.select("doc_id", "lang", leaf.alias("leaf"), F.when(is_altered, altered).alias("altered"))
    proven = prove(stored(leaves, "document-digests"), "lang", ["doc_id"])
    checked = proven.withColumn("folded_root", folded_root(F.coalesce("altered", "leaf"), F.col("turns"), F.col("siblings")))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
