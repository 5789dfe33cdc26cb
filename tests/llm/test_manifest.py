"""The Merkle manifest against a plain tree built in memory."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelstats.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up."""
    level, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for mine, place in zip(siblings, at, strict=True):
            mine += level[place ^ 1 : (place ^ 1) + 1]
        at = [place // 2 for place in at]
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], siblings


def plain_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_proofs(rows: list[tuple]) -> dict[int, tuple]:
    """By doc_id: leaf, subroot, root, digest of the proof, and whether it verifies."""
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in languages:
        mine = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
        trees[lang] = (mine, *plain_tree([plain_leaf(r) for r in mine]))
    root, above = plain_tree([trees[lang][1] for lang in languages])
    out = {}
    for lang, higher in zip(languages, above, strict=True):
        mine, subroot, siblings = trees[lang]
        for row, path in zip(mine, siblings, strict=True):
            sound = zlib.crc32(str(row[0]).encode()) % 7 != 0 or row[3] is None
            out[row[0]] = (plain_leaf(row), subroot, root, digest(*path, *higher), sound)
    return out


def documents(n: int) -> list[tuple]:
    rng = random.Random(n)
    languages = [None, "en", "en", "en", "é", "zz", "null"]
    texts = [None, "", "word " * 9000, "naïve 文", "a:b-"]
    return [
        (i * 3 - 40, rng.choice([None, "", "web"]), rng.choice(languages) if i else "only", rng.choice([None, i, 2**31 - 1]), rng.choice(texts))
        for i in range(n)
    ]


@pytest.mark.parametrize("n", [1, 75])
def test_proofs_equal_a_plain_tree(spark, scratch_dir, n):
    rows = documents(n)
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    table.withColumn("tree", F.lit("x")).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    got = manifest.document_proofs(spark, scratch_dir).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == plain_proofs(rows)
    assert len(got) == n and all((r.folded_root == r.root) == r.verified for r in got)


def test_repeated_rows_odd_names_and_empty_tables(spark):
    rows = [(None, "a", "t"), (None, "a", "t"), (1, None, "u"), (1, "b", "v"), (2, "b", "v")]
    table = spark.createDataFrame([(*r, digest(str(r))) for r in rows], "tree long, position string, turns string, size string")
    proven = manifest.prove(table, "position", ["tree"], "size", span=1)
    assert proven.columns == ["tree", "position", "turns", "size", "subroot", "root", "turns", "siblings"]
    proven = proven.toDF("id", "g", "x", "leaf", "subroot", "root", "turns", "siblings")
    folded = proven.select("root", "subroot", "leaf", manifest.folded_root(F.col("leaf"), F.col("turns"), F.col("siblings")).alias("folded"))
    got = folded.collect()
    assert len(got) == 5 and all(r.folded == r.root for r in got)
    assert len({r.root for r in got}) == 1 and len({r.subroot for r in got}) == 3
    assert manifest.prove(table.limit(0), "position", ["tree"], "size").count() == 0


def test_stored_levels_do_not_change_a_proof(spark):
    leaves = [digest(str(i)) for i in range(75)]
    table = spark.createDataFrame([("a", i, leaf) for i, leaf in enumerate(leaves)], "g string, i long, leaf string")
    root, siblings = plain_tree(leaves)
    for r in manifest.prove(table, "g", ["i"], span=2).collect():
        assert (r.root, [s for s in r.siblings if s], r.turns) == (root, siblings[r.i], r.i)
