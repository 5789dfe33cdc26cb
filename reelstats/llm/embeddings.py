"""Find near-duplicate vectors with spherical k-means cells.

Centres are fitted on a bounded sample. Every vector enters the cells of its
nearest centres; within a cell vectors are compared in blocks by matrix
products. Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.tables import read_table, stored

SIMILARITY = 0.95

#: Vectors that the centres are fitted on, at most.
SAMPLE_ROWS = 20_000
MAX_CELLS = 20_000

#: Cells that a vector enters. Two vectors are compared if they share one.
CELLS_PER_VECTOR = 4

#: Vectors on either side of a matrix product, on average.
BLOCK = 1_500


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors in double precision, short ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def spherical_centres(vectors: np.ndarray, cells: int, steps: int = 10) -> np.ndarray:
    """Unit centres that each are the mean direction of the vectors nearest to them."""
    rng = np.random.default_rng(3)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(steps):
        nearest = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(vectors, len(vectors) // 1000 + 1)])
        order = np.argsort(nearest, kind="stable")
        present, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(vectors[order], first)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = centres.copy()
        centres[present] = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres[present])
    return centres


def _local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix the smallest index that links lead to."""
    label = np.arange(len(linked))
    while True:
        lowest = np.where(linked, label, len(label)).min(1, initial=len(label))
        new = np.minimum(label, lowest)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _compare_blocks(key: tuple, rows: pd.DataFrame, similarity: float, width: int) -> pd.DataFrame:
    """Links between the vectors of two blocks of a cell, or within one block.

    Each vector that has any gets its number of links and a vector of its
    local component. A pair that shares several cells counts in the first.
    """
    cell, low, high = key
    sides = [rows[rows["block"] == low], rows[rows["block"] == high]]
    left, right = (_matrix(s["embedding"], width) for s in sides)
    linked = left @ right.T >= similarity
    if low == high:
        np.fill_diagonal(linked, False)
    n, m = linked.shape
    if not linked.any():
        return pd.DataFrame({"rep": [], "links": [], "other": []})
    ours, theirs = (np.array(s["cells"].tolist()).reshape(len(s), -1) for s in sides)
    counted = linked.copy()
    for a in ours.T:
        for b in theirs.T:
            counted &= ~((a[:, None] == b[None, :]) & (a < cell)[:, None])
    size = [s["size"].to_numpy() for s in sides]
    links, reps = counted @ size[1], sides[0]["rep"].to_numpy()
    if low == high:
        label = _local_components(linked)
    else:
        links, reps = np.concatenate([links, size[0] @ counted]), np.concatenate([reps, sides[1]["rep"].to_numpy()])
        # The smallest left label of each right vector, and back, until nothing changes.
        label = np.arange(n + m)
        while True:
            down = np.minimum(label[n:], np.where(linked, label[:n, None], n + m).min(0))
            up = np.minimum(label[:n], np.where(linked, down[None, :], n + m).min(1))
            new = np.concatenate([up, down])
            if (new == label).all():
                break
            label = new
    some = np.flatnonzero((links > 0) | (label != np.arange(len(label))))
    return pd.DataFrame({"rep": reps[some], "links": links[some], "other": reps[label[some]]})


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between vectors whose cosine is at least ``similarity``.

    Takes vec_id and embedding (an array of numbers) and returns one row for
    each input row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id that links lead to) and kept (whether
    that is its own). A vector that is null, zero, or holds a null or a
    number that isn't finite links with nothing, and so does a row without a
    vec_id; such rows are kept. Shorter vectors count as filled up with
    zeros. No link below ``similarity`` is made; of the others a few may be
    missed, where two vectors share none of their nearest cells.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    usable = F.col("vec_id").isNotNull() & finite & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"), F.xxhash64(F.lit(1), "embedding").alias("k1"), F.xxhash64(F.lit(2), "embedding").alias("k2"))
    classes = (
        rows.where("usable")
        .groupBy("k1", "k2")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("size"), F.first("embedding").alias("embedding"))
    )
    classes = stored(classes, "vector-classes")
    total, width = classes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    cells = max(1, min(MAX_CELLS, round(math.sqrt(total) / 2)))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(batches).sort_values("rep")
        centres = spherical_centres(_matrix(sample["embedding"], width), cells)
        yield pd.DataFrame({"centre": list(centres)})

    sample = classes.select("rep", "embedding").orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE_ROWS)
    fitted = [r.centre for r in sample.repartition(1).mapInPandas(fit, "centre array<double>").collect()] if total else []
    centres = vectors.sparkSession.sparkContext.broadcast(np.array(fitted).reshape(-1, width))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch[i : i + 1000] for i in range(0, len(batch), 1000)):
                near = _matrix(part["embedding"], width) @ centres.value.T
                cells = np.argsort(-near, axis=1, kind="stable")[:, :CELLS_PER_VECTOR]
                yield part.assign(cells=list(cells))

    assigned = classes.select("rep", "size", "embedding").mapInPandas(assign, "rep long, size long, embedding array<double>, cells array<int>")
    assigned = stored(assigned, "vector-cells").withColumn("cell", F.explode("cells"))
    blocks = assigned.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = assigned.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks"))
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = pairs.groupBy("cell", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")).applyInPandas(
        lambda key, part: _compare_blocks(key, part, similarity, width), "rep long, links long, other long"
    )
    found = stored(found, "vector-links")
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    of_class = (
        classes.select("k1", "k2", "rep", "size")
        .join(links, "rep", "left")
        .join(components.withColumnRenamed("node", "rep"), "rep", "left")
        .select("k1", "k2", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id"), F.lit(True).alias("usable"))
    )
    return rows.join(of_class, ["k1", "k2", "usable"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, whatever their labels."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
