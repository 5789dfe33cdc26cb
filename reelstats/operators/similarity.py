"""Movies that are rated alike by the users who rated both.

Every two movies of a user count, which is far more pairs than there are
ratings. No such pair becomes a row: movies are dealt into blocks, the ratings
of two blocks meet in one tile, and the tile adds the products of a user's
ratings up in place. A tile with many ratings is divided by user, and its
parts' sums are added by a plain aggregation. The sums are whole numbers, so
the result doesn't depend on blocks or parts.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.ranking import latest_rating_per_pair, top_k_per_group
from reelstats.session import checkpoint_root

#: Common raters at which a correlation counts half.
SHRINK = 50.0

#: Movies in a block (about), and ratings of one block in a part of a tile (about).
BLOCK = 1024
PART = 1_000_000

#: Pairs of ratings that a task handles at once.
STEP = 2_000_000

SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def _correlation(n, x, y, xx, yy, xy, sqrt) -> tuple:
    """Numerator and denominator of the shrunk correlation, for columns and arrays alike."""
    return (n * xy - x * y) * (n / (n + SHRINK)), sqrt(n * xx - x * x) * sqrt(n * yy - y * y)


def _tile_sums(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Movies of both sides, and for each two of them the ``SUMS`` over their common raters."""
    right = right.sort_values("user_id")
    (rows, i), (columns, j) = (np.unique(side["movie_id"], return_inverse=True) for side in (left, right))
    x, y = (side["rating"].to_numpy(float) for side in (left, right))
    first, end = (np.searchsorted(right["user_id"], left["user_id"], side) for side in ("left", "right"))
    partners = end - first
    sums = np.zeros((len(SUMS), len(rows) * len(columns)))
    before = np.cumsum(partners)
    for own in np.split(np.arange(len(left)), np.searchsorted(before, np.arange(STEP, partners.sum(), STEP))):
        counts = partners[own]
        a = np.repeat(own, counts)
        b = np.arange(len(a)) + np.repeat(first[own] - np.cumsum(counts) + counts, counts)
        cell, u, v = i[a] * len(columns) + j[b], x[a], y[b]
        for total, weights in zip(sums, (None, u, v, u * u, v * v, u * v), strict=True):
            total += np.bincount(cell, weights, len(total))
    return rows, columns, sums.reshape(len(SUMS), len(rows), len(columns))


def _among_best(sums: np.ndarray, k: int) -> np.ndarray:
    """Which cells may be among the ``k`` best of their row or column."""
    top, bottom = _correlation(*sums, np.sqrt)
    score = np.divide(top, bottom, out=np.zeros_like(top), where=bottom > 0)
    keep = np.zeros(score.shape, bool)
    for axis in (0, 1):
        last = max(score.shape[axis] - k, 0)
        keep |= score >= np.take(np.partition(score, last, axis), [last], axis)
    return keep & (score > 0)


def similar_movies(clean: DataFrame, k: int = 10, block: int = BLOCK, part: int = PART) -> DataFrame:
    """``movie_id, rank, similar_movie_id, n_common, similarity``: up to ``k`` movies for each movie, most similar first.

    The similarity is the correlation of the latest ratings of the users who
    rated both movies, times n / (n + 50) for n such users, so that a few
    raters who agree by chance don't lead. Ties go to more common raters, then
    to the smaller id. Only positive similarities are listed; a movie without
    any has no row. Ratings without a user or movie are left out.

    Each rating is sent once for every block of movies. The driver keeps one
    number for each block.
    """
    checkpoint_root(clean.sparkSession)
    latest = latest_rating_per_pair(clean).select("user_id", "movie_id", "rating").checkpoint()
    blocks = max(1, ceil(latest.select("movie_id").distinct().count() / block))
    dealt = latest.withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"))
    parts = [1] * blocks
    for row in dealt.groupBy("block").agg(F.count("*").alias("ratings")).toLocalIterator():
        parts[row.block] = ceil(row.ratings / part)
    parts_of = F.lit(parts)
    meetings = F.transform(
        F.sequence(F.lit(0), F.lit(blocks - 1)),
        lambda other: F.struct(
            F.least("block", other).alias("low"),
            F.greatest("block", other).alias("high"),
            F.greatest(F.get(parts_of, F.col("block")), F.get(parts_of, other)).alias("parts"),
        ),
    )
    tiles = dealt.select("*", F.explode(meetings).alias("tile")).select("user_id", "movie_id", "rating", "block", "tile.*")

    def add_up(key: tuple, ratings: pd.DataFrame) -> pd.DataFrame:
        low, high, n_parts, _ = key
        rows, columns, sums = _tile_sums(ratings[ratings["block"] == low], ratings[ratings["block"] == high])
        keep = sums[0] > 0 if n_parts > 1 or not sums.size else _among_best(sums, k + (low == high))
        if low == high:
            keep &= rows[:, None] < columns
        i, j = np.nonzero(keep)
        return pd.DataFrame({"a": rows[i], "b": columns[j]} | {name: cells[i, j] for name, cells in zip(SUMS, sums, strict=True)})

    by_user = F.pmod(F.xxhash64("user_id"), F.col("parts")).alias("part")
    sums = tiles.groupBy("low", "high", "parts", by_user).applyInPandas(
        add_up, "a long, b long, " + ", ".join(f"{name} double" for name in SUMS)
    )
    whole = sums.groupBy("a", "b").agg(*(F.sum(name).alias(name) for name in SUMS))
    scored = whole.select("a", "b", F.col("n").cast("long").alias("n_common"), F.try_divide(*_correlation(*map(F.col, SUMS), F.sqrt)).alias("similarity"))
    both = F.explode(F.array(*(F.struct(F.col(x).alias("movie_id"), F.col(y).alias("similar_movie_id")) for x, y in ("ab", "ba"))))
    listed = scored.where("similarity > 0").select(both.alias("pair"), "n_common", "similarity").select("pair.*", "n_common", "similarity")
    order = (F.col("similarity").desc(), F.col("n_common").desc(), F.col("similar_movie_id").asc())
    return top_k_per_group(listed, ["movie_id"], order, k).select("movie_id", "rank", "similar_movie_id", "n_common", "similarity")
