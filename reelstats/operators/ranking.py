"""Ranking: best row per key, top-k per group, global top-n and ranks.

Per-key "best row" choices are aggregations (``min``/``max`` of a struct
whose field order is the preference order), not windows: they aggregate
partially before the shuffle, so a key holding a large share of the rows
does not end up in one task.  Top-k per group uses ``row_number`` with a
``rank <= k`` filter, which Spark plans with a partial ``WindowGroupLimit``
before the shuffle, so each task forwards at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_rating_per_pair(clean: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the highest rating, and among equal
    highs the earliest ``rated_at`` (null earliest)."""
    best = F.min(F.struct((-F.col("rating")).alias("neg"), F.col("rated_at").alias("t")))
    return clean.groupBy("user_id", "movie_id").agg(best.alias("_b")).select(
        "user_id",
        "movie_id",
        (-F.col("_b.neg")).alias("rating"),
        F.col("_b.t").alias("rated_at"),
    )


def latest_rating_per_pair(clean: DataFrame) -> DataFrame:
    """One row per non-null (user_id, movie_id): the latest ``rated_at``
    (null oldest), and among equal times the highest rating."""
    latest = F.max(F.struct(F.col("rated_at").alias("t"), F.col("rating").alias("r")))
    return (
        clean.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(latest.alias("_l"))
        .select("user_id", "movie_id", F.col("_l.r").alias("rating"), F.col("_l.t").alias("rated_at"))
    )


def favourite_order() -> tuple[Column, ...]:
    """Rating descending, then earliest (null first), then smallest movie id."""
    return (
        F.col("rating").desc(),
        F.col("rated_at").asc_nulls_first(),
        F.col("movie_id").asc_nulls_first(),
    )


def top_k_per_group(
    df: DataFrame, keys: list[str], order: tuple[Column, ...], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; ties never add rows."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_per_user(best_pairs: DataFrame, k: int = 3) -> DataFrame:
    """Each user's k favourite movies: rating desc, then earliest, then
    smallest movie id.  ``best_pairs`` has one row per (user, movie)."""
    return top_k_per_group(best_pairs, ["user_id"], favourite_order(), k).select(
        "user_id", "movie_id", "rating", "rated_at", "rank"
    )


def favourite_titles(top: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, title, rating`` of each top row, paired with every catalogue
    row of its movie (null title when there is none)."""
    return top.join(movies.select("movie_id", "title"), "movie_id", "left").select("user_id", "title", "rating")


def top_n(df: DataFrame, order: tuple[Column, ...], n: int, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in a total ``order``, numbered from 1.

    ``orderBy().limit()`` becomes ``TakeOrderedAndProject``: each task keeps
    its own n best rows, so only n rows per task reach the final merge.
    """
    head = df.orderBy(*order).limit(n)
    numbered = head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position_col, *df.columns)


def dense_rank_desc(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a dense rank of ``value_col``, largest first, without a global window
    over all rows.

    Only the distinct values are ranked in a single partition.  For counts
    their number is bounded: d distinct counts need at least d(d+1)/2 rows,
    so there are at most sqrt(2N) of them for N underlying rows.  The small
    ranked table is then joined back on the value.
    """
    values = df.select(value_col).distinct()
    ranked = values.withColumn(rank_col, F.dense_rank().over(Window.orderBy(F.col(value_col).desc())).cast("int"))
    return df.join(ranked, value_col)
