"""Approximate reports backed by Spark's built-in sketches.

``percentile_approx`` (Greenwald-Khanna) and similar functions keep a bounded buffer per group and merge partial
buffers after the shuffle, so a movie with a large share of the ratings
costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Percentile accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_median_rating(clean: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """``movie_id, n_ratings, median_rating`` (a rating value of the movie)."""
    return (
        clean.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.percentile_approx("rating", 0.5, accuracy).cast("int").alias("median_rating"),
        )
    )


def most_rated_movies(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``movie_id, est_ratings`` for movies holding at least ``min_share`` of
    all clean ratings with a movie id.

    Counts per movie come from a partially aggregated ``groupBy`` and are
    exact; the total is a scalar subquery, so no row is brought together
    beyond one per movie.
    """
    rated = clean.where(F.col("movie_id").isNotNull())
    counts = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_ratings"))
    total = rated.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_ratings") >= F.lit(min_share) * total)


def user_activity_percentiles(
    clean: DataFrame, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """``percentile, n_ratings``: percentiles of ratings per user."""
    per_user = (
        clean.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    )
    sketch = per_user.agg(F.percentile_approx("n", list(percentiles), accuracy).alias("_q"))
    return sketch.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in percentiles]).alias("percentile"),
                F.col("_q").alias("n_ratings"),
            )
        )
    ).select(F.col("percentile").cast("double"), F.col("n_ratings").cast("bigint"))
