"""Referential checks between the ratings and the two dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import valid_rating


def users_without_ratings(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct user ids of the users table without any valid rating."""
    raters = ratings.where(valid_rating("rating") & F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.select("user_id").distinct().join(raters, "user_id", "left_anti")


def _orphans(clean: DataFrame, dimension: DataFrame, key: str, kind: str) -> DataFrame:
    per_key = clean.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    known = dimension.select(key).distinct().withColumn("_known", F.lit(True))
    missing = per_key.join(known, key, "left").where(F.col("_known").isNull())
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_ratings")).select(
        F.lit(kind).alias("kind"), "n_ratings"
    )


def orphan_ratings(clean: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """``kind, n_ratings``: clean ratings whose movie (``unknown_movie``) or
    user (``unknown_user``) is null or missing from its table.

    Ratings are counted per key first, so the joins are dimension-sized.
    """
    return _orphans(clean, movies, "movie_id", "unknown_movie").unionByName(
        _orphans(clean, users, "user_id", "unknown_user")
    )
