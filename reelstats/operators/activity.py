"""Per-user and per-period activity reports.

Distinct counts are computed in two aggregation levels (first per
(group, user or movie), then per group) rather than with ``count_distinct``,
so each level aggregates partially before its shuffle and hot keys stay
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import utc_day
from reelstats.session import checkpoint_root


def user_activity_profile(clean: DataFrame) -> DataFrame:
    """``user_id, n_ratings, n_movies, avg_rating, first_rated_at, last_rated_at``."""
    pairs = (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("rating").alias("_s"),
            F.min("rated_at").alias("_first"),
            F.max("rated_at").alias("_last"),
        )
    )
    return pairs.groupBy("user_id").agg(
        F.sum("_n").alias("n_ratings"),
        F.count("movie_id").alias("n_movies"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
        F.min("_first").alias("first_rated_at"),
        F.max("_last").alias("last_rated_at"),
    )


def user_normalized_ratings(clean: DataFrame) -> DataFrame:
    """Every clean rating of a non-null user with ``user_mean`` and
    ``z_score`` (population standard deviation; null when it is 0).

    The per-user moments are kept in the checkpoint folder and joined back to
    the ratings. Read from there, they are an ordinary join side, and adaptive
    execution can split the ratings of a hot user.
    """
    checkpoint_root(clean.sparkSession)
    rows = clean.where(F.col("user_id").isNotNull())
    moments = rows.groupBy("user_id").agg(F.avg("rating").alias("user_mean"), F.stddev_pop("rating").alias("_sd")).checkpoint()
    z = F.when(F.col("_sd") != 0, (F.col("rating") - F.col("user_mean")) / F.col("_sd"))
    return rows.join(moments, "user_id").select("user_id", "movie_id", "rating", "rated_at", "user_mean", z.alias("z_score"))


def _period_report(clean: DataFrame, period) -> DataFrame:
    dated = clean.where(F.col("rated_at").isNotNull()).withColumn("_p", period)
    per_user = dated.groupBy("_p", "user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    return per_user.groupBy("_p").agg(
        F.sum("_n").alias("n_ratings"),
        F.count("user_id").alias("n_users"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
    )


def ratings_per_month(clean: DataFrame) -> DataFrame:
    """``month ('YYYY-MM', UTC), n_ratings, n_users, avg_rating``; times beyond the date range are left out."""
    day = utc_day("rated_at")
    month = F.format_string("%04d-%02d", F.year(day), F.month(day))
    return _period_report(clean.where(day.isNotNull()), month).select(F.col("_p").alias("month"), "n_ratings", "n_users", "avg_rating")


def repeat_ratings(clean: DataFrame) -> DataFrame:
    """Non-null (user, movie) pairs with two or more clean ratings."""
    return (
        clean.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
        .where(F.col("n_ratings") >= 2)
    )
