"""Approximate reports for sizing skew and popularity cheaply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import movies, sketches
from reelstats.plans import inputs


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and distinct raters of every movie.

    Both are exact: a sketch errs too much for movies with few raters, and
    counting in two levels spreads a hot movie over all tasks.
    """
    return movies.ratings_and_raters(inputs.clean_ratings(spark, data_dir)).withColumnRenamed("n_users", "est_users")


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median valid rating of every movie."""
    return sketches.approx_median_rating(inputs.clean_ratings(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least 1% of all valid ratings, with their counts."""
    return sketches.most_rated_movies(inputs.clean_ratings(spark, data_dir), 0.01)


def approx_user_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 0.5, 0.9, 0.99 and 0.999 of valid ratings per user."""
    return sketches.user_activity_percentiles(inputs.clean_ratings(spark, data_dir))
