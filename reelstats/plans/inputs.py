"""Loading and cleaning the three input tables for the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import cleaning
from reelstats.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ratings(read_table(spark, data_dir, "ratings"))


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_dimension(read_table(spark, data_dir, "movies"))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_dimension(read_table(spark, data_dir, "users"))


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ("movies", "users", "ratings")}


# SQL building blocks shared by the expected-result statements.
CLEAN_CTES = """
clean_ratings AS (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5),
clean_movies AS (SELECT DISTINCT * FROM movies),
clean_users AS (SELECT DISTINCT * FROM users),
rated AS (
  SELECT r.user_id, r.movie_id, r.rating, r.rated_at, u.gender, u.age, u.occupation, u.zip_code
  FROM clean_ratings r JOIN clean_users u ON r.user_id = u.user_id)
"""
