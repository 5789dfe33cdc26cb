"""Profiling and cleaning reports over the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.columns import valid_rating
from reelstats.operators import cleaning, integrity, quality
from reelstats.operators import movies as movie_ops
from reelstats.plans import inputs
from reelstats.plans.inputs import CLEAN_CTES
from reelstats.session import work_dir
from reelstats.sources.sinks import write_parquet


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings without surplus copies of whole rows; invalid ratings stay."""
    return cleaning.drop_duplicate_rows(inputs.raw(spark, data_dir, "ratings"))


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM ratings"


def reject_invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows whose rating is 1..5, repeats kept."""
    return cleaning.reject_invalid(inputs.raw(spark, data_dir, "ratings"), valid_rating("rating"))


REJECT_INVALID_RATINGS_SQL = "SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5"


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ratings every analysis uses."""
    return inputs.clean_ratings(spark, data_dir)


CLEAN_RATINGS_SQL = "SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5"


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue without exact duplicate rows."""
    return inputs.clean_movies(spark, data_dir)


CLEAN_MOVIES_SQL = "SELECT DISTINCT * FROM movies"


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table without exact duplicate rows."""
    return inputs.clean_users(spark, data_dir)


CLEAN_USERS_SQL = "SELECT DISTINCT * FROM users"


def quarantine_invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside the rating rows the range rule rejects, with the reason.

    The rejected rows are written to a quarantine dataset (read back as the
    result); the valid rows are de-duplicated and written beside it.
    """
    root = work_dir(spark, "quarantine_invalid_ratings")
    return write_split_ratings(inputs.raw(spark, data_dir, "ratings"), root)


def write_split_ratings(ratings: DataFrame, root: str) -> DataFrame:
    """Write the clean rows to ``root``/clean and the rejected ones, with the
    reason, to ``root``/quarantine; returns the latter."""
    valid, rejected = cleaning.split_by_rating_rule(ratings)
    write_parquet(valid.distinct(), os.path.join(root, "clean"))
    write_parquet(rejected, os.path.join(root, "quarantine"))
    return ratings.sparkSession.read.parquet(os.path.join(root, "quarantine"))


QUARANTINE_INVALID_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating' ELSE 'out_of_range' END AS reason
FROM ratings WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
"""


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with more than one distinct catalogue or user row."""
    return quality.conflicting_keys(
        {
            "movies": (inputs.raw(spark, data_dir, "movies"), "movie_id"),
            "users": (inputs.raw(spark, data_dir, "users"), "user_id"),
        }
    )


CONFLICTING_KEYS_SQL = """
SELECT 'movies' AS table_name, movie_id AS id, count(*) AS n_versions
FROM (SELECT DISTINCT * FROM movies) GROUP BY movie_id HAVING count(*) > 1
UNION ALL
SELECT 'users', user_id, count(*) FROM (SELECT DISTINCT * FROM users) GROUP BY user_id HAVING count(*) > 1
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings of unknown movies and by unknown users."""
    return integrity.orphan_ratings(
        inputs.clean_ratings(spark, data_dir), inputs.raw(spark, data_dir, "movies"), inputs.raw(spark, data_dir, "users")
    )


ORPHAN_RATINGS_SQL = f"""
WITH {CLEAN_CTES}
SELECT 'unknown_movie' AS kind, count(*) AS n_ratings FROM clean_ratings r
WHERE r.movie_id IS NULL OR NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
UNION ALL
SELECT 'unknown_user', count(*) FROM clean_ratings r
WHERE r.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
"""


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movie ids without any valid rating."""
    return movie_ops.unrated_movies(inputs.raw(spark, data_dir, "movies"), inputs.raw(spark, data_dir, "ratings"))


UNRATED_MOVIES_SQL = """
SELECT DISTINCT movie_id FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id AND r.rating BETWEEN 1 AND 5)
"""


def unrated_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of clean catalogue rows whose movie has no valid rating."""
    return movie_ops.unrated_count(inputs.clean_movies(spark, data_dir), inputs.raw(spark, data_dir, "ratings"))


UNRATED_COUNT_SQL = """
SELECT count(*) AS n_unrated FROM (SELECT DISTINCT * FROM movies) m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id AND r.rating BETWEEN 1 AND 5)
"""


def users_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids that never gave a valid rating."""
    return integrity.users_without_ratings(inputs.raw(spark, data_dir, "users"), inputs.raw(spark, data_dir, "ratings"))


USERS_WITHOUT_RATINGS_SQL = """
SELECT DISTINCT user_id FROM users u
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.rating BETWEEN 1 AND 5)
"""


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed from each table by de-duplication and the range rule."""
    return quality.cleaning_summary(inputs.raw_tables(spark, data_dir), rules={"ratings": "rating"})


CLEANING_SUMMARY_SQL = """
WITH d AS (
  SELECT 'movies' AS table_name, (SELECT count(*) FROM movies) AS n_raw,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n_distinct, 0 AS n_invalid
  UNION ALL
  SELECT 'users', (SELECT count(*) FROM users), (SELECT count(*) FROM (SELECT DISTINCT * FROM users)), 0
  UNION ALL
  SELECT 'ratings', (SELECT count(*) FROM ratings), (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings) WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5))
SELECT table_name, n_raw, n_raw - n_distinct AS n_duplicates_removed,
       CAST(n_invalid AS BIGINT) AS n_invalid_removed, n_distinct - n_invalid AS n_clean
FROM d
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of each input table."""
    return quality.table_shape(inputs.raw_tables(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT 'movies' AS table_name, count(*) AS n_rows, 3 AS n_columns FROM movies
UNION ALL SELECT 'users', count(*), 5 FROM users
UNION ALL SELECT 'ratings', count(*), 4 FROM ratings
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null values in every column of the three input tables."""
    return quality.null_counts(inputs.raw_tables(spark, data_dir))


_NULL_COLUMNS = {
    "movies": ("movie_id", "title", "genres"),
    "users": ("user_id", "gender", "age", "occupation", "zip_code"),
    "ratings": ("user_id", "movie_id", "rating", "rated_at"),
}

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"
    for t, cols in _NULL_COLUMNS.items()
    for c in cols
)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows in each input table."""
    return quality.duplicate_count(inputs.raw_tables(spark, data_dir))


DUPLICATE_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_duplicates"
    for t in _NULL_COLUMNS
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts, row count and duplicate count per column, in one pass per table."""
    return quality.quality_report(inputs.raw_tables(spark, data_dir))


QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"(SELECT count(*) FROM {t} WHERE {c} IS NULL) AS n_null, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_duplicates"
    for t, cols in _NULL_COLUMNS.items()
    for c in cols
)
