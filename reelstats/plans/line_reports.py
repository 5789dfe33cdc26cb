"""Parsing the delivered ``::``-delimited lines against the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.schemas import MOVIES, RATINGS, USERS
from reelstats.sources.delimited import parse_delivered_lines
from reelstats.sources.tables import read_table


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies lines of the raw-line table as ``movie_id, title, genres``."""
    return parse_delivered_lines(read_table(spark, data_dir, "dat_lines"), MOVIES, "movies")


def parse_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users lines as ``user_id, gender, age, occupation, zip_code``."""
    return parse_delivered_lines(read_table(spark, data_dir, "dat_lines"), USERS, "users")


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings lines as ``user_id, movie_id, rating, rated_at``."""
    return parse_delivered_lines(read_table(spark, data_dir, "dat_lines"), RATINGS, "ratings")


def _int_field(index: int, sql_type: str) -> str:
    piece = f"NULLIF(parts[{index}], '')"
    return f"CASE WHEN regexp_full_match({piece}, '-?[0-9]+') THEN TRY_CAST({piece} AS {sql_type}) END"


def _text_field(index: int) -> str:
    return f"NULLIF(parts[{index}], '')"


def _lines_sql(prefix: str, fields: str) -> str:
    return f"""
SELECT {fields} FROM (
  SELECT line_id, string_split(decode(raw), '::') AS parts FROM dat_lines
  WHERE starts_with(file, '{prefix}') AND octet_length(raw) > 0)
"""


# The rating and user deliveries are plain UTF-8, which DuckDB decodes
# directly; the movie deliveries mix in Latin-1 lines and are checked
# against a Python parser in the tests instead.
PARSE_RATING_LINES_SQL = _lines_sql(
    "ratings",
    f"{_int_field(1, 'BIGINT')} AS user_id, {_int_field(2, 'BIGINT')} AS movie_id, "
    f"{_int_field(3, 'INTEGER')} AS rating, {_int_field(4, 'BIGINT')} AS rated_at",
)

_RATING_FIELDS = (
    f"{_int_field(1, 'BIGINT')} AS user_id, {_int_field(2, 'BIGINT')} AS movie_id, "
    f"{_int_field(3, 'INTEGER')} AS rating, {_int_field(4, 'BIGINT')} AS rated_at"
)

# Valid delivered rating lines with their line ids: all four fields parse
# and the rating is 1..5.
VALID_RATING_LINES_SQL = f"""
SELECT * FROM ({_lines_sql("ratings", "line_id, " + _RATING_FIELDS)})
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5
"""

PARSE_USER_LINES_SQL = _lines_sql(
    "users",
    f"{_int_field(1, 'BIGINT')} AS user_id, {_text_field(2)} AS gender, {_int_field(3, 'INTEGER')} AS age, "
    f"{_int_field(4, 'INTEGER')} AS occupation, {_text_field(5)} AS zip_code",
)
