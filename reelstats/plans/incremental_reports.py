"""Incremental jobs: statistics and best ratings updated batch by batch.

The first batch is the clean ratings table; the second is the delivered
rating lines, parsed and cleaned on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.columns import valid_rating
from reelstats.operators import cleaning
from reelstats.operators.incremental import MovieStatsStore, best_pair_table
from reelstats.plans import inputs
from reelstats.plans.line_reports import PARSE_RATING_LINES_SQL, parse_rating_lines
from reelstats.session import work_dir


def incremental_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie statistics over the ratings table and the delivered rating
    lines, folded in one batch after the other."""
    store = MovieStatsStore(work_dir(spark, "incremental_movie_stats"))
    store.apply(spark, "ratings-table", inputs.clean_ratings(spark, data_dir))
    store.apply(spark, "rating-lines", cleaning.clean_ratings(parse_rating_lines(spark, data_dir)))
    return store.statistics(spark)


def merge_rating_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best rating per pair over the ratings table, then upserted with the
    valid delivered rating lines."""
    table = best_pair_table(work_dir(spark, "merge_rating_batches"))
    table.replace(inputs.clean_ratings(spark, data_dir))
    table.add(parse_rating_lines(spark, data_dir).where(valid_rating("rating")))
    return table.read(spark)


INCREMENTAL_MOVIE_STATS_SQL = f"""
WITH both_batches AS (
  SELECT * FROM (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT * FROM ({PARSE_RATING_LINES_SQL}) WHERE rating BETWEEN 1 AND 5))
SELECT movie_id, count(*) AS n_ratings, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
FROM both_batches GROUP BY movie_id
"""

MERGE_RATING_BATCHES_SQL = f"""
WITH target AS (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5),
batch AS (SELECT * FROM ({PARSE_RATING_LINES_SQL}) WHERE rating BETWEEN 1 AND 5),
all_rows AS (SELECT * FROM target UNION ALL SELECT * FROM batch)
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating DESC, rated_at ASC NULLS FIRST) AS rn
  FROM all_rows) WHERE rn = 1
"""
