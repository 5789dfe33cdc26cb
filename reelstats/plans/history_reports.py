"""Reports on how ratings follow each other in time, and on how far raters can be relied on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import reliability, timelines
from reelstats.plans import inputs
from reelstats.plans.inputs import CLEAN_CTES


def movie_standing_at_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with the number and mean of the movie's earlier ones."""
    return timelines.movie_standing(inputs.clean_ratings(spark, data_dir))


MOVIE_STANDING_AT_RATING_SQL = f"""
WITH {CLEAN_CTES}
SELECT user_id, movie_id, rating, rated_at, count(*) OVER earlier AS n_before, avg(rating) OVER earlier AS avg_before
FROM clean_ratings WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL
WINDOW earlier AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's stretches of rating without a break of more than half an hour."""
    return timelines.rating_sessions(inputs.clean_ratings(spark, data_dir))


RATING_SESSIONS_SQL = f"""
WITH {CLEAN_CTES},
rows AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS position
         FROM clean_ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL),
starts AS (SELECT *, CASE WHEN rated_at::HUGEINT - lag(rated_at) OVER w <= 1800 THEN 0 ELSE 1 END AS new
           FROM rows WINDOW w AS (PARTITION BY user_id ORDER BY position)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY position) AS session FROM starts)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, session
"""


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first month rate again in each later month."""
    return timelines.rater_retention(inputs.clean_ratings(spark, data_dir))


RATER_RETENTION_SQL = f"""
WITH {CLEAN_CTES},
active AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rated_at * 1000000)) AS month FROM clean_ratings
           WHERE user_id IS NOT NULL AND rated_at BETWEEN -62135596800 AND 253402300799),
cohorts AS (SELECT user_id, min(month) AS first FROM active GROUP BY user_id),
sizes AS (SELECT first, count(*) AS n_users FROM cohorts GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_later,
       any_value(n_users) AS n_users, count(*) AS n_active, count(*) / any_value(n_users) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (first) GROUP BY first, month
"""


def rater_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies scored by ratings weighted with their raters' reliability, and the raters' weights."""
    return reliability.rater_reliability(inputs.clean_ratings(spark, data_dir))
