"""Demographic and per-user reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import activity, ranking, segments
from reelstats.operators import movies as movie_ops
from reelstats.plans import inputs
from reelstats.plans.inputs import CLEAN_CTES
from reelstats.plans.movie_reports import MOVIE_GENRES_SQL


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.with_users(inputs.clean_ratings(spark, data_dir), inputs.clean_users(spark, data_dir))


def ratings_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid rating with its user's attributes; unknown users drop out."""
    return _rated(spark, data_dir)


RATINGS_WITH_USERS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM rated"


def _distribution(dim: str):
    def report(spark: SparkSession, data_dir: str) -> DataFrame:
        return segments.distribution(inputs.clean_users(spark, data_dir), dim)

    report.__name__ = f"users_by_{dim}"
    report.__doc__ = f"Number of clean users rows per {dim} value, ascending."
    return report


users_by_age = _distribution("age")
users_by_gender = _distribution("gender")
users_by_occupation = _distribution("occupation")

USERS_BY_AGE_SQL = "SELECT age, count(*) AS n_users FROM (SELECT DISTINCT * FROM users) GROUP BY age"
USERS_BY_GENDER_SQL = "SELECT gender, count(*) AS n_users FROM (SELECT DISTINCT * FROM users) GROUP BY gender"
USERS_BY_OCCUPATION_SQL = (
    "SELECT occupation, count(*) AS n_users FROM (SELECT DISTINCT * FROM users) GROUP BY occupation"
)


def demographic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three user distributions in one long table."""
    return segments.demographic_summary(inputs.clean_users(spark, data_dir))


DEMOGRAPHIC_SUMMARY_SQL = """
WITH cu AS (SELECT DISTINCT * FROM users)
SELECT 'age' AS dimension, CAST(age AS VARCHAR) AS segment, count(*) AS n_users FROM cu GROUP BY age
UNION ALL SELECT 'gender', gender, count(*) FROM cu GROUP BY gender
UNION ALL SELECT 'occupation', CAST(occupation AS VARCHAR), count(*) FROM cu GROUP BY occupation
"""


def _mean_rating(dim: str):
    def report(spark: SparkSession, data_dir: str) -> DataFrame:
        return segments.mean_rating(inputs.clean_ratings(spark, data_dir), inputs.clean_users(spark, data_dir), dim)

    report.__name__ = f"avg_rating_by_{dim}"
    report.__doc__ = f"Mean valid rating given by each {dim} value, each rating row weighing equally."
    return report


avg_rating_by_age = _mean_rating("age")
avg_rating_by_gender = _mean_rating("gender")
avg_rating_by_occupation = _mean_rating("occupation")

AVG_RATING_BY_AGE_SQL = f"WITH {CLEAN_CTES} SELECT age, avg(rating) AS avg_rating FROM rated GROUP BY age"
AVG_RATING_BY_GENDER_SQL = f"WITH {CLEAN_CTES} SELECT gender, avg(rating) AS avg_rating FROM rated GROUP BY gender"
AVG_RATING_BY_OCCUPATION_SQL = (
    f"WITH {CLEAN_CTES} SELECT occupation, avg(rating) AS avg_rating FROM rated GROUP BY occupation"
)


def avg_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three mean-rating breakdowns in one long table."""
    return segments.avg_rating_summary(inputs.clean_ratings(spark, data_dir), inputs.clean_users(spark, data_dir))


AVG_RATING_SUMMARY_SQL = f"""
WITH {CLEAN_CTES}
SELECT 'age' AS dimension, CAST(age AS VARCHAR) AS segment, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM rated GROUP BY age
UNION ALL SELECT 'gender', gender, count(*), avg(rating) FROM rated GROUP BY gender
UNION ALL SELECT 'occupation', CAST(occupation AS VARCHAR), count(*), avg(rating) FROM rated GROUP BY occupation
"""


def avg_rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating for every combination of age, gender and occupation, with subtotals."""
    return segments.avg_rating_cube(inputs.clean_ratings(spark, data_dir), inputs.clean_users(spark, data_dir))


AVG_RATING_CUBE_SQL = f"""
WITH {CLEAN_CTES}
SELECT age, gender, occupation, CAST(grouping(age, gender, occupation) AS INTEGER) AS rolled_up,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM rated GROUP BY CUBE (age, gender, occupation)
"""


def gender_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, mean rating by women minus mean rating by men."""
    return segments.gender_rating_gap(_rated(spark, data_dir))


GENDER_RATING_GAP_SQL = f"""
WITH {CLEAN_CTES},
g AS (SELECT movie_id,
             count(*) FILTER (WHERE gender = 'F') AS n_f, avg(rating) FILTER (WHERE gender = 'F') AS avg_f,
             count(*) FILTER (WHERE gender = 'M') AS n_m, avg(rating) FILTER (WHERE gender = 'M') AS avg_m
      FROM rated WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, n_f, avg_f, n_m, avg_m, avg_f - avg_m AS gap FROM g WHERE n_f > 0 AND n_m > 0
"""


def distinct_raters_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and movies behind each age group's ratings."""
    return segments.distinct_raters_by_segment(
        inputs.clean_ratings(spark, data_dir), inputs.clean_users(spark, data_dir), "age"
    )


DISTINCT_RATERS_BY_SEGMENT_SQL = f"""
WITH {CLEAN_CTES}
SELECT age, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings
FROM rated GROUP BY age
"""


def _preferences(dim: str):
    def report(spark: SparkSession, data_dir: str) -> DataFrame:
        return segments.preferences(_rated(spark, data_dir), inputs.clean_movies(spark, data_dir), dim)

    report.__name__ = f"preferences_by_{dim}"
    report.__doc__ = f"Mean rating of every movie within every {dim} value, with title and genres, sorted."
    return report


preferences_by_age = _preferences("age")
preferences_by_gender = _preferences("gender")
preferences_by_occupation = _preferences("occupation")


def _preferences_sql(dim: str) -> str:
    return f"""
WITH {CLEAN_CTES},
g AS (SELECT {dim}, movie_id, avg(rating) AS avg_rating FROM rated GROUP BY {dim}, movie_id)
SELECT g.movie_id, g.{dim}, g.avg_rating, m.title, m.genres
FROM g LEFT JOIN clean_movies m ON g.movie_id = m.movie_id
"""


PREFERENCES_BY_AGE_SQL = _preferences_sql("age")
PREFERENCES_BY_GENDER_SQL = _preferences_sql("gender")
PREFERENCES_BY_OCCUPATION_SQL = _preferences_sql("occupation")

def _preferences_head_order():
    return (
        F.col("age").asc_nulls_first(),
        F.col("avg_rating").desc(),
        F.col("movie_id").asc_nulls_first(),
        F.col("title").asc_nulls_first(),
        F.col("genres").asc_nulls_first(),
    )


def preferences_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the age-group preference table, numbered."""
    return ranking.top_n(preferences_by_age(spark, data_dir), _preferences_head_order(), 10)


PREFERENCES_HEAD_SQL = f"""
WITH p AS ({PREFERENCES_BY_AGE_SQL})
SELECT CAST(row_number() OVER (ORDER BY age ASC NULLS FIRST, avg_rating DESC, movie_id ASC NULLS FIRST,
                                 title ASC NULLS FIRST, genres ASC NULLS FIRST) AS INTEGER) AS position,
       movie_id, age, avg_rating, title, genres
FROM p ORDER BY position LIMIT 10
"""


def genre_preferences_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid rating of each genre within each age group."""
    genres = movie_ops.movie_genres(inputs.raw(spark, data_dir, "movies"))
    return segments.genre_preferences(_rated(spark, data_dir), genres, "age")


GENRE_PREFERENCES_BY_AGE_SQL = f"""
WITH {CLEAN_CTES}, mg AS ({MOVIE_GENRES_SQL})
SELECT age, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM rated r JOIN mg ON r.movie_id = mg.movie_id GROUP BY age, genre
"""


def top_movies_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each age group, the ten movies it rates highest on average."""
    return segments.top_movies_by_segment(_rated(spark, data_dir), "age", 10)


TOP_MOVIES_BY_SEGMENT_SQL = f"""
WITH {CLEAN_CTES},
g AS (SELECT age, movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM rated GROUP BY age, movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY age ORDER BY avg_rating DESC, movie_id ASC NULLS FIRST) AS position FROM g)
SELECT age, CAST(position AS INTEGER) AS position, movie_id, avg_rating, n_ratings FROM r WHERE position <= 10
"""


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, movies, mean rating, first and last rating time."""
    return activity.user_activity_profile(inputs.clean_ratings(spark, data_dir))


USER_ACTIVITY_PROFILE_SQL = f"""
WITH {CLEAN_CTES}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM clean_ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_normalized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating relative to its user's mean and spread."""
    return activity.user_normalized_ratings(inputs.clean_ratings(spark, data_dir))


USER_NORMALIZED_RATINGS_SQL = f"""
WITH {CLEAN_CTES},
m AS (SELECT user_id, avg(rating) AS user_mean, stddev_pop(rating) AS sd FROM clean_ratings
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.user_mean,
       CASE WHEN m.sd <> 0 THEN (r.rating - m.user_mean) / m.sd END AS z_score
FROM clean_ratings r JOIN m ON r.user_id = m.user_id
"""


def ratings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings, distinct raters and mean rating per UTC calendar month."""
    return activity.ratings_per_month(inputs.clean_ratings(spark, data_dir))


RATINGS_PER_MONTH_SQL = f"""
WITH {CLEAN_CTES}
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM clean_ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""
