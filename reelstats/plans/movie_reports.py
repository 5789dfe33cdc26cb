"""Per-movie statistics, favourites and catalogue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import activity, ranking
from reelstats.operators import movies as movie_ops
from reelstats.plans import inputs
from reelstats.plans.inputs import CLEAN_CTES


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and mean valid rating of every rated movie."""
    return movie_ops.rating_stats(inputs.clean_ratings(spark, data_dir))


RATING_STATS_SQL = f"""
WITH {CLEAN_CTES}
SELECT movie_id, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
FROM clean_ratings GROUP BY movie_id
"""


def movies_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue with each movie's max, min and mean rating (0 when unrated)."""
    stats = movie_ops.rating_stats(inputs.clean_ratings(spark, data_dir))
    return movie_ops.with_rating_stats(inputs.clean_movies(spark, data_dir), stats)


MOVIES_WITH_STATS_SQL = f"""
WITH {CLEAN_CTES},
stats AS (SELECT movie_id, max(rating) AS mx, min(rating) AS mn, avg(rating) AS av FROM clean_ratings GROUP BY movie_id)
SELECT m.movie_id, m.title, m.genres,
       CAST(coalesce(s.mx, 0) AS INTEGER) AS max_rating, CAST(coalesce(s.mn, 0) AS INTEGER) AS min_rating,
       CAST(coalesce(s.av, 0.0) AS DOUBLE) AS avg_rating
FROM clean_movies m LEFT JOIN stats s ON m.movie_id = s.movie_id
"""

def _top_rated_order():
    return (
        F.col("avg_rating").desc_nulls_first(),
        F.col("movie_id").asc_nulls_first(),
        F.col("title").asc_nulls_first(),
        F.col("genres").asc_nulls_first(),
    )


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten catalogue movies with the highest mean rating, numbered."""
    return ranking.top_n(movies_with_stats(spark, data_dir), _top_rated_order(), 10)


TOP_RATED_MOVIES_SQL = f"""
WITH ms AS ({MOVIES_WITH_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS FIRST, movie_id ASC NULLS FIRST,
                                 title ASC NULLS FIRST, genres ASC NULLS FIRST) AS INTEGER) AS position,
       movie_id, title, genres, max_rating, min_rating, avg_rating
FROM ms
ORDER BY position LIMIT 10
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of star values per rated movie."""
    return movie_ops.rating_distribution(inputs.clean_ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTES}
SELECT movie_id, rating, count(*) AS n_ratings FROM clean_ratings GROUP BY movie_id, rating
"""


def movie_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of every rated movie by its number of valid ratings."""
    return movie_ops.movie_popularity_rank(inputs.clean_ratings(spark, data_dir))


MOVIE_POPULARITY_RANK_SQL = f"""
WITH {CLEAN_CTES},
c AS (SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
      FROM clean_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, n_ratings, n_users, CAST(dense_rank() OVER (ORDER BY n_ratings DESC) AS INTEGER) AS popularity_rank
FROM c
"""


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and normalised genre."""
    return movie_ops.movie_genres(inputs.raw(spark, data_dir, "movies"))


MOVIE_GENRES_SQL = """
SELECT DISTINCT movie_id, g AS genre FROM (
  SELECT movie_id, lower(trim(unnest(string_split(genres, '|')))) AS g FROM movies WHERE genres IS NOT NULL)
WHERE g <> '' AND g <> '(no genres listed)'
"""


def avg_rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid ratings and mean rating per genre."""
    genres = movie_ops.movie_genres(inputs.raw(spark, data_dir, "movies"))
    return movie_ops.avg_rating_by_genre(inputs.clean_ratings(spark, data_dir), genres)


AVG_RATING_BY_GENRE_SQL = f"""
WITH {CLEAN_CTES}, mg AS ({MOVIE_GENRES_SQL})
SELECT genre, count(DISTINCT r.movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM clean_ratings r JOIN mg ON r.movie_id = mg.movie_id GROUP BY genre
"""


def avg_rating_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid rating by the release year at the end of the title."""
    return movie_ops.avg_rating_by_release_year(inputs.clean_ratings(spark, data_dir), inputs.raw(spark, data_dir, "movies"))


AVG_RATING_BY_RELEASE_YEAR_SQL = f"""
WITH {CLEAN_CTES},
yr AS (SELECT DISTINCT movie_id, CAST(regexp_extract(trim(title), '\\(([0-9]{{4}})\\)$', 1) AS INTEGER) AS release_year
       FROM movies WHERE regexp_matches(trim(title), '\\([0-9]{{4}}\\)$'))
SELECT release_year, count(DISTINCT r.movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM clean_ratings r JOIN yr ON r.movie_id = yr.movie_id GROUP BY release_year
"""


def unknown_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids that valid ratings use but the catalogue lacks."""
    return movie_ops.unknown_movie_ids(inputs.clean_ratings(spark, data_dir), inputs.raw(spark, data_dir, "movies"))


UNKNOWN_MOVIE_IDS_SQL = f"""
WITH {CLEAN_CTES}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users FROM clean_ratings r
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""


def best_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per user and movie: the highest, then the earliest."""
    return ranking.best_rating_per_pair(inputs.clean_ratings(spark, data_dir))


BEST_RATING_PER_PAIR_SQL = f"""
WITH {CLEAN_CTES}
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating DESC, rated_at ASC NULLS FIRST) AS rn
  FROM clean_ratings) WHERE rn = 1
"""


def top_k_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three favourite movies with their rank."""
    return ranking.top_k_per_user(ranking.best_rating_per_pair(inputs.clean_ratings(spark, data_dir)), 3)


TOP_K_PER_USER_SQL = f"""
WITH best AS ({BEST_RATING_PER_PAIR_SQL})
SELECT user_id, movie_id, rating, rated_at, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY rating DESC, rated_at ASC NULLS FIRST, movie_id ASC NULLS FIRST) AS rk
  FROM best) WHERE rk <= 3
"""


def top3_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's top three movies with their titles."""
    return ranking.favourite_titles(top_k_per_user(spark, data_dir), inputs.clean_movies(spark, data_dir))


TOP3_TITLES_SQL = f"""
WITH top AS ({TOP_K_PER_USER_SQL}), cm AS (SELECT DISTINCT * FROM movies)
SELECT t.user_id, cm.title, t.rating FROM top t LEFT JOIN cm ON t.movie_id = cm.movie_id
"""


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent valid rating of every user and movie pair."""
    return ranking.latest_rating_per_pair(inputs.clean_ratings(spark, data_dir))


LATEST_RATING_PER_PAIR_SQL = f"""
WITH {CLEAN_CTES}
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM clean_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL) WHERE rn = 1
"""


def repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie pairs rated more than once."""
    return activity.repeat_ratings(inputs.clean_ratings(spark, data_dir))


REPEAT_RATINGS_SQL = f"""
WITH {CLEAN_CTES}
SELECT user_id, movie_id, count(*) AS n_ratings, min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM clean_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id HAVING count(*) >= 2
"""
