"""Model-based reports: bias model, held-out prediction, recommendation.

The held-out split is by time: rows rated before 2004-07-01 UTC train the
model, later rows test it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import biases, recommend, similarity, tastes
from reelstats.plans import inputs
from reelstats.plans.inputs import CLEAN_CTES

# 2004-07-01 00:00:00 UTC in epoch seconds: the train/test boundary.
SPLIT_AT = 1088640000
# Regularisation weight of the bias model.
BIAS_REG = 10.0
# Half-life of the recency weight in the popularity model used for recommendations.
POPULARITY_HALF_LIFE_DAYS = 90.0


def complete_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with a user, a movie and a time: the rows the models use."""
    clean = inputs.clean_ratings(spark, data_dir)
    return clean.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull()
    )


def split_by_time(clean: DataFrame, split_at: int = SPLIT_AT) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows whose user and movie occur in training)."""
    train = clean.where(F.col("rated_at") < split_at)
    later = clean.where(F.col("rated_at") >= split_at)
    users = train.select("user_id").distinct()
    movies = train.select("movie_id").distinct()
    test = later.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi")
    return train, test


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean plus regularised user and movie offsets of the valid ratings."""
    return biases.fit_biases(inputs.clean_ratings(spark, data_dir), reg=BIAS_REG)


def predict_ratings_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the bias model, trained on earlier ratings, for later ones."""
    train, test = split_by_time(complete_clean_ratings(spark, data_dir))
    model = biases.fit_biases(train, reg=BIAS_REG)
    return biases.predict(test, model).select("user_id", "movie_id", "rating", "rated_at", "prediction")


def recommend_top10_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen movies per training user, by recency-weighted training popularity."""
    train, _ = split_by_time(complete_clean_ratings(spark, data_dir))
    return recommend.recommend_unseen(train, recommend.popularity_scores(train, POPULARITY_HALF_LIFE_DAYS), 10)


def taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten taste numbers and a base for every user and movie, learned on earlier ratings."""
    train, _ = split_by_time(complete_clean_ratings(spark, data_dir))
    return tastes.taste_profiles(train, biases.fit_biases(train, reg=BIAS_REG))


def taste_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user of earlier ratings in one of eight groups of like taste."""
    return tastes.taste_groups(taste_profiles(spark, data_dir))


def item_similarity_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, the ten that the users who rated both rate most alike."""
    return similarity.similar_movies(inputs.clean_ratings(spark, data_dir))


ITEM_SIMILARITY_TOP_K_SQL = f"""
WITH {CLEAN_CTES},
latest AS (SELECT user_id, movie_id, rating::DOUBLE AS rating FROM clean_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
sums AS (SELECT l.movie_id, r.movie_id AS similar_movie_id, count(*) AS n, sum(l.rating) AS x, sum(r.rating) AS y,
                sum(l.rating * l.rating) AS xx, sum(r.rating * r.rating) AS yy, sum(l.rating * r.rating) AS xy
         FROM latest l JOIN latest r ON l.user_id = r.user_id AND l.movie_id <> r.movie_id GROUP BY ALL),
scored AS (SELECT movie_id, similar_movie_id, n AS n_common,
                  (n * xy - x * y) * (n / (n + 50.0::DOUBLE)) / (sqrt(n * xx - x * x) * sqrt(n * yy - y * y)) AS similarity
           FROM sums WHERE n * xx > x * x AND n * yy > y * y)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, n_common DESC, similar_movie_id) AS rank,
       similar_movie_id, n_common, similarity
FROM scored WHERE similarity > 0 QUALIFY rank <= 10
"""
