"""Taste profiles: a few learned numbers for every user and movie.

What a user's and a movie's offsets leave of each rating is explained by the
product of their factors. Factors of users and movies are fitted in turn by
ridge regression. The sums that each regression needs are plain aggregations
over the ratings, combined before the shuffle, so that a user or movie with a
large share of all ratings costs no more than one row for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root

FACTORS = 10

#: Weight of the regressions' penalty, and how often both sides are fitted.
PENALTY = 12.0
ROUNDS = 3


def _first_factors(ids: DataFrame, key: str) -> DataFrame:
    """Factors between -0.5 and 0.5 that depend on the id alone."""
    numbers = [F.xxhash64(key, F.lit(i)) / F.lit(2.0**64) for i in range(FACTORS)]
    return ids.select(key, F.array(*numbers).alias("factors"))


def _fit_factors(residuals: DataFrame, known: DataFrame, by: str, key: str) -> DataFrame:
    """Factors of every ``key`` that best explain its residuals, given the factors of every ``by``."""
    x = [F.col("factors")[i] for i in range(FACTORS)]
    squares = [F.sum(F.col("n") * x[i] * x[j]) for i in range(FACTORS) for j in range(i, FACTORS)]
    products = [F.sum(F.col("residual") * x[i]) for i in range(FACTORS)]
    sums = residuals.join(known, by).groupBy(key).agg(F.array(*squares).alias("squares"), F.array(*products).alias("products"))
    upper = np.triu_indices(FACTORS)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.zeros((len(batch), FACTORS, FACTORS))
            matrix[:, upper[0], upper[1]] = matrix[:, upper[1], upper[0]] = np.stack(batch["squares"])
            right = np.stack(batch["products"])[:, :, None]
            yield pd.DataFrame({key: batch[key], "factors": list(np.linalg.solve(matrix + PENALTY * np.eye(FACTORS), right)[:, :, 0])})

    return sums.mapInPandas(solve, f"{key} long, factors array<double>").checkpoint()


def taste_profiles(train: DataFrame, biases: DataFrame) -> DataFrame:
    """``kind, id, base, factors`` of every user and movie in ``train``.

    ``biases`` is the result of ``fit_biases`` over the same ratings. A user's
    base plus a movie's base plus the sum of the products of their factors
    predicts the user's rating of the movie.
    """
    checkpoint_root(train.sparkSession)
    offsets = {kind: biases.where(F.col("kind") == kind) for kind in ("user", "movie")}
    users = offsets["user"].select(F.col("id").alias("user_id"), (F.col("mu") + F.col("bias")).alias("user_base"))
    movies = offsets["movie"].select(F.col("id").alias("movie_id"), F.col("bias").alias("movie_base"))
    pairs = train.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    residual = F.col("stars") - F.col("n") * (F.col("user_base") + F.col("movie_base"))
    residuals = pairs.join(users, "user_id").join(movies, "movie_id").select("user_id", "movie_id", "n", residual.alias("residual")).checkpoint()
    of_movies = _first_factors(movies, "movie_id")
    for _ in range(ROUNDS):
        of_users = _fit_factors(residuals, of_movies, "movie_id", "user_id")
        of_movies = _fit_factors(residuals, of_users, "user_id", "movie_id")
    return (
        users.join(of_users, "user_id")
        .select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("user_base").alias("base"), "factors")
        .unionByName(
            movies.join(of_movies, "movie_id").select(
                F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), F.col("movie_base").alias("base"), "factors"
            )
        )
    )


def predict(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` for their user and movie; rows without a profile of both are left out."""
    sides = [
        profiles.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"), F.col("base").alias(f"_{kind}"), F.col("factors").alias(f"_{kind}_factors"))
        for kind in ("user", "movie")
    ]
    product = F.aggregate(F.zip_with("_user_factors", "_movie_factors", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    joined = rows.join(sides[0], "user_id").join(sides[1], "movie_id")
    return joined.select(*rows.columns, (F.col("_user") + F.col("_movie") + product).alias("prediction"))


def taste_groups(profiles: DataFrame, groups: int = 8) -> DataFrame:
    """``user_id, taste_group``: users divided into at most ``groups`` groups, numbered from 1, by their factors."""
    users = profiles.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), array_to_vector("factors").alias("features"))
    users = users.checkpoint()
    if users.isEmpty():
        return users.select("user_id", F.lit(1).alias("taste_group"))
    model = KMeans(k=groups, seed=1, maxIter=30).fit(users)
    return model.transform(users).select("user_id", (F.col("prediction") + 1).alias("taste_group"))
