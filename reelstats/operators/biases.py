"""Regularised bias model: rating ~ mu + b_user + b_movie.

The biases minimise
    sum over rows (rating - mu - b_u - b_i)^2 + reg * (sum b_u^2 + sum b_i^2)
with mu the mean rating. For given movie biases the best user biases are
    b_u = (sum over u's rows of (r - mu - b_i)) / (n_u + reg),
so they are put into the equations of the movies. What remains is a symmetric
positive definite system over the movies alone, which conjugate gradients
solve. Every vector is a DataFrame with one row per movie; a product with the
matrix goes from movies to users and back over the (user, movie) pair counts.
Only three scalars per iteration reach the driver.

The system's smallest eigenvalue is at least ``reg``, so the error is at most
||residual|| / reg. Iterating until the residual norm is below ``tol * reg``
bounds the error of every bias by ``tol``.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root

log = logging.getLogger(__name__)


def pair_counts(rows: DataFrame, mu: float) -> DataFrame:
    """``user_id, movie_id, c, g``: rows per pair and their summed (r - mu)."""
    return rows.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).cast("double").alias("c"),
        F.sum(F.col("rating") - F.lit(mu)).alias("g"),
    )


def _through_users(pairs: DataFrame, movies: DataFrame, column: str, reg: float) -> DataFrame:
    """``movie_id, back``: a movie vector brought to the users' biases and back to the movies."""
    users = pairs.join(movies.select("movie_id", column), "movie_id").groupBy("user_id")
    users = users.agg((F.sum(F.col("c") * F.col(column)) / (F.sum("c") + reg)).alias("b"))
    return pairs.join(users, "user_id").groupBy("movie_id").agg(F.sum(F.col("c") * F.col("b")).alias("back"))


def fit_biases(clean: DataFrame, reg: float = 10.0, tol: float = 1e-7, max_iter: int = 1000) -> DataFrame:
    """``kind ('user' or 'movie'), id, bias, mu`` for clean rows with both ids.

    Raises if the solver has not reached ``tol`` after ``max_iter`` steps
    rather than returning an inexact answer.
    """
    spark = clean.sparkSession
    checkpoint_root(spark)
    rows = clean.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    mu = rows.agg(F.avg("rating")).first()[0]
    if mu is None:
        return spark.createDataFrame([], "kind string, id bigint, bias double, mu double")
    pairs = pair_counts(rows, mu).checkpoint()
    offsets = pairs.groupBy("user_id").agg((F.sum("g") / (F.sum("c") + reg)).alias("b"))
    movies = pairs.join(offsets, "user_id").groupBy("movie_id").agg(
        (F.sum("c") + reg).alias("d"), F.sum(F.col("g") - F.col("c") * F.col("b")).alias("r")
    )
    # x = 0, so the residual r is the right-hand side. z is r divided by the diagonal d, p and s
    # are the direction and its product with the matrix, and w that of z.
    v = movies.select("movie_id", "d", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("d")).alias("z"), F.lit(0.0).alias("p"), F.lit(0.0).alias("s"))
    rz_before, step = None, None
    for iteration in range(max_iter + 1):
        v = v.join(_through_users(pairs, v, "z", reg), "movie_id").withColumn("w", F.col("d") * F.col("z") - F.col("back")).drop("back").checkpoint()
        r, z, w = F.col("r"), F.col("z"), F.col("w")
        rr, rz, wz = v.agg(F.sum(r * r), F.sum(r * z), F.sum(w * z)).first()
        if math.sqrt(rr) <= tol * reg:
            break
        turn = 0.0 if rz_before is None else rz / rz_before
        step = rz / (wz - (turn * rz / step if turn else 0.0))
        rz_before = rz
        v = v.select("movie_id", "d", "x", "r", (z + turn * F.col("p")).alias("p"), (w + turn * F.col("s")).alias("s"))
        v = v.select("movie_id", "d", (F.col("x") + step * F.col("p")).alias("x"), (r - step * F.col("s")).alias("r"), "p", "s")
        v = v.withColumn("z", r / F.col("d"))
    else:
        raise RuntimeError(f"bias solver did not converge: residual {math.sqrt(rr):.3g}")
    log.info("bias solver converged after %d iterations (residual %.3g)", iteration, math.sqrt(rr))
    found = v.select("movie_id", F.col("x").alias("bias"))
    users = pairs.join(found, "movie_id").groupBy("user_id")
    users = users.agg((F.sum(F.col("g") - F.col("c") * F.col("bias")) / (F.sum("c") + reg)).alias("bias"))
    both = users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "bias").unionByName(
        found.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "bias")
    )
    return both.withColumn("mu", F.lit(float(mu))).checkpoint()


def predict(rows: DataFrame, biases: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Add ``prediction = mu + b_u + b_i`` (clipped to the star range) to
    rows whose user and movie both have a bias."""
    users = biases.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("bias").alias("_bu"), "mu")
    movies = biases.where(F.col("kind") == "movie").select(F.col("id").alias("movie_id"), F.col("bias").alias("_bi"))
    raw = F.col("mu") + F.col("_bu") + F.col("_bi")
    clipped = F.least(F.greatest(raw, F.lit(low)), F.lit(high))
    return rows.join(users, "user_id").join(movies, "movie_id").select(*rows.columns, clipped.alias("prediction"))
