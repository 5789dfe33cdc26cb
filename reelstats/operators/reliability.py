"""Movie scores and rater weights that depend on each other.

A movie's score is a weighted mean of its ratings, and a rater weighs the more
the closer their ratings come to the scores. Both are computed in turn. Only
the two vectors change from round to round; ratings are reduced to one row for
each user and movie beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root

#: Ratings at the global mean that every movie, and deviations of one star that every rater,
#: starts with.
PRIOR = 10.0

#: Rounds between two checkpoints, which keep plans short and survive lost executors.
CHECKPOINT_EVERY = 4


def rater_reliability(clean: DataFrame, rounds: int = 20) -> DataFrame:
    """``kind, id, n_ratings, value``: the score of every movie and the weight of every user after some rounds.

    Ratings without a user or movie are left out.
    """
    checkpoint_root(clean.sparkSession)
    rows = clean.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    pairs = (
        rows.groupBy("user_id", "movie_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("q"))
        .checkpoint()
    )
    mean = F.lit(pairs.agg(F.sum("s") / F.sum("n")).first()[0])
    weights = pairs.groupBy("user_id").agg(F.sum("n").alias("n_ratings")).withColumn("weight", F.lit(1.0))
    scores = None
    for done in range(1, rounds + 1):
        w = F.col("weight")
        scores = (
            pairs.join(weights.select("user_id", "weight"), "user_id")
            .groupBy("movie_id")
            .agg(F.sum("n").alias("n_ratings"), ((PRIOR * mean + F.sum(w * F.col("s"))) / (PRIOR + F.sum(w * F.col("n")))).alias("score"))
        )
        if done == rounds:
            scores = scores.checkpoint()
        score = F.col("score")
        deviation = F.sum(F.col("q") - 2 * score * F.col("s") + score * score * F.col("n"))
        weights = (
            pairs.join(scores.select("movie_id", "score"), "movie_id")
            .groupBy("user_id")
            .agg(F.sum("n").alias("n_ratings"), ((PRIOR + F.sum("n")) / (PRIOR + deviation)).alias("weight"))
        )
        if done % CHECKPOINT_EVERY == 0 and done < rounds:
            weights = weights.checkpoint()
    movies = scores.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "n_ratings", F.col("score").alias("value"))
    return movies.unionByName(weights.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n_ratings", F.col("weight").alias("value")))
