"""Recommending unseen movies from a global movie score.

For a user who rated |S| movies, the ten best unseen movies lie among the
first 10 + |S| movies of the global ranking.  Each user is therefore
expanded to the ranks 1..10+|S| (never beyond the number of movies), the
ranks are joined to their movies, the user's own movies are removed with an
anti join, and a per-user top 10 keeps the best remaining ranks.  The work
is linear in users plus rated pairs and needs no cap on candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.ranking import top_k_per_group
from reelstats.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], col: str = "rank") -> DataFrame:
    """Number rows 1..N in ``order`` without moving them to one task.

    Rows are range-partitioned and sorted within each partition.
    ``monotonically_increasing_id`` holds the partition index in its upper
    bits and the row's position within the partition in its lower 33 bits,
    so the position needs no further shuffle.  A table of per-partition
    counts (one row per partition) gives each partition its offset.
    """
    checkpoint_root(df.sparkSession)
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id().cast("long")
    local = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", part)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part"), 33) + 1)
        # Counts and rows must come from the same partitions, so these are made once.
        .checkpoint()
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long")
    )
    return numbered.drop("_part", "_local", "_offset")


def popularity_scores(train: DataFrame, half_life_days: float | None = None) -> DataFrame:
    """``movie_id, score``: training ratings per movie, optionally weighted
    by recency with the given half-life before the latest training time."""
    if half_life_days is None:
        weight = F.lit(1.0)
    else:
        latest = train.agg(F.max("rated_at")).scalar()
        age_days = (latest - F.col("rated_at")) / F.lit(86400.0)
        weight = F.pow(F.lit(0.5), age_days / F.lit(half_life_days))
    return train.groupBy("movie_id").agg(F.sum(weight).alias("score"))


def recommend_unseen(train: DataFrame, scores: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, position, movie_id``: each training user's k best-scored
    movies that the user has not rated in ``train``."""
    ranked = global_row_number(
        scores.select("movie_id", "score"), [F.col("score").desc(), F.col("movie_id").asc()], "rank"
    )
    n_movies = scores.count()
    seen = train.select("user_id", "movie_id").distinct()
    reach = seen.groupBy("user_id").agg(F.least(F.count(F.lit(1)) + F.lit(k), F.lit(n_movies)).alias("_reach"))
    candidates = reach.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_reach"))).alias("rank"))
    # Every rank has a movie. As a left join it lets Spark choose between broadcasting the ranked
    # movies and sorting both sides, but never broadcast the candidates, whose size before they are
    # exploded says little.
    joined = candidates.join(ranked.select("rank", "movie_id"), "rank", "left")
    unseen = joined.join(seen, ["user_id", "movie_id"], "left_anti")
    top = top_k_per_group(unseen, ["user_id"], (F.col("rank").asc(),), k, rank_col="position")
    return top.select("user_id", F.col("position").cast("int"), "movie_id")
