"""Demographic reports: user distributions, mean ratings and preferences by
age group, gender and occupation.

Mean ratings per segment do not need every rating joined to its user.
Ratings are first reduced to per-user sums (count and rating total, partial
aggregation before the shuffle, so a hot user is one partial row per task);
those user-sized rows are joined to the users table and rolled up.  The
mean of the joined rows is then ``sum / count``, exactly as if each rating
row had been joined.  Reports that group by movie as well do join every
rating; that join shuffles on user_id and relies on adaptive execution for
skewed users and for broadcasting a small users table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.ranking import top_k_per_group

DIMENSIONS = ("age", "gender", "occupation")


def with_users(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Each clean rating paired with every users row of its user_id (inner)."""
    return clean.join(users, "user_id", "inner").select(
        "user_id", "movie_id", "rating", "rated_at", "gender", "age", "occupation", "zip_code"
    )


def user_sums(clean: DataFrame) -> DataFrame:
    """``user_id, _n, _s``: count and total of ratings per non-null user."""
    return (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    )


def _users_with_sums(clean: DataFrame, users: DataFrame) -> DataFrame:
    return user_sums(clean).join(users, "user_id", "inner")


def distribution(users: DataFrame, dim: str) -> DataFrame:
    """``<dim>, n_users``: users rows per value, ascending."""
    return users.groupBy(dim).agg(F.count(F.lit(1)).alias("n_users")).orderBy(F.col(dim).asc_nulls_first())


def _long(df: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    """Stack one row per dimension: ``dimension, segment`` plus other columns."""
    pairs = ", ".join(f"'{d}', CAST(`{d}` AS STRING)" for d in dims)
    rest = [c for c in df.columns if c not in dims]
    return df.select(*rest, F.expr(f"stack({len(dims)}, {pairs}) AS (dimension, segment)"))


def demographic_summary(users: DataFrame, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """``dimension, segment, n_users``: all distributions in one pass."""
    return (
        _long(users.select(*dims), dims)
        .groupBy("dimension", "segment")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def mean_rating(clean: DataFrame, users: DataFrame, dim: str) -> DataFrame:
    """``<dim>, avg_rating`` over ratings joined to users, each rating row
    weighing equally; ascending by the dimension."""
    rolled = _users_with_sums(clean, users).groupBy(dim).agg((F.sum("_s") / F.sum("_n")).alias("avg_rating"))
    return rolled.orderBy(F.col(dim).asc_nulls_first())


def avg_rating_summary(clean: DataFrame, users: DataFrame, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """``dimension, segment, n_ratings, avg_rating`` for every dimension."""
    return summarize_user_sums(user_sums(clean), users, dims)


def summarize_user_sums(sums: DataFrame, users: DataFrame, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """``avg_rating_summary`` from per-user ``user_id, _n, _s`` rows."""
    joined = sums.join(users, "user_id", "inner").select("_n", "_s", *dims)
    return (
        _long(joined, dims)
        .groupBy("dimension", "segment")
        .agg(F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("avg_rating"))
    )


def avg_rating_cube(clean: DataFrame, users: DataFrame, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Mean rating for every combination of the dimensions, with subtotals.

    ``rolled_up`` is ``grouping_id()``: bit 4 for the first dimension left
    out, 2 for the second, 1 for the third.
    """
    joined = _users_with_sums(clean, users)
    return joined.cube(*dims).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("_n").alias("n_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
    ).select(*dims, "rolled_up", "n_ratings", "avg_rating")


def preferences(rated: DataFrame, movies: DataFrame, dim: str) -> DataFrame:
    """``movie_id, <dim>, avg_rating, title, genres``: the mean rating of every
    movie in every segment, with every catalogue row of the movie (null
    title and genres for unknown movies), sorted by segment, then mean
    descending, then movie id.  ``rated`` is ratings joined to users."""
    means = rated.groupBy(dim, "movie_id").agg(F.avg("rating").alias("avg_rating"))
    joined = means.join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
    return joined.select("movie_id", dim, "avg_rating", "title", "genres").orderBy(
        F.col(dim).asc_nulls_first(), F.col("avg_rating").desc(), F.col("movie_id").asc_nulls_first()
    )


def top_movies_by_segment(rated: DataFrame, dim: str = "age", k: int = 10) -> DataFrame:
    """``<dim>, position, movie_id, avg_rating, n_ratings``: the k best-rated
    movies of each segment (no minimum support)."""
    means = rated.groupBy(dim, "movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings")
    )
    order = (F.col("avg_rating").desc(), F.col("movie_id").asc_nulls_first())
    top = top_k_per_group(means, [dim], order, k, rank_col="position")
    return top.select(dim, F.col("position").cast("int"), "movie_id", "avg_rating", "n_ratings")


def genre_preferences(rated: DataFrame, genres: DataFrame, dim: str = "age") -> DataFrame:
    """``<dim>, genre, n_ratings, avg_rating``: each rating counts once per
    genre of its movie.  Ratings are summed per (segment, movie) before the
    genre fan-out, so the fan-out multiplies segment-movie rows only."""
    per_movie = rated.groupBy(dim, "movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    return (
        per_movie.join(genres, "movie_id")
        .groupBy(dim, "genre")
        .agg(F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("avg_rating"))
    )


def gender_rating_gap(rated: DataFrame, women: str = "F", men: str = "M") -> DataFrame:
    """``movie_id, n_f, avg_f, n_m, avg_m, gap`` for movies rated by both."""
    g = F.col("gender")
    by_movie = (
        rated.where(g.isin(women, men) & F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count_if(g == women).alias("n_f"),
            F.sum(F.when(g == women, F.col("rating"))).alias("_sf"),
            F.count_if(g == men).alias("n_m"),
            F.sum(F.when(g == men, F.col("rating"))).alias("_sm"),
        )
        .where((F.col("n_f") > 0) & (F.col("n_m") > 0))
    )
    avg_f = F.col("_sf") / F.col("n_f")
    avg_m = F.col("_sm") / F.col("n_m")
    return by_movie.select("movie_id", "n_f", avg_f.alias("avg_f"), "n_m", avg_m.alias("avg_m"), (avg_f - avg_m).alias("gap"))


def distinct_raters_by_segment(clean: DataFrame, users: DataFrame, dim: str = "age") -> DataFrame:
    """``<dim>, n_users, n_movies, n_ratings`` behind each segment's ratings.

    Ratings are reduced to one row for each user and movie, which all three
    counts come from.
    """
    pairs = clean.where(F.col("user_id").isNotNull()).groupBy("user_id", "movie_id").agg(F.count("*").alias("_n"))
    versions = users.groupBy("user_id", dim).agg(F.count("*").alias("_versions"))
    return (
        pairs.join(versions, "user_id")
        .groupBy(dim)
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.sum(F.col("_n") * F.col("_versions")).alias("n_ratings"),
        )
    )
