"""Per-movie statistics and catalogue reports.

Ratings are aggregated before any join with the catalogue: the aggregate
shrinks the fact table to one row per movie with map-side partial
aggregation (so a hot movie costs one partial row per task), and the join
that follows is between two dimension-sized tables, which adaptive
execution turns into a broadcast when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import genre_pieces, is_real_genre, normalise_genre, release_year, valid_rating
from reelstats.operators.ranking import dense_rank_desc


def rating_stats(clean: DataFrame) -> DataFrame:
    """``movie_id, max_rating, min_rating, avg_rating`` over clean ratings;
    a null movie_id forms its own group."""
    return clean.groupBy("movie_id").agg(
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
        F.avg("rating").alias("avg_rating"),
    )


def with_rating_stats(movies: DataFrame, stats: DataFrame) -> DataFrame:
    """Every catalogue row with its movie's statistics; unrated movies get
    0, 0 and 0.0.  Statistics of unknown movies are dropped."""
    joined = movies.join(stats, "movie_id", "left")
    return joined.select(
        "movie_id",
        "title",
        "genres",
        F.coalesce("max_rating", F.lit(0)).cast("int").alias("max_rating"),
        F.coalesce("min_rating", F.lit(0)).cast("int").alias("min_rating"),
        F.coalesce("avg_rating", F.lit(0.0)).cast("double").alias("avg_rating"),
    )


def rated_movie_ids(ratings: DataFrame) -> DataFrame:
    """Distinct movie ids that have at least one valid rating.  The
    ``distinct`` pre-aggregates map-side, so a hot movie id does not skew
    the anti joins that use this set."""
    return ratings.where(valid_rating("rating") & F.col("movie_id").isNotNull()).select("movie_id").distinct()


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct catalogue movie ids without any valid rating."""
    return movies.select("movie_id").distinct().join(rated_movie_ids(ratings), "movie_id", "left_anti")


def unrated_count(clean_movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``n_unrated``: clean catalogue rows whose movie has no valid rating."""
    unrated = clean_movies.select("movie_id").join(rated_movie_ids(ratings), "movie_id", "left_anti")
    return unrated.agg(F.count(F.lit(1)).alias("n_unrated"))


def rating_distribution(clean: DataFrame) -> DataFrame:
    """``movie_id, rating, n_ratings``: the star histogram of every movie."""
    return clean.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def ratings_and_raters(clean: DataFrame) -> DataFrame:
    """``movie_id, n_ratings, n_users`` for non-null movie ids.

    Two-level aggregation instead of ``count_distinct``: first per
    (movie, user), then per movie.  Both levels aggregate partially before
    their shuffle, so neither a hot movie nor a hot user lands in one task.
    """
    pairs = (
        clean.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return pairs.groupBy("movie_id").agg(
        F.sum("_n").alias("n_ratings"),
        F.count("user_id").alias("n_users"),
    )


def movie_popularity_rank(clean: DataFrame) -> DataFrame:
    """``movie_id, n_ratings, n_users, popularity_rank`` (dense, by count)."""
    counts = ratings_and_raters(clean)
    return dense_rank_desc(counts, "n_ratings", "popularity_rank").select(
        "movie_id", "n_ratings", "n_users", "popularity_rank"
    )


def unknown_movie_ids(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, n_ratings, n_users`` for rated ids missing from the catalogue."""
    known = movies.select("movie_id").distinct()
    return ratings_and_raters(clean).join(known, "movie_id", "left_anti")


def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: one row per movie and normalised genre name
    (trimmed, lower-cased; empty pieces and the "no genres" marker dropped)."""
    pieces = movies.select("movie_id", F.explode(genre_pieces("genres")).alias("_piece"))
    named = pieces.select("movie_id", normalise_genre("_piece").alias("genre"))
    return named.where(is_real_genre("genre")).distinct()


def _per_movie_sums(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    )


def _rollup_movies(per_movie: DataFrame, label: DataFrame, key: str) -> DataFrame:
    # label pairs are distinct per (movie_id, key), so counting rows counts movies
    joined = per_movie.join(label, "movie_id")
    return joined.groupBy(key).agg(
        F.count("movie_id").alias("n_movies"),
        F.sum("_n").alias("n_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
    )


def avg_rating_by_genre(clean: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre, n_movies, n_ratings, avg_rating``; a rating counts once per
    genre of its movie.  Ratings are reduced to per-movie sums first, so the
    genre fan-out multiplies catalogue rows, not ratings."""
    return _rollup_movies(_per_movie_sums(clean), genres, "genre")


def movie_release_years(movies: DataFrame) -> DataFrame:
    """Distinct ``movie_id, release_year`` pairs for titles ending in (dddd)."""
    return (
        movies.select("movie_id", release_year("title").alias("release_year"))
        .where(F.col("release_year").isNotNull())
        .distinct()
    )


def avg_rating_by_release_year(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """``release_year, n_movies, n_ratings, avg_rating`` of rated movies."""
    return _rollup_movies(_per_movie_sums(clean), movie_release_years(movies), "release_year")
