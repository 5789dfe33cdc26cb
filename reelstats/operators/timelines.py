"""What came before each rating of a movie or user, however many ratings that has.

A window over a key puts all rows of the key in one task. Here the distinct
times of all keys are numbered in one order and cut into stretches of equal
length. Windows run over the part of a key that lies in one stretch, and over
one summary row for each such part, which carries totals from stretch to
stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.recommend import global_row_number

#: Distinct times of all keys together in a stretch.
STRETCH = 200_000


def _in_stretches(times: DataFrame, key: str, length: int) -> DataFrame:
    """Add ``_stretch`` to rows that are distinct in ``key`` and ``rated_at``."""
    numbered = global_row_number(times, [F.col(key).asc(), F.col("rated_at").asc()], "_number")
    return numbered.withColumn("_stretch", F.floor((F.col("_number") - 1) / length)).drop("_number")


def _over(key: str, last: int) -> tuple:
    """Windows over a key's part of a stretch and over its stretches, up to the row ``last`` places from the current."""
    inside = Window.partitionBy(key, "_stretch").orderBy("rated_at").rowsBetween(Window.unboundedPreceding, last)
    return inside, Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)


def movie_standing(clean: DataFrame, length: int = STRETCH) -> DataFrame:
    """Every clean rating of a movie at a known time, with ``n_before`` and ``avg_before``.

    These count the movie's ratings from earlier seconds and give their mean,
    null if there are none.
    """
    rows = clean.where(F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull())
    seconds = rows.groupBy("movie_id", "rated_at").agg(F.count("*").alias("_n"), F.sum("rating").alias("_s"))
    placed = _in_stretches(seconds, "movie_id", length)
    inside, earlier = _over("movie_id", -1)
    parts = placed.groupBy("movie_id", "_stretch").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    carried = parts.select("movie_id", "_stretch", F.sum("_n").over(earlier).alias("_cn"), F.sum("_s").over(earlier).alias("_cs"))

    def total(own: str, before: str) -> Column:
        return F.coalesce(F.sum(own).over(inside), F.lit(0)) + F.coalesce(F.col(before), F.lit(0))

    standing = placed.join(carried, ["movie_id", "_stretch"]).select(
        "movie_id", "rated_at", total("_n", "_cn").alias("n_before"), total("_s", "_cs").alias("_sum")
    )
    mean = F.when(F.col("n_before") > 0, F.col("_sum") / F.col("n_before"))
    return rows.join(standing, ["movie_id", "rated_at"]).select(*clean.columns, "n_before", mean.alias("avg_before"))


def rating_sessions(clean: DataFrame, longest_break: int = 1800, length: int = STRETCH) -> DataFrame:
    """``user_id, started_at, ended_at, n_ratings, n_movies, avg_rating`` of each user's sessions.

    A session goes on until the user doesn't rate for more than
    ``longest_break`` seconds. Ratings without a user or time are left out.
    """
    rows = clean.where(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
    rated = rows.groupBy("user_id", "rated_at", "movie_id").agg(F.count("*").alias("_n"), F.sum("rating").alias("_s"))
    placed = _in_stretches(rows.select("user_id", "rated_at").distinct(), "user_id", length)
    inside, earlier = _over("user_id", -1)
    ends = placed.groupBy("user_id", "_stretch").agg(F.max("rated_at").alias("_end"))
    ends = ends.select("user_id", "_stretch", F.max("_end").over(earlier).alias("_end"))
    previous = F.coalesce(F.max("rated_at").over(inside), F.col("_end"))
    # Any two 64-bit times have a difference, but not always a 64-bit one.
    pause = F.col("rated_at").cast("decimal(20,0)") - previous.cast("decimal(20,0)")
    starts = placed.join(ends, ["user_id", "_stretch"]).withColumn(
        "_start", F.when(F.coalesce(pause > longest_break, F.lit(True)), F.col("rated_at"))
    )
    open_before = starts.groupBy("user_id", "_stretch").agg(F.max("_start").alias("_open"))
    open_before = open_before.select("user_id", "_stretch", F.max("_open").over(earlier).alias("_open"))
    inside, _ = _over("user_id", 0)
    sessions = starts.drop("_end").join(open_before, ["user_id", "_stretch"]).select(
        "user_id", "rated_at", F.coalesce(F.max("_start").over(inside), F.col("_open")).alias("started_at")
    )
    movies = rated.join(sessions, ["user_id", "rated_at"]).groupBy("user_id", "started_at", "movie_id")
    movies = movies.agg(F.max("rated_at").alias("_end"), F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    return movies.groupBy("user_id", "started_at").agg(
        F.max("_end").alias("ended_at"),
        F.sum("_n").alias("n_ratings"),
        F.count("movie_id").alias("n_movies"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
    )


# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
_FIRST_SECOND, _LAST_SECOND = -62135596800, 253402300799


def rater_retention(clean: DataFrame) -> DataFrame:
    """``cohort, months_later, n_users, n_active, retention``: who still rates some months after their first.

    A cohort is the month ('YYYY-MM', UTC) of a user's first rating. Ratings
    without a user or with a time outside the years 1 to 9999 are left out.
    """
    rows = clean.where(F.col("user_id").isNotNull() & F.col("rated_at").between(_FIRST_SECOND, _LAST_SECOND))
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    active = rows.select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("_month")).distinct()
    first = active.groupBy("user_id").agg(F.min("_month").alias("_first"))
    counts = active.join(first, "user_id").groupBy("_first", (F.col("_month") - F.col("_first")).alias("months_later"))
    counts = counts.agg(F.count("*").alias("n_active"))
    sizes = first.groupBy("_first").agg(F.count("*").alias("n_users"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1)
    return counts.join(sizes, "_first").select(
        cohort.alias("cohort"), "months_later", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("retention")
    )
