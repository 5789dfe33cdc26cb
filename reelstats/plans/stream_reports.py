"""Streaming jobs run over the tables of a folder until all rows are in.

Each job streams the table's files with an ``availableNow`` trigger into a
new working folder, waits for the stream to finish and returns the result
read back from its sink.  The same ``start_*`` functions run continuously
on a growing folder when ``available_now`` is False.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.inputs import CLEAN_CTES
from reelstats.plans.line_reports import VALID_RATING_LINES_SQL
from reelstats.plans.movie_reports import TOP_K_PER_USER_SQL
from reelstats.plans.user_reports import AVG_RATING_SUMMARY_SQL
from reelstats.sources.tables import read_table, stream_path, table_path
from reelstats.session import work_dir
from reelstats.streaming import lines as line_streams
from reelstats.streaming import ratings as rating_streams
from reelstats.streaming.ratings import StreamPaths
from reelstats.streaming.seen import SeenRatings
from reelstats.streaming.snapshots import SnapshotTable


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_streams.read_ratings_stream(spark, stream_path(table_path(data_dir, "ratings")))


def stream_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings ingested as a stream, rejected rows quarantined."""
    paths = StreamPaths(work_dir(spark, "stream_clean_ratings"))
    _wait(rating_streams.start_clean_ratings(_ratings(spark, data_dir), paths))
    return SeenRatings(paths["clean"]).read(spark)


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie statistics maintained over a ratings stream."""
    paths = StreamPaths(work_dir(spark, "stream_movie_stats"))
    _wait(rating_streams.start_movie_stats(_ratings(spark, data_dir), paths))
    return SnapshotTable(paths["movie_stats"]).read(
        spark, "movie_id bigint, n_ratings bigint, max_rating int, min_rating int, avg_rating double"
    )


def stream_ratings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts and means of valid ratings by event time."""
    paths = StreamPaths(work_dir(spark, "stream_ratings_per_day"))
    _wait(rating_streams.start_ratings_per_day(_ratings(spark, data_dir), paths))
    return SnapshotTable(paths["ratings_per_day"]).read(spark, "day date, n_ratings bigint, avg_rating double")


def stream_top3_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three favourite movies maintained over a ratings stream."""
    paths = StreamPaths(work_dir(spark, "stream_top3_per_user"))
    _wait(rating_streams.start_top3_per_user(_ratings(spark, data_dir), paths))
    return rating_streams.favourites_table(paths["top3_per_user"]).read(spark)


def stream_avg_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per age, gender and occupation over a ratings stream."""
    paths = StreamPaths(work_dir(spark, "stream_avg_rating_summary"))
    users = read_table(spark, data_dir, "users")
    _wait(rating_streams.start_avg_rating_summary(_ratings(spark, data_dir), users, paths))
    return SnapshotTable(paths["avg_rating_summary"]).read(
        spark, "dimension string, segment string, n_ratings bigint, avg_rating double"
    )


def stream_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rating lines parsed as a stream; invalid lines quarantined."""
    paths = StreamPaths(work_dir(spark, "stream_rating_lines"))
    lines = line_streams.read_lines_stream(spark, stream_path(table_path(data_dir, "dat_lines")))
    _wait(line_streams.start_rating_lines(lines, paths))
    return spark.read.parquet(paths["ratings"])

STREAM_CLEAN_RATINGS_SQL = "SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5"

STREAM_MOVIE_STATS_SQL = f"""
WITH {CLEAN_CTES}
SELECT movie_id, count(*) AS n_ratings, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
FROM clean_ratings GROUP BY movie_id
"""

STREAM_RATINGS_PER_DAY_SQL = f"""
WITH {CLEAN_CTES}
SELECT CAST(make_timestamp(rated_at * 1000000) AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM clean_ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""

STREAM_TOP3_PER_USER_SQL = TOP_K_PER_USER_SQL

STREAM_AVG_RATING_SUMMARY_SQL = AVG_RATING_SUMMARY_SQL

STREAM_RATING_LINES_SQL = VALID_RATING_LINES_SQL
