"""The batch job's five datasets kept up to date: new deliveries come in, inactive users go.

The cleaned movies, users and ratings are published together with the
statistics and favourites that follow from them (see ``sources.published``):
readers see the datasets of one complete run, also after a run has stopped
half way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import changes
from reelstats.plans import inputs
from reelstats.plans.batch_job import DATASETS, analysed, profile_and_clean
from reelstats.plans.inputs import CLEAN_CTES
from reelstats.plans.movie_reports import MOVIES_WITH_STATS_SQL, TOP3_TITLES_SQL
from reelstats.plans.writes import write_datasets
from reelstats.schemas import MOVIES, RATINGS, USERS
from reelstats.session import work_dir
from reelstats.sources.delimited import parse_delivered_lines
from reelstats.sources.published import PublishedFolder
from reelstats.sources.tables import read_table

# 2004-01-01 00:00:00 UTC in epoch seconds: who has not rated since then is inactive.
INACTIVE_BEFORE = 1072915200


def publish(spark: SparkSession, folder: PublishedFolder, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish cleaned movies, users and ratings with what follows from them.

    Returns ``dataset, n_before, n_added, n_removed, n_after`` against the
    datasets that were current.
    """
    before, waiting = folder.current(spark), folder.waiting(spark)
    paths = write_datasets(tables, waiting)
    paths |= write_datasets(analysed(spark.read.parquet(paths["movies"]), spark.read.parquet(paths["ratings"])), waiting)
    report = []
    for name in DATASETS:
        after = spark.read.parquet(paths[name])
        old = spark.read.parquet(os.path.join(before, name)) if before else after.limit(0)
        report.append((name, *changes.row_changes(old, after).first()))
    folder.switch(spark)
    return spark.createDataFrame(report, "dataset string, n_before bigint, n_added bigint, n_removed bigint, n_after bigint")


def deliver(spark: SparkSession, folder: PublishedFolder, movies: DataFrame, users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Apply parsed tables of a new delivery to the published datasets and report as ``publish`` does.

    Delivered movies and users replace all stored rows of their id; delivered
    ratings join the stored ones, each distinct row once. Applying a delivery
    again changes nothing.
    """
    _, new = profile_and_clean(spark, {"movies": movies, "users": users, "ratings": ratings})
    return publish(
        spark,
        folder,
        {
            "movies": changes.replace_by_key(folder.read(spark, "movies"), new["movies"], "movie_id"),
            "users": changes.replace_by_key(folder.read(spark, "users"), new["users"], "user_id"),
            "ratings": folder.read(spark, "ratings").unionByName(new["ratings"]).distinct(),
        },
    )


def erase_users(spark: SparkSession, folder: PublishedFolder, inactive_before: int) -> DataFrame:
    """Erase users whose ratings all date from before ``inactive_before``, and report as ``publish`` does.

    Users who never rated stay, and so do those with a rating of unknown
    time. The folder that held the old datasets is written over as well, so no
    file keeps a row of an erased user.
    """
    ratings, users = folder.read(spark, "ratings"), folder.read(spark, "users")
    last = ratings.where(F.col("user_id").isNotNull()).groupBy("user_id")
    last = last.agg(F.max("rated_at").alias("last"), F.count_if(F.col("rated_at").isNull()).alias("undated"))
    erased = last.where((F.col("last") < inactive_before) & (F.col("undated") == 0)).select("user_id")
    report = publish(
        spark,
        folder,
        {
            "movies": folder.read(spark, "movies"),
            "users": changes.without_keys(users, erased, "user_id"),
            "ratings": changes.without_keys(ratings, erased, "user_id"),
        },
    )
    write_datasets({name: folder.read(spark, name) for name in DATASETS}, folder.waiting(spark))
    return report


def _published(spark: SparkSession, data_dir: str, job: str) -> PublishedFolder:
    """The tables of ``data_dir``, cleaned and published in a new working folder."""
    folder = PublishedFolder(work_dir(spark, job))
    tables = {"movies": inputs.clean_movies, "users": inputs.clean_users, "ratings": inputs.clean_ratings}
    publish(spark, folder, {name: table(spark, data_dir) for name, table in tables.items()})
    return folder


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the delivered lines change in the five published datasets."""
    lines = read_table(spark, data_dir, "dat_lines")
    parsed = [parse_delivered_lines(lines, schema, name) for schema, name in ((MOVIES, "movies"), (USERS, "users"), (RATINGS, "ratings"))]
    return deliver(spark, _published(spark, data_dir, "apply_delivery"), *parsed)


def erase_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes in the five published datasets when users who stopped rating before 2004 are erased."""
    return erase_users(spark, _published(spark, data_dir, "erase_inactive_users"), INACTIVE_BEFORE)


def _changes_sql(dataset: str, old: str, new: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, (SELECT count(*) FROM ({old})) AS n_before,
       (SELECT count(*) FROM (({new}) EXCEPT ALL ({old}))) AS n_added,
       (SELECT count(*) FROM (({old}) EXCEPT ALL ({new}))) AS n_removed, (SELECT count(*) FROM ({new})) AS n_after
"""


def _over_kept(sql: str) -> str:
    return f"WITH ratings AS (SELECT * FROM kept_ratings) SELECT * FROM ({sql})"


ERASE_INACTIVE_USERS_SQL = f"""
WITH {CLEAN_CTES},
erased AS (SELECT user_id FROM clean_ratings WHERE user_id IS NOT NULL GROUP BY user_id
           HAVING max(rated_at) < {INACTIVE_BEFORE} AND count(*) = count(rated_at)),
kept_ratings AS (SELECT * FROM clean_ratings r WHERE NOT EXISTS (SELECT 1 FROM erased e WHERE e.user_id = r.user_id)),
kept_users AS (SELECT * FROM clean_users u WHERE NOT EXISTS (SELECT 1 FROM erased e WHERE e.user_id = u.user_id))
{" UNION ALL ".join([
    _changes_sql("movies", "SELECT * FROM clean_movies", "SELECT * FROM clean_movies"),
    _changes_sql("ratings", "SELECT * FROM clean_ratings", "SELECT * FROM kept_ratings"),
    _changes_sql("users", "SELECT * FROM clean_users", "SELECT * FROM kept_users"),
    _changes_sql("movies_with_stats", MOVIES_WITH_STATS_SQL, _over_kept(MOVIES_WITH_STATS_SQL)),
    _changes_sql("top_3_movies_per_user", TOP3_TITLES_SQL, _over_kept(TOP3_TITLES_SQL)),
])}
"""
