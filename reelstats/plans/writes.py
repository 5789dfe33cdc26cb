"""Writing cleaned tables and statistics as Parquet datasets."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans import inputs
from reelstats.plans.movie_reports import movies_with_stats
from reelstats.plans.user_reports import RATINGS_WITH_USERS_SQL
from reelstats.session import work_dir
from reelstats.sources.by_user import RatingsByUser
from reelstats.sources.sinks import write_parquet


def dataset_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``dataset, n_rows`` read back from each written folder."""
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def write_datasets(tables: dict[str, DataFrame], out_dir: str, num_files: int | None = None) -> dict[str, str]:
    """Write each table to ``out_dir/<name>``, replacing earlier contents.

    The writes are independent Spark jobs submitted from separate threads,
    so the scheduler runs them side by side and small tables do not wait
    for a large one.
    """
    paths = {name: os.path.join(out_dir, name) for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = [pool.submit(write_parquet, df, paths[name], num_files) for name, df in tables.items()]
        for future in futures:
            future.result()
    return paths


def write_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned movies, users and ratings and report the rows read back."""
    out_dir = work_dir(spark, "write_clean_tables")
    cleaned = {
        "movies": inputs.clean_movies(spark, data_dir),
        "users": inputs.clean_users(spark, data_dir),
        "ratings": inputs.clean_ratings(spark, data_dir),
    }
    return dataset_counts(spark, write_datasets(cleaned, out_dir))


def write_stats_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write movies_with_stats as exactly one Parquet file and read it back."""
    path = os.path.join(work_dir(spark, "write_stats_single_file"), "movies_with_stats")
    write_parquet(movies_with_stats(spark, data_dir), path, num_files=1)
    return spark.read.parquet(path)


def stored_ratings_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean ratings by user, then pair each with its user's attributes without moving it."""
    stored = RatingsByUser(f"ratings_by_user_{uuid.uuid4().hex}", work_dir(spark, "stored_ratings_with_users"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored.create(inputs.clean_ratings(spark, data_dir), buckets)
    return stored.with_users(inputs.clean_users(spark, data_dir)).select(
        "user_id", "movie_id", "rating", "rated_at", "gender", "age", "occupation", "zip_code"
    )


STORED_RATINGS_WITH_USERS_SQL = RATINGS_WITH_USERS_SQL
