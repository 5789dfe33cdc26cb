"""Streaming cleaning and reports over a stream of ratings rows.

Clean ratings are the distinct rows with a rating of 1..5.  Each job stores
the distinct rows it has seen (see ``seen``) and folds only new ones into its
result, so rows count once in any order and however late they arrive.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.columns import utc_day, valid_rating
from reelstats.operators import cleaning, ranking, segments
from reelstats.schemas import RATINGS
from reelstats.sources.published import GrowingTable
from reelstats.streaming.seen import RATING_COLUMNS, SeenRatings
from reelstats.streaming.snapshots import SnapshotTable


def read_ratings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet ratings rows at ``path``."""
    reader = spark.readStream.schema(RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def apply_trigger(writer, available_now: bool):
    """Process what is there and stop (``availableNow``), or keep running
    with a micro-batch every ten seconds."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


@dataclass
class StreamPaths:
    """Folders of one streaming job under ``root``: ``paths["clean"]`` and
    similar names hold results, ``paths["_checkpoint_<name>"]`` the query
    checkpoints.  Reusing the same root resumes the job where it stopped."""

    root: str

    def __getitem__(self, name: str) -> str:
        return os.path.join(self.root, name)


def start_clean_ratings(ratings: DataFrame, paths: StreamPaths, available_now: bool = True) -> list[StreamingQuery]:
    """Add clean rows to ``SeenRatings(paths['clean'])`` and append every
    rejected row, with its reason, to ``paths['quarantine']``.  Two queries,
    each with its own checkpoint; a replayed batch doubles nothing."""
    seen = SeenRatings(paths["clean"])
    clean_q = apply_trigger(
        ratings.writeStream.option("checkpointLocation", paths["_checkpoint_clean"]).foreachBatch(seen.add),
        available_now,
    ).start()
    quarantine_q = apply_trigger(
        cleaning.quarantine_invalid(ratings)
        .writeStream.format("parquet")
        .option("path", paths["quarantine"])
        .option("checkpointLocation", paths["_checkpoint_quarantine"])
        .outputMode("append"),
        available_now,
    ).start()
    return [clean_q, quarantine_q]


def _start_folded(
    ratings: DataFrame, paths: StreamPaths, name: str, keys: list[str], report: Callable[[DataFrame], DataFrame], available_now: bool
) -> StreamingQuery:
    """Keep ``report`` of all clean rows up to date in the snapshot table ``name``.

    Each batch reports on its new rows alone and merges that with the stored
    report, so its work depends on the batch and the report's size.
    """
    table, seen = SnapshotTable(paths[name]), SeenRatings(paths[f"_seen_{name}"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        last = table.last_batch(batch.sparkSession)
        if last is not None and batch_id <= last:
            return  # replay of a committed batch after a restart
        new = report(seen.add(batch, batch_id))
        stored = table.read(batch.sparkSession, new.schema)
        # Ratings are whole stars, so a mean and its count give back the exact total.
        total = F.sum(F.round(F.col("avg_rating") * F.col("n_ratings")))
        merged = {
            "n_ratings": F.sum("n_ratings"),
            "max_rating": F.max("max_rating") if "max_rating" in new.columns else None,
            "min_rating": F.min("min_rating") if "min_rating" in new.columns else None,
            "avg_rating": total / F.sum("n_ratings"),
        }
        columns = [c.alias(n) for n, c in merged.items() if c is not None]
        table.write(stored.unionByName(new).groupBy(*keys).agg(*columns), batch_id)

    writer = ratings.writeStream.option("checkpointLocation", paths[f"_checkpoint_{name}"]).foreachBatch(fold)
    return apply_trigger(writer, available_now).start()


def movie_stats(clean: DataFrame) -> DataFrame:
    """Per-movie ``n_ratings, max_rating, min_rating, avg_rating``."""
    return clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
        F.avg("rating").alias("avg_rating"),
    )


def ratings_per_day(clean: DataFrame) -> DataFrame:
    """Per UTC day of ``rated_at``: ``n_ratings, avg_rating``."""
    return (
        clean.where(F.col("rated_at").isNotNull())
        .groupBy(utc_day("rated_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )


def start_movie_stats(ratings: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    return _start_folded(ratings, paths, "movie_stats", ["movie_id"], movie_stats, available_now)


def start_ratings_per_day(ratings: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    return _start_folded(ratings, paths, "ratings_per_day", ["day"], ratings_per_day, available_now)


def start_avg_rating_summary(
    ratings: DataFrame, users: DataFrame, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    """Mean rating per age group, gender and occupation against a static
    users table.  Each batch joins its own users' sums to the de-duplicated
    table and adds them to the stored segments."""
    clean_users = cleaning.clean_dimension(users)

    def summary(clean: DataFrame) -> DataFrame:
        return segments.summarize_user_sums(segments.user_sums(clean), clean_users)

    return _start_folded(ratings, paths, "avg_rating_summary", ["dimension", "segment"], summary, available_now)


def favourites_table(path: str, k: int = 3) -> GrowingTable:
    """Each user's k favourites among all valid ratings added to the table.

    A pair's preference (rating, then earliest time) only improves as rows
    arrive, so a favourite is also one of the batch that brought its best
    rating, and the favourites of every batch are all that is needed.
    """
    schema = "user_id bigint, movie_id bigint, rating int, rated_at bigint, rank int"
    return GrowingTable(path, schema, lambda rows: ranking.top_k_per_user(ranking.best_rating_per_pair(rows), k))


def start_top3_per_user(ratings: DataFrame, paths: StreamPaths, k: int = 3, available_now: bool = True) -> StreamingQuery:
    """Maintain each user's k favourites in ``favourites_table(paths["top3_per_user"], k)``.

    Each batch writes its own favourites; a replayed batch changes nothing.
    """
    table = favourites_table(paths["top3_per_user"], k)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.where(valid_rating("rating")).select(*RATING_COLUMNS))

    writer = ratings.writeStream.option("checkpointLocation", paths["_checkpoint_top3_per_user"]).foreachBatch(merge)
    return apply_trigger(writer, available_now).start()
