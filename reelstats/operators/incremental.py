"""Incremental maintenance of stored results.

``MovieStatsStore`` keeps per-movie partial aggregates (count, sum, max,
min) that merge associatively, so a new batch is folded in without
re-reading earlier batches.  Each applied batch writes a new state version
(into the slot the current version does not use) and then records
``(batch_id, version)`` in a ledger; a batch id already in the ledger is
skipped, so re-running a batch never counts it twice, and a run that stops
before the ledger row is written simply redoes its version.

``best_pair_table`` keeps the best rating per (user, movie). A merge appends
the batch's best rows and leaves the stored ones alone.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.ranking import best_rating_per_pair
from reelstats.sources.published import GrowingTable

STATE_SCHEMA = "movie_id bigint, n_ratings bigint, sum_rating bigint, max_rating int, min_rating int"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def movie_partials(clean: DataFrame) -> DataFrame:
    """Per-movie partial aggregates of clean ratings."""
    return clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").cast("bigint").alias("sum_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
    )


def merge_partials(*states: DataFrame) -> DataFrame:
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("sum_rating").alias("sum_rating"),
        F.max("max_rating").alias("max_rating"),
        F.min("min_rating").alias("min_rating"),
    )


def finish_partials(state: DataFrame) -> DataFrame:
    """``movie_id, n_ratings, max_rating, min_rating, avg_rating``."""
    return state.select(
        "movie_id",
        "n_ratings",
        "max_rating",
        "min_rating",
        (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"),
    )


class MovieStatsStore:
    def __init__(self, root: str):
        self.root = root
        self.ledger_path = os.path.join(root, "_ledger")

    def _ledger(self, spark: SparkSession) -> DataFrame | None:
        return _read_or_none(spark, self.ledger_path)

    def _version_path(self, version: int) -> str:
        # Two alternating slots: writing version k + 1 never touches the slot
        # that holds version k, which the ledger still points to until the
        # new version is complete.
        return os.path.join(self.root, f"slot={version % 2}")

    def current_version(self, spark: SparkSession) -> int | None:
        ledger = self._ledger(spark)
        if ledger is None:
            return None
        value = ledger.agg(F.max("version")).first()[0]
        return None if value is None else int(value)

    def applied(self, spark: SparkSession, batch_id: str) -> bool:
        ledger = self._ledger(spark)
        return ledger is not None and ledger.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def state(self, spark: SparkSession) -> DataFrame:
        version = self.current_version(spark)
        if version is None:
            return spark.createDataFrame([], STATE_SCHEMA)
        return spark.read.parquet(self._version_path(version))

    def apply(self, spark: SparkSession, batch_id: str, clean_batch: DataFrame) -> bool:
        """Fold a cleaned batch into the stored state; False if already applied."""
        if self.applied(spark, batch_id):
            return False
        version = (self.current_version(spark) or 0) + 1
        merged = merge_partials(self.state(spark), movie_partials(clean_batch))
        merged.write.mode("overwrite").parquet(self._version_path(version))
        spark.createDataFrame([(batch_id, version)], "batch_id string, version bigint").write.mode("append").parquet(
            self.ledger_path
        )
        return True

    def statistics(self, spark: SparkSession) -> DataFrame:
        return finish_partials(self.state(spark))


def best_pair_table(path: str) -> GrowingTable:
    """The best rating per (user_id, movie_id), updated batch by batch.

    Takes valid ratings. A merge (``add``) writes the best rows of its batch,
    whatever the table's size; of all rows of a pair the best is chosen on
    reading.
    """
    return GrowingTable(path, "user_id bigint, movie_id bigint, rating int, rated_at bigint", best_rating_per_pair)
