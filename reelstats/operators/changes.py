"""Replacing rows of a table by key, and counting what differs between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_by_key(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """``stored`` with all rows of each delivered key replaced by the delivered ones; a null key is a key too."""
    keys = delivered.select(F.col(key).alias("_key")).distinct()
    return stored.join(keys, stored[key].eqNullSafe(keys["_key"]), "left_anti").unionByName(delivered)


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not among ``keys``; rows without a key stay."""
    return rows.join(keys, key, "left_anti")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``n_before, n_added, n_removed, n_after``: rows compared on all columns, nulls equal, repeats counted."""
    sides = before.withColumn("_after", F.lit(0)).unionByName(after.withColumn("_after", F.lit(1)))
    counts = sides.groupBy(*before.columns).agg(F.sum("_after").alias("_new"), F.sum(1 - F.col("_after")).alias("_old"))
    new, old = F.col("_new"), F.col("_old")
    totals = {"n_before": old, "n_added": F.greatest(new - old, F.lit(0)), "n_removed": F.greatest(old - new, F.lit(0)), "n_after": new}
    return counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in totals.items()))
