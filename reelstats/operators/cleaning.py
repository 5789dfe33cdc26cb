"""Cleaning: exact de-duplication and the rating range rule.

A duplicate is a surplus copy of a whole row, nulls comparing equal, so
``distinct()`` is the right primitive: Spark plans it as a partial
aggregation before the shuffle, which collapses copies map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import valid_rating


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing all columns with nulls equal."""
    return df.distinct()


def reject_invalid(df: DataFrame, valid: Column) -> DataFrame:
    """Keep rows where ``valid`` is true; rows where it is false or null go."""
    return df.where(valid)


def clean(df: DataFrame, valid: Column | None = None, dedupe: bool = True) -> DataFrame:
    """De-duplicate and, when a rule is given, keep only valid rows.

    The filter is applied first so the shuffle behind ``distinct`` carries
    only rows that survive.
    """
    out = reject_invalid(df, valid) if valid is not None else df
    return drop_duplicate_rows(out) if dedupe else out


def clean_ratings(ratings: DataFrame, rating: str = "rating") -> DataFrame:
    """Distinct ratings rows whose rating is 1..5.  Null ids and times stay."""
    return clean(ratings, valid_rating(rating))


def clean_dimension(df: DataFrame) -> DataFrame:
    """Movies or users without exact duplicate rows; keys are not enforced."""
    return drop_duplicate_rows(df)


def quarantine_invalid(ratings: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows the range rule rejects, every occurrence kept, with a reason:
    ``null_rating`` or ``out_of_range``."""
    r = F.col(rating)
    rejected = ratings.where(~F.coalesce(valid_rating(r), F.lit(False)))
    reason = F.when(r.isNull(), F.lit("null_rating")).otherwise(F.lit("out_of_range"))
    return rejected.withColumn("reason", reason)


def split_by_rating_rule(ratings: DataFrame, rating: str = "rating") -> tuple[DataFrame, DataFrame]:
    """(rows that go on to cleaning, rejected rows with their reason).
    Every input row lands in exactly one of the two."""
    return reject_invalid(ratings, valid_rating(rating)), quarantine_invalid(ratings, rating)
