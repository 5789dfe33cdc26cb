"""Data-quality profiling: shapes, null counts and duplicate counts.

Each table is profiled in one pass: rows are grouped by their full value
(one shuffle, with map-side partial aggregation), which yields the
multiplicity ``n`` of every distinct row.  Row count, duplicate count and all
null counts then come from a single aggregate over those groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import valid_rating


def _q(name: str):
    return F.col(f"`{name}`")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


MULTIPLICITY = "_n"


def row_multiplicity(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` with its number of copies in ``_n``.

    This single aggregation carries everything profiling and cleaning need:
    its rows are the de-duplicated table and ``_n`` gives row, duplicate and
    (weighted) null counts.
    """
    return df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(MULTIPLICITY))




def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, n_rows, n_columns`` for each named table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows"),
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
            )
            for name, df in tables.items()
        ]
    )


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, n_null``: one scan per table."""
    frames = []
    for name, df in tables.items():
        wide = df.agg(*[F.count_if(_q(c).isNull()).alias(c) for c in df.columns])
        long = wide.unpivot([], df.columns, "column_name", "n_null")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "n_null"))
    return _union(frames)


def duplicate_count(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, n_duplicates``: rows minus distinct rows, 0 when empty."""
    frames = []
    for name, df in tables.items():
        dup = row_multiplicity(df).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))
        frames.append(dup.select(F.lit(name).alias("table_name"), "n_duplicates"))
    return _union(frames)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, n_null, n_rows, n_duplicates``.

    One shuffle per table: null counts are weighted by row multiplicity, so
    they equal counts over the raw rows.
    """
    return quality_report_from_multiplicity({name: row_multiplicity(df) for name, df in tables.items()})


def quality_report_from_multiplicity(grouped: dict[str, DataFrame]) -> DataFrame:
    """``quality_report`` from tables already grouped by ``row_multiplicity``."""
    frames = []
    for name, counted in grouped.items():
        columns = [c for c in counted.columns if c != MULTIPLICITY]
        n = F.col(MULTIPLICITY)
        aggs = [
            F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("_rows"),
            F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("_dups"),
        ] + [F.coalesce(F.sum(F.when(_q(c).isNull(), n)), F.lit(0)).cast("bigint").alias(c) for c in columns]
        wide = counted.agg(*aggs)
        long = wide.unpivot(["_rows", "_dups"], columns, "column_name", "n_null")
        frames.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "n_null",
                F.col("_rows").alias("n_rows"),
                F.col("_dups").alias("n_duplicates"),
            )
        )
    return _union(frames)


def cleaning_summary(tables: dict[str, DataFrame], rules: dict[str, str] | None = None) -> DataFrame:
    """What cleaning removes from each table.

    ``rules`` maps a table name to the rating column its range rule applies
    to.  Columns: ``table_name, n_raw, n_duplicates_removed,
    n_invalid_removed, n_clean``.
    """
    rules = rules or {}
    frames = []
    for name, df in tables.items():
        n = F.col("_n")
        invalid = (
            F.count_if(~F.coalesce(valid_rating(rules[name]), F.lit(False)))
            if name in rules
            else F.lit(0)
        )
        summary = row_multiplicity(df).agg(
            F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_raw"),
            F.count(F.lit(1)).alias("_distinct"),
            invalid.cast("bigint").alias("n_invalid_removed"),
        )
        frames.append(
            summary.select(
                F.lit(name).alias("table_name"),
                "n_raw",
                (F.col("n_raw") - F.col("_distinct")).alias("n_duplicates_removed"),
                "n_invalid_removed",
                (F.col("_distinct") - F.col("n_invalid_removed")).alias("n_clean"),
            )
        )
    return _union(frames)


def conflicting_keys(dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Ids with two or more distinct rows in a de-duplicated dimension.

    ``dimensions`` maps a table name to ``(table, id column)``.  Columns:
    ``table_name, id, n_versions``.
    """
    frames = []
    for name, (df, key) in dimensions.items():
        versions = df.distinct().groupBy(_q(key).alias("id")).agg(F.count(F.lit(1)).alias("n_versions"))
        frames.append(
            versions.where(F.col("n_versions") > 1).select(
                F.lit(name).alias("table_name"), F.col("id").cast("bigint"), "n_versions"
            )
        )
    return _union(frames)
