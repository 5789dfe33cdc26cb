"""Parquet tables: one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.  Column pruning and filters are
    pushed into the Parquet scan by Catalyst, so callers select what they use."""
    return spark.read.parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The movies, users and ratings tables, in that order."""
    return tuple(read_table(spark, data_dir, n) for n in ("movies", "users", "ratings"))


def stream_path(path: str) -> str:
    """``path`` as a pattern a file stream accepts for a file or a folder.

    File streams require a folder unless the path is a glob; wrapping the
    last character in a one-character class makes a glob that matches
    exactly this path.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
