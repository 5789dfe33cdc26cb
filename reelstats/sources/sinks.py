"""Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write ``df`` to ``path``, replacing what the folder held before.

    By default every partition writes its own file in parallel.  With
    ``num_files`` the rows are first shuffled into that many partitions, which
    keeps the upstream stages parallel (``coalesce`` would not).
    """
    out = df.repartition(num_files) if num_files else df
    out.write.mode("overwrite").parquet(path)
