"""Datasets that are published together.

Two folders alternate. New datasets are written to the one that readers don't
use, however many jobs that takes, and become current all at once when one row
is added to the list of switches. A run that stops before that leaves the
current datasets as they were; its rerun writes the waiting folder again.
Readers may go on reading what they opened until the switch after next.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SWITCHES = "switch bigint, slot int"


class PublishedFolder:
    """A folder of Parquet datasets with one writer at a time."""

    def __init__(self, root: str):
        self.root = root

    def _last_switch(self, spark: SparkSession) -> tuple[int, int] | None:
        try:
            switches = spark.read.schema(_SWITCHES).parquet(os.path.join(self.root, "_switches"))
            last = switches.agg(F.max(F.struct("switch", "slot"))).first()[0]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if last is None else (last.switch, last.slot)

    def _slot(self, slot: int) -> str:
        return os.path.join(self.root, f"slot={slot}")

    def current(self, spark: SparkSession) -> str | None:
        """The folder of the current datasets, or None before the first switch."""
        last = self._last_switch(spark)
        return None if last is None else self._slot(last[1])

    def waiting(self, spark: SparkSession) -> str:
        """The folder to write the next datasets to."""
        last = self._last_switch(spark)
        return self._slot(0 if last is None else 1 - last[1])

    def switch(self, spark: SparkSession) -> None:
        """Make the waiting datasets the current ones."""
        number, slot = self._last_switch(spark) or (0, 1)
        row = spark.createDataFrame([(number + 1, 1 - slot)], _SWITCHES)
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_switches"))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A current dataset."""
        return spark.read.parquet(os.path.join(self.current(spark), name))


class GrowingTable:
    """A table that takes batches of rows, each written on its own, and is compacted now and then.

    ``reduce`` maps rows to those that matter. It must not make a difference
    whether it is applied to all rows at once or to each batch first. So only
    a batch's own rows are written, readers reduce what they find, and a batch
    that is added again changes nothing.
    """

    def __init__(self, root: str, schema: str, reduce: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = ()):
        self.folder = PublishedFolder(root)
        self.schema = schema
        self.reduce = reduce
        self.partition_by = partition_by

    def _write(self, df: DataFrame, folder: str, mode: str) -> None:
        # Rows of one partition come together first, in as few files as their size allows.
        together = df.hint("rebalance", *self.partition_by)
        together.write.mode(mode).partitionBy(*self.partition_by).parquet(os.path.join(folder, "rows"))

    def stored(self, spark: SparkSession) -> DataFrame:
        """All rows as they were written; none before the first batch."""
        current = self.folder.current(spark)
        if current is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(os.path.join(current, "rows"))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.reduce(self.stored(spark))

    def add(self, batch: DataFrame) -> None:
        """Write what matters of a batch beside the rows that are there."""
        current = self.folder.current(batch.sparkSession)
        if current is None:
            self.replace(batch)
        else:
            self._write(self.reduce(batch), current, "append")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table; readers see either the old or the new one."""
        self._write(self.reduce(rows), self.folder.waiting(rows.sparkSession), "overwrite")
        self.folder.switch(rows.sparkSession)

    def compact(self, spark: SparkSession) -> None:
        """Write only the rows that still matter, in few files. Nothing may be added meanwhile."""
        self.replace(self.stored(spark))
