"""A result table replaced after every micro-batch.

Two slot folders alternate.  A batch writes its rows to the slot the last
committed batch does not use and then records ``(batch_id, slot)`` in that
slot's pointer folder.  Readers take the pointer with the highest batch id
and read its slot, so a batch that fails half way never hides the previous
result, and a batch never overwrites the slot it reads from.  A batch id at
or below the last recorded one is a replay after a restart and is skipped:
its result is already in place.  Storage stays at two slots and two one-row
pointers however long the stream runs.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_POINTER_SCHEMA = "batch_id bigint, slot int"


class SnapshotTable:
    def __init__(self, root: str):
        self.root = root

    def slot_path(self, slot: int) -> str:
        return os.path.join(self.root, f"slot={slot}")

    def _pointer_path(self, slot: int) -> str:
        return os.path.join(self.root, f"_committed_{slot}")

    def last_commit(self, spark: SparkSession) -> tuple[int, int] | None:
        """``(batch_id, slot)`` of the latest commit, or None before the first."""
        found = []
        for slot in (0, 1):
            try:
                row = (
                    spark.read.schema(_POINTER_SCHEMA)
                    .parquet(self._pointer_path(slot))
                    .agg(F.max(F.struct("batch_id", "slot")).alias("c"))
                    .first()
                )
            except AnalysisException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
                row = None
            if row is not None and row.c is not None:
                found.append((int(row.c.batch_id), int(row.c.slot)))
        return max(found) if found else None

    def last_batch(self, spark: SparkSession) -> int | None:
        """The highest committed batch id, or None before the first commit."""
        last = self.last_commit(spark)
        return None if last is None else last[0]

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame | None:
        """The latest committed snapshot; an empty frame of ``schema`` (or
        None) before the first commit."""
        last = self.last_commit(spark)
        if last is None:
            return spark.createDataFrame([], schema) if schema else None
        return spark.read.parquet(self.slot_path(last[1]))

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as the snapshot of ``batch_id`` and commit it.
        Returns False (and writes nothing) for an already committed batch."""
        spark = df.sparkSession
        last = self.last_commit(spark)
        if last is not None and batch_id <= last[0]:
            return False
        slot = 0 if last is None else 1 - last[1]
        df.write.mode("overwrite").parquet(self.slot_path(slot))
        spark.createDataFrame([(int(batch_id), slot)], _POINTER_SCHEMA).write.mode("overwrite").parquet(
            self._pointer_path(slot)
        )
        return True
