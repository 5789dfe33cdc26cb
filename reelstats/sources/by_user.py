"""Ratings stored by user, so that joins with user attributes don't move them.

The table is bucketed. A user with many ratings has several parts, each in a
bucket of its own, and every part meets a copy of that user's attributes. So
only the small side is shuffled, and no task reads one user's ratings whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ratings of one user that stay together. Who has more is split.
PART_ROWS = 1_000_000


class RatingsByUser:
    """A bucketed table ``name`` of the session's catalogue, with its files in the folder ``root``."""

    def __init__(self, name: str, root: str):
        self.name = name
        self.root = root

    def _parts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(os.path.join(self.root, "parts"))

    def create(self, ratings: DataFrame, buckets: int, part_rows: int = PART_ROWS) -> None:
        """Write ``ratings`` as a new table of ``buckets`` files; fails if the table exists.

        Choose as many buckets as a join should have tasks. Ratings without a
        user are kept, spread over all buckets.
        """
        spark = ratings.sparkSession
        split = ratings.where("user_id is not null").groupBy("user_id").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
        # Stored first: adaptive execution can then divide a heavy user's rows in the next join.
        split.where("parts > 1").write.parquet(os.path.join(self.root, "parts"))
        parts = F.when(F.col("user_id").isNull(), buckets).otherwise(F.coalesce("parts", F.lit(1)))
        part = F.pmod(F.xxhash64(*(c for c in ratings.columns if c != "user_id")), parts).cast("int")
        dealt = ratings.join(self._parts(spark), "user_id", "left").select(*ratings.columns, part.alias("part"))
        files = dealt.repartition(buckets, "user_id", "part").write.bucketBy(buckets, "user_id", "part").format("parquet")
        files.option("path", os.path.join(self.root, "ratings")).saveAsTable(self.name)

    def ratings(self, spark: SparkSession) -> DataFrame:
        """All ratings, without the number of the part."""
        return spark.table(self.name).drop("part")

    def with_users(self, users: DataFrame) -> DataFrame:
        """Each rating paired with every row of ``users`` of its user_id (inner)."""
        spark = users.sparkSession
        numbers = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
        copies = users.join(self._parts(spark), "user_id", "left").select(*users.columns, numbers)
        return spark.table(self.name).join(copies, ["user_id", "part"]).drop("part")
