"""The distinct valid ratings that a stream has delivered so far.

Each micro-batch appends the rows that are not stored yet, marked with its
number, so that a replayed batch finds what it wrote before. Rows are stored
by the UTC month of ``rated_at``, and a batch reads only the months it holds.
No row is ever too late, and the stream keeps no state of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import utc_day, valid_rating
from reelstats.schemas import RATINGS
from reelstats.sources.published import GrowingTable

RATING_COLUMNS = [f.name for f in RATINGS.fields]
_STORED = "user_id bigint, movie_id bigint, rating int, rated_at bigint, batch bigint, month date"


class SeenRatings:
    def __init__(self, root: str):
        self.table = GrowingTable(root, _STORED, lambda rows: rows, ("month",))

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored rows."""
        return self.table.read(spark).select(*RATING_COLUMNS)

    def compact(self, spark: SparkSession) -> None:
        """Bring the rows of many batches together in few files, while no stream is running."""
        self.table.compact(spark)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's valid rows that no earlier batch had, and return them."""
        spark = batch.sparkSession
        month = F.trunc(utc_day("rated_at"), "month")
        rows = batch.where(valid_rating("rating")).select(*RATING_COLUMNS, F.lit(batch_id).cast("long").alias("batch"), month.alias("month"))
        rows = rows.distinct()
        # One value for each month of the data's time span.
        months = [r.month for r in rows.select("month").distinct().collect()]
        same_months = F.col("month").isin([m for m in months if m is not None])
        if None in months:
            same_months = same_months | F.col("month").isNull()
        known = self.table.stored(spark).where(same_months).select(*(F.col(c).alias(f"_{c}") for c in RATING_COLUMNS))
        same = [rows[c].eqNullSafe(known[f"_{c}"]) for c in RATING_COLUMNS]
        self.table.add(rows.join(known, same, "left_anti"))
        return self.table.stored(spark).where(same_months & (F.col("batch") == batch_id)).select(*RATING_COLUMNS)
