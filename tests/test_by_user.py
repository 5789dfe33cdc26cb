"""Ratings stored by user join their users where they lie, and heavy users are split."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from reelstats.schemas import RATINGS, USERS
from reelstats.sources.by_user import RatingsByUser
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture()
def stored(spark, scratch_dir):
    # Made-up ratings: user 1 has most, some have no user, and user 5 is unknown.
    rows = [(1, i % 7, 1 + i % 5, i) for i in range(2000)] + [(u, 1, 3, u) for u in (2, 3, 5)] + [(None, i, 4, i) for i in range(200)]
    table = RatingsByUser(f"by_user_{uuid.uuid4().hex}", os.path.join(scratch_dir, "by-user"))
    table.create(spark.createDataFrame(rows, RATINGS), buckets=16, part_rows=100)
    return table, rows


def test_same_rows_as_a_plain_join(spark, stored):
    table, rows = stored
    users = [(1, "F", 25, 1, "1"), (2, "M", 35, 2, "2"), (2, "M", 45, 2, "2"), (3, None, None, None, None), (4, "F", 1, 1, "4"), (None, "M", 1, 1, "0")]
    joined = table.with_users(spark.createDataFrame(users, USERS))
    wanted = [(*r, *u[1:]) for r in rows for u in users if r[0] is not None and r[0] == u[0]]
    assert_same_rows(spark_rows(joined.select(*RATINGS.names, *USERS.names[1:])), wanted)
    assert_same_rows(spark_rows(table.ratings(spark).select(*RATINGS.names)), rows)


def test_only_the_users_are_shuffled(spark, stored):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored[0].with_users(spark.createDataFrame([(1, "F", 25, 1, "1")], USERS))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    ratings_side = plan[plan.index("SortMergeJoin") : plan.index("Bucketed: true")]
    assert "FileScan" in ratings_side and "Exchange" not in ratings_side, plan


def test_no_file_holds_a_heavy_user_whole(spark, stored):
    files = spark.table(stored[0].name).where("user_id = 1").groupBy(F.input_file_name()).count().collect()
    assert len(files) > 8 and max(f["count"] for f in files) < 1000
    loose = spark.table(stored[0].name).where("user_id is null").groupBy(F.input_file_name()).count().count()
    assert loose > 4
