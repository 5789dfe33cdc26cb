"""Small worked examples with known answers; all rows are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelstats.operators import cleaning, quality, ranking, segments
from reelstats.operators.recommend import global_row_number
from reelstats.plans import cleaning_reports
from reelstats.schemas import MOVIES, RATINGS, USERS

NIGHT, HARBOUR, KITE = (7, "Night Ferry, The (1971)", "Drama"), (8, "Harbour Lights (1988)", None), (9, "Paper Kite (2002)", "Comedy|Drama")


def test_quality_report_counts_nulls_and_surplus_rows(spark):
    movies = spark.createDataFrame([NIGHT, HARBOUR, HARBOUR, HARBOUR, KITE], MOVIES)
    report = {r.column_name: r for r in quality.quality_report({"movies": movies}).collect()}
    assert {c: r.n_null for c, r in report.items()} == {"movie_id": 0, "title": 0, "genres": 3}
    assert {r.n_duplicates for r in report.values()} == {2}


def test_users_without_an_age_form_a_group(spark):
    users = spark.createDataFrame([(i, "F", age, 4, None) for i, age in enumerate([56, None, 56, 18, None, 56])], USERS)
    assert {r.age: r.n_users for r in segments.distribution(users, "age").collect()} == {56: 3, 18: 1, None: 2}


def test_the_earlier_of_two_equal_ratings_wins(spark):
    rows = [(4, 7, 3, 500), (4, 7, 5, 900), (4, 8, 5, 800), (4, 9, 5, 850), (4, 7, 5, 700), (4, 9, 2, 100), (5, 9, 6, 1)]
    clean = cleaning.clean_ratings(spark.createDataFrame(rows, RATINGS))
    top = ranking.top_k_per_user(ranking.best_rating_per_pair(clean), 2).collect()
    assert sorted((r.rank, r.movie_id, r.rating, r.rated_at) for r in top) == [(1, 7, 5, 700), (2, 8, 5, 800)]


def test_splitting_ratings_writes_both_parts(spark, scratch_dir):
    rows = [(1, 7, 4, 10), (1, 7, 4, 10), (2, 7, None, 11), (2, 8, 0, 12), (2, 8, 0, 12), (3, 9, 1, None)]
    rejected = cleaning_reports.write_split_ratings(spark.createDataFrame(rows, RATINGS), scratch_dir)
    clean = spark.read.parquet(os.path.join(scratch_dir, "clean"))
    assert sorted(r.user_id for r in clean.collect()) == [1, 3]
    assert sorted((r.movie_id, r.reason) for r in rejected.collect()) == [(7, "null_rating"), (8, "out_of_range"), (8, "out_of_range")]


def test_global_ranks_have_no_gaps_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = global_row_number(spark.range(50_000).selectExpr("id", "hash(id) AS h"), [F.col("h"), F.col("id")])
        assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 50_001))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
