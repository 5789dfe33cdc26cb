"""Reports on tables where one user and one movie each hold a third of the
ratings (rows made up for the test) still equal their expected-result SQL."""

from __future__ import annotations

import os

import pytest

from reelstats.plans import cleaning_reports, movie_reports, user_reports
from reelstats.schemas import MOVIES, RATINGS, USERS
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

JOBS = [
    (movie_reports.rating_stats, movie_reports.RATING_STATS_SQL),
    (movie_reports.movies_with_stats, movie_reports.MOVIES_WITH_STATS_SQL),
    (movie_reports.top3_titles, movie_reports.TOP3_TITLES_SQL),
    (movie_reports.top_k_per_user, movie_reports.TOP_K_PER_USER_SQL),
    (movie_reports.movie_popularity_rank, movie_reports.MOVIE_POPULARITY_RANK_SQL),
    (movie_reports.latest_rating_per_pair, movie_reports.LATEST_RATING_PER_PAIR_SQL),
    (user_reports.ratings_with_users, user_reports.RATINGS_WITH_USERS_SQL),
    (user_reports.preferences_by_age, user_reports.PREFERENCES_BY_AGE_SQL),
    (user_reports.avg_rating_summary, user_reports.AVG_RATING_SUMMARY_SQL),
    (user_reports.user_normalized_ratings, user_reports.USER_NORMALIZED_RATINGS_SQL),
    (user_reports.user_activity_profile, user_reports.USER_ACTIVITY_PROFILE_SQL),
    (user_reports.distinct_raters_by_segment, user_reports.DISTINCT_RATERS_BY_SEGMENT_SQL),
    (cleaning_reports.orphan_ratings, cleaning_reports.ORPHAN_RATINGS_SQL),
    (cleaning_reports.quality_report, cleaning_reports.QUALITY_REPORT_SQL),
]


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot-keys"))
    n = 6000
    ratings = [
        (
            1 if i % 3 == 0 else i % 97 + 2,
            1 if i % 3 == 1 else i % 53 + 2,
            i % 7 - 1 if i % 11 else None,
            1_000_000_000 + (i // 5) * 60 if i % 13 else None,
        )
        for i in range(n)
    ]
    ratings += ratings[:300]  # copies, including copies of hot rows
    movies = [(m, f"Title {m} (19{m % 90 + 10})", "Drama|Comedy") for m in range(1, 50)] + [(1, "Title 1 again", None)]
    users = [(u, "F" if u % 2 else "M", [1, 18, 25, 35][u % 4], u % 21, f"{u:05d}") for u in range(1, 90)]
    for name, rows, schema in (("ratings", ratings, RATINGS), ("movies", movies, MOVIES), ("users", users, USERS)):
        spark.createDataFrame(rows, schema).repartition(6).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job,sql", [pytest.param(j, s, id=j.__name__) for j, s in JOBS])
def test_hot_keys_match_sql(spark, hot_dir, job, sql):
    df = job(spark, hot_dir)
    names, expected = duckdb_rows(hot_dir, sql)
    assert df.columns == names
    assert_same_rows(spark_rows(df), expected, job.__name__)
