"""Operator semantics on small rows built here, including odd rows; all rows
are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstats.functions.columns import valid_rating
from reelstats.operators import cleaning, integrity, quality, ranking, segments
from reelstats.operators import movies as movie_ops
from reelstats.schemas import MOVIES, RATINGS, USERS
from reelstats.sources.sinks import write_parquet
from tests.compare import assert_same_rows, spark_rows


def ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS)


def movies(spark, rows):
    return spark.createDataFrame(rows, MOVIES)


def users(spark, rows):
    return spark.createDataFrame(rows, USERS)


def test_three_identical_rows_with_a_null(spark):
    df = ratings(spark, [(1, None, 3, 10)] * 3)
    report = {r.column_name: r for r in quality.quality_report({"ratings": df}).collect()}
    assert report["movie_id"].n_null == 3
    assert report["user_id"].n_duplicates == 2 and report["user_id"].n_rows == 3
    assert cleaning.clean_ratings(df).count() == 1
    assert quality.duplicate_count({"t": df}).first().n_duplicates == 2


def test_empty_table_profiles_to_zero(spark):
    df = ratings(spark, [])
    for row in quality.quality_report({"ratings": df}).collect():
        assert (row.n_null, row.n_rows, row.n_duplicates) == (0, 0, 0)
    assert quality.duplicate_count({"ratings": df}).first().n_duplicates == 0
    assert all(r.n_null == 0 for r in quality.null_counts({"ratings": df}).collect())
    summary = quality.cleaning_summary({"ratings": df}, {"ratings": "rating"}).first()
    assert (summary.n_raw, summary.n_duplicates_removed, summary.n_invalid_removed, summary.n_clean) == (0, 0, 0, 0)


def test_range_rule_keeps_one_to_five_and_drops_null(spark):
    df = ratings(spark, [(1, 1, r, 5) for r in (0, 1, 5, 6, None)] + [(None, None, 3, None)])
    kept = sorted(r.rating for r in cleaning.clean_ratings(df).collect())
    assert kept == [1, 3, 5]
    reasons = sorted((r.rating, r.reason) for r in cleaning.quarantine_invalid(df).collect() if r.rating is not None)
    assert reasons == [(0, "out_of_range"), (6, "out_of_range")]
    assert [r.reason for r in cleaning.quarantine_invalid(df).collect() if r.rating is None] == ["null_rating"]


def test_cleaning_is_idempotent_and_quarantine_complements(spark):
    df = ratings(spark, [(1, 1, 3, 5), (1, 1, 3, 5), (2, 1, 9, 5), (3, None, None, None)])
    once = cleaning.clean_ratings(df)
    assert_same_rows(spark_rows(cleaning.clean_ratings(once)), spark_rows(once))
    kept = cleaning.reject_invalid(df, valid_rating("rating")).count()
    assert kept + cleaning.quarantine_invalid(df).count() == df.count()


def test_unrated_movie_gets_zero_statistics(spark):
    m = movies(spark, [(1, "A (2000)", "Drama"), (2, "B (2001)", None), (3, "C", "x")])
    r = ratings(spark, [(1, 1, 4, 10), (1, 1, 2, 11), (1, 3, None, 12), (1, 99, 5, 1)])
    clean = cleaning.clean_ratings(r)
    stats = {x.movie_id: x for x in movie_ops.with_rating_stats(m, movie_ops.rating_stats(clean)).collect()}
    assert set(stats) == {1, 2, 3}
    assert (stats[1].max_rating, stats[1].min_rating, stats[1].avg_rating) == (4, 2, 3.0)
    assert (stats[2].max_rating, stats[2].min_rating, stats[2].avg_rating) == (0, 0, 0.0)
    assert stats[3].max_rating == 0  # its only rating is null
    assert sorted(x.movie_id for x in movie_ops.unrated_movies(m, r).collect()) == [2, 3]
    assert movie_ops.unrated_count(m, r).first().n_unrated == 2


def test_best_rating_is_highest_then_earliest(spark):
    r = ratings(spark, [(1, 1, 5, 100), (1, 1, 1, 200), (1, 1, 5, 50), (1, 2, 3, None), (1, 2, 3, 7)])
    best = {x.movie_id: (x.rating, x.rated_at) for x in ranking.best_rating_per_pair(r).collect()}
    assert best == {1: (5, 50), 2: (3, None)}
    stats = movie_ops.rating_stats(cleaning.clean_ratings(r)).where("movie_id = 1").first()
    assert stats.avg_rating == 11 / 3


def test_latest_rating_is_most_recent_then_highest(spark):
    r = ratings(spark, [(1, 1, 5, 100), (1, 1, 1, 200), (1, 1, 2, 200), (1, 2, 4, None), (None, 2, 4, 9)])
    latest = {x.movie_id: (x.rating, x.rated_at) for x in ranking.latest_rating_per_pair(r).collect()}
    assert latest == {1: (2, 200), 2: (4, None)}


def test_top_three_ties_break_by_time_then_movie(spark):
    same_time = [(1, m, 4, 1000) for m in (4, 3, 2, 1)]
    by_time = [(2, 10, 5, 20), (2, 11, 5, 10), (2, 12, 5, None), (2, 13, 5, 30)]
    top = ranking.top_k_per_user(ranking.best_rating_per_pair(ratings(spark, same_time + by_time)), 3)
    got = {}
    for x in top.collect():
        got.setdefault(x.user_id, []).append((x.rank, x.movie_id))
    assert sorted(got[1]) == [(1, 1), (2, 2), (3, 3)]
    assert sorted(got[2]) == [(1, 12), (2, 11), (3, 10)]


def test_favourites_keep_unknown_movies_and_duplicate_titles(spark):
    m = movies(spark, [(1, "One", "a"), (1, "One again", "a"), (2, "Two", "b")])
    r = ratings(spark, [(1, 1, 5, 1), (1, 2, 4, 2), (1, 77, 3, 3), (None, 2, 5, 4)])
    top = ranking.top_k_per_user(ranking.best_rating_per_pair(r), 3)
    titles = spark_rows(ranking.favourite_titles(top, m))
    assert_same_rows(
        titles,
        [(1, "One", 5), (1, "One again", 5), (1, "Two", 4), (1, None, 3), (None, "Two", 5)],
        "favourites",
    )


def test_segment_reports_drop_unknown_users_and_keep_null_segments(spark):
    u = users(spark, [(1, "F", 25, 1, "1"), (2, None, 25, 2, "2"), (3, "M", None, 2, "3")])
    m = movies(spark, [(10, "Ten", "x")])
    r = ratings(spark, [(1, 10, 4, 1), (2, 10, 2, 2), (3, 11, 5, 3), (9, 10, 1, 4), (None, 10, 1, 5)])
    rated = segments.with_users(r, u)
    assert rated.count() == 3
    by_gender = {x.gender: x.avg_rating for x in segments.mean_rating(r, u, "gender").collect()}
    assert by_gender == {"F": 4.0, None: 2.0, "M": 5.0}
    prefs = spark_rows(segments.preferences(rated, m, "age"))
    assert_same_rows(prefs, [(10, 25, 3.0, "Ten", "x"), (11, None, 5.0, None, None)], "preferences")
    summary = {(x.dimension, x.segment): x.n_users for x in segments.demographic_summary(u).collect()}
    assert summary[("gender", None)] == 1 and ("gender", "null") not in summary
    assert summary[("age", "25")] == 2


def test_preferences_are_not_a_top_k(spark):
    u = users(spark, [(1, "F", 25, 1, "1")])
    r = ratings(spark, [(1, m, 3, m) for m in range(11)])
    assert segments.preferences(segments.with_users(r, u), movies(spark, []), "age").count() == 11


def test_cube_marks_rolled_up_columns(spark):
    u = users(spark, [(1, "F", 25, 1, "1"), (2, "M", None, 1, "2")])
    r = ratings(spark, [(1, 10, 4, 1), (2, 10, 2, 2)])
    cube = {(x.age, x.gender, x.occupation, x.rolled_up): (x.n_ratings, x.avg_rating) for x in segments.avg_rating_cube(r, u).collect()}
    assert cube[(None, None, None, 7)] == (2, 3.0)
    assert cube[(None, "M", 1, 0)] == (1, 2.0)  # a real null age
    assert cube[(None, "M", None, 4 + 1)] == (1, 2.0)
    assert len([k for k in cube if k[3] == 7]) == 1


def test_distributions_sum_to_clean_user_count(spark, sf_odd):
    u = cleaning.clean_dimension(spark.read.parquet(os.path.join(sf_odd, "users.parquet")))
    total = u.count()
    for dim in segments.DIMENSIONS:
        assert segments.distribution(u, dim).agg(F.sum("n_users")).first()[0] == total


def test_rated_plus_unrated_is_the_catalogue(spark, sf_odd):
    m = spark.read.parquet(os.path.join(sf_odd, "movies.parquet"))
    r = spark.read.parquet(os.path.join(sf_odd, "ratings.parquet"))
    ids = m.select("movie_id").distinct()
    rated = ids.join(movie_ops.rated_movie_ids(r), "movie_id", "left_semi").count()
    assert rated + movie_ops.unrated_movies(m, r).count() == ids.count()


def test_repartitioning_the_input_changes_nothing(spark, sf_odd):
    r = spark.read.parquet(os.path.join(sf_odd, "ratings.parquet"))
    a = ranking.top_k_per_user(ranking.best_rating_per_pair(cleaning.clean_ratings(r)), 3)
    b = ranking.top_k_per_user(ranking.best_rating_per_pair(cleaning.clean_ratings(r.repartition(13, "rated_at"))), 3)
    assert_same_rows(spark_rows(a), spark_rows(b), "repartitioned")


def test_orphans_count_null_and_missing_keys(spark):
    m = movies(spark, [(1, "A", "x")])
    u = users(spark, [(1, "F", 1, 1, "z")])
    r = ratings(spark, [(1, 1, 3, 1), (2, 1, 3, 1), (1, 2, 3, 1), (None, None, 3, 1), (1, 1, 9, 1)])
    got = {x.kind: x.n_ratings for x in integrity.orphan_ratings(cleaning.clean_ratings(r), m, u).collect()}
    assert got == {"unknown_movie": 2, "unknown_user": 2}
    none = integrity.orphan_ratings(cleaning.clean_ratings(ratings(spark, [(1, 1, 3, 1)])), m, u)
    assert {x.kind: x.n_ratings for x in none.collect()} == {"unknown_movie": 0, "unknown_user": 0}


def test_conflicting_keys_count_versions(spark):
    m = movies(spark, [(1, "A", "x"), (1, "A", "x"), (1, "A ", "x"), (2, "B", None)])
    u = users(spark, [(5, "F", 1, 1, "z"), (5, "f", 1, 1, "z")])
    got = {(x.table_name, x.id): x.n_versions for x in quality.conflicting_keys({"movies": (m, "movie_id"), "users": (u, "user_id")}).collect()}
    assert got == {("movies", 1): 2, ("users", 5): 2}


def test_genres_are_normalised(spark):
    m = movies(spark, [(1, "A", "Drama| drama |Comedy||(no genres listed)"), (1, "A", "COMEDY"), (2, "B", None), (3, "C", "(No Genres Listed)")])
    got = sorted((x.movie_id, x.genre) for x in movie_ops.movie_genres(m).collect())
    assert got == [(1, "comedy"), (1, "drama")]


def test_release_year_reads_a_final_bracketed_year(spark):
    from reelstats.functions.columns import release_year

    df = spark.createDataFrame([("A (1999)",), ("B (1999) ",), ("C (1999):",), ("D",), (None,), ("E (99)",), ("F (2000) (2001)",)], "title string")
    got = [r[0] for r in df.select(release_year("title")).collect()]
    assert got == [1999, 1999, None, None, None, None, 2001]


def test_second_write_replaces_the_first(spark, scratch_dir):
    path = os.path.join(scratch_dir, "out")
    write_parquet(ratings(spark, [(1, 1, 1, 1)] * 5).repartition(4), path)
    write_parquet(ratings(spark, [(2, 2, 2, 2), (3, 3, 3, 3)]).repartition(3), path, num_files=1)
    assert sorted(r.user_id for r in spark.read.parquet(path).collect()) == [2, 3]
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1


def test_incremental_statistics_ignore_a_rerun_and_batch_order(spark, scratch_dir):
    from reelstats.operators.incremental import MovieStatsStore

    a = ratings(spark, [(1, 1, 5, 1), (2, 1, 3, 2), (3, None, 2, 3)])
    b = ratings(spark, [(1, 1, 5, 1), (4, 2, 1, 4)])
    first = MovieStatsStore(os.path.join(scratch_dir, "ab"))
    assert first.apply(spark, "a", a) and first.apply(spark, "b", b)
    assert not first.apply(spark, "a", a)
    second = MovieStatsStore(os.path.join(scratch_dir, "ba"))
    second.apply(spark, "b", b)
    second.apply(spark, "a", a)
    expected = [(1, 3, 5, 3, 13 / 3), (2, 1, 1, 1, 1.0), (None, 1, 2, 2, 2.0)]
    assert_same_rows(spark_rows(first.statistics(spark)), expected, "a then b")
    assert_same_rows(spark_rows(second.statistics(spark)), expected, "b then a")


def test_merge_keeps_the_best_row_and_is_idempotent(spark, scratch_dir):
    from reelstats.operators.incremental import best_pair_table

    table = best_pair_table(os.path.join(scratch_dir, "best"))
    table.replace(ratings(spark, [(1, 1, 3, 10), (1, 2, 5, 10), (None, 3, 4, None)]))
    batch = ratings(spark, [(1, 1, 4, 20), (1, 2, 5, 5), (2, 2, 1, 1), (None, 3, 4, 1), (1, 1, 2, 3)])
    table.add(batch)
    expected = [(1, 1, 4, 20), (1, 2, 5, 5), (2, 2, 1, 1), (None, 3, 4, None)]
    assert_same_rows(spark_rows(table.read(spark)), expected, "merged")
    # The merge wrote one row for each pair of its batch and left the three stored ones alone.
    assert table.stored(spark).count() == 3 + 4
    table.add(batch)
    assert_same_rows(spark_rows(table.read(spark)), expected, "merged twice")
    table.compact(spark)
    assert_same_rows(spark_rows(table.stored(spark)), expected, "compacted")


def test_stopped_compaction_loses_nothing(spark, scratch_dir, monkeypatch):
    from reelstats.operators.incremental import best_pair_table
    from reelstats.sources.published import PublishedFolder

    table = best_pair_table(os.path.join(scratch_dir, "best"))
    table.replace(ratings(spark, [(1, 1, 3, 10)]))
    table.add(ratings(spark, [(1, 1, 4, 20), (2, 1, 1, 1)]))
    with monkeypatch.context() as patch:
        patch.setattr(PublishedFolder, "switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact(spark)
    table.add(ratings(spark, [(3, 1, 2, 1)]))
    expected = [(1, 1, 4, 20), (2, 1, 1, 1), (3, 1, 2, 1)]
    assert_same_rows(spark_rows(table.read(spark)), expected, "after the stop")
    table.compact(spark)
    assert_same_rows(spark_rows(table.read(spark)), expected, "compacted")


def test_absurd_times_do_not_fail(spark):
    from reelstats.operators import activity

    df = ratings(spark, [(1, 1, 3, 9_200_000_000_000_000_000), (1, 2, 4, -9_000_000_000_000_000), (1, 3, 5, 86400 * 31)])
    months = {r.month: r.n_ratings for r in activity.ratings_per_month(df).collect()}
    assert months["1970-02"] == 1 and "null-null" not in months


def test_merge_into_a_new_table(spark, scratch_dir):
    from reelstats.operators.incremental import best_pair_table

    table = best_pair_table(os.path.join(scratch_dir, "fresh"))
    assert table.read(spark).count() == 0
    table.add(ratings(spark, [(1, 1, 3, 10), (1, 1, 4, 20)]))
    assert spark_rows(table.read(spark)) == [(1, 1, 4, 20)]
