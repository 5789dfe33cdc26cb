"""Every report returns exactly its documented columns and types."""

from __future__ import annotations

import pytest

from reelstats.plans import cli

SCHEMAS = {
    "apply_delivery": "dataset string, n_before bigint, n_added bigint, n_removed bigint, n_after bigint",
    "approx_distinct_raters_per_movie": "movie_id bigint, n_ratings bigint, est_users bigint",
    "approx_median_rating_per_movie": "movie_id bigint, n_ratings bigint, median_rating int",
    "approx_most_rated_movies": "movie_id bigint, est_ratings bigint",
    "approx_user_activity_percentiles": "percentile double, n_ratings bigint",
    "avg_rating_by_age": "age int, avg_rating double",
    "avg_rating_by_gender": "gender string, avg_rating double",
    "avg_rating_by_genre": "genre string, n_movies bigint, n_ratings bigint, avg_rating double",
    "avg_rating_by_occupation": "occupation int, avg_rating double",
    "avg_rating_by_release_year": "release_year int, n_movies bigint, n_ratings bigint, avg_rating double",
    "avg_rating_cube": "age int, gender string, occupation int, rolled_up int, n_ratings bigint, avg_rating double",
    "avg_rating_summary": "dimension string, segment string, n_ratings bigint, avg_rating double",
    "best_rating_per_pair": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "clean_movies": "movie_id bigint, title string, genres string",
    "clean_ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "clean_users": "user_id bigint, gender string, age int, occupation int, zip_code string",
    "cleaning_summary": "table_name string, n_raw bigint, n_duplicates_removed bigint, n_invalid_removed bigint, n_clean bigint",
    "conflicting_keys": "table_name string, id bigint, n_versions bigint",
    "demographic_summary": "dimension string, segment string, n_users bigint",
    "distinct_raters_by_segment": "age int, n_users bigint, n_movies bigint, n_ratings bigint",
    "erase_inactive_users": "dataset string, n_before bigint, n_added bigint, n_removed bigint, n_after bigint",
    "drop_duplicate_rows": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "duplicate_count": "table_name string, n_duplicates bigint",
    "gender_rating_gap": "movie_id bigint, n_f bigint, avg_f double, n_m bigint, avg_m double, gap double",
    "genre_preferences_by_age": "age int, genre string, n_ratings bigint, avg_rating double",
    "incremental_movie_stats": "movie_id bigint, n_ratings bigint, max_rating int, min_rating int, avg_rating double",
    "item_similarity_top_k": "movie_id bigint, rank int, similar_movie_id bigint, n_common bigint, similarity double",
    "latest_rating_per_pair": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "merge_rating_batches": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "movie_genres": "movie_id bigint, genre string",
    "movie_standing_at_rating": "user_id bigint, movie_id bigint, rating int, rated_at bigint, n_before bigint, avg_before double",
    "movie_popularity_rank": "movie_id bigint, n_ratings bigint, n_users bigint, popularity_rank int",
    "movies_with_stats": "movie_id bigint, title string, genres string, max_rating int, min_rating int, avg_rating double",
    "null_counts": "table_name string, column_name string, n_null bigint",
    "orphan_ratings": "kind string, n_ratings bigint",
    "parse_movie_lines": "movie_id bigint, title string, genres string",
    "parse_rating_lines": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "parse_user_lines": "user_id bigint, gender string, age int, occupation int, zip_code string",
    "predict_ratings_holdout": "user_id bigint, movie_id bigint, rating int, rated_at bigint, prediction double",
    "preferences_by_age": "movie_id bigint, age int, avg_rating double, title string, genres string",
    "preferences_by_gender": "movie_id bigint, gender string, avg_rating double, title string, genres string",
    "preferences_by_occupation": "movie_id bigint, occupation int, avg_rating double, title string, genres string",
    "preferences_head": "position int, movie_id bigint, age int, avg_rating double, title string, genres string",
    "quality_report": "table_name string, column_name string, n_null bigint, n_rows bigint, n_duplicates bigint",
    "quarantine_invalid_ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint, reason string",
    "rater_reliability": "kind string, id bigint, n_ratings bigint, value double",
    "rater_retention": "cohort string, months_later int, n_users bigint, n_active bigint, retention double",
    "rating_sessions": "user_id bigint, started_at bigint, ended_at bigint, n_ratings bigint, n_movies bigint, avg_rating double",
    "rating_biases": "kind string, id bigint, bias double, mu double",
    "rating_distribution": "movie_id bigint, rating int, n_ratings bigint",
    "rating_stats": "movie_id bigint, max_rating int, min_rating int, avg_rating double",
    "ratings_batch_job": "dataset string, n_rows bigint",
    "ratings_per_month": "month string, n_ratings bigint, n_users bigint, avg_rating double",
    "ratings_with_users": "user_id bigint, movie_id bigint, rating int, rated_at bigint, gender string, age int, occupation int, zip_code string",
    "recommend_top10_per_user": "user_id bigint, position int, movie_id bigint",
    "reject_invalid_ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "repeat_ratings": "user_id bigint, movie_id bigint, n_ratings bigint, min_rating int, max_rating int, first_rated_at bigint, last_rated_at bigint",
    "stored_ratings_with_users": "user_id bigint, movie_id bigint, rating int, rated_at bigint, gender string, age int, occupation int, zip_code string",
    "stream_avg_rating_summary": "dimension string, segment string, n_ratings bigint, avg_rating double",
    "stream_clean_ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "stream_movie_stats": "movie_id bigint, n_ratings bigint, max_rating int, min_rating int, avg_rating double",
    "stream_rating_lines": "line_id bigint, user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "stream_ratings_per_day": "day date, n_ratings bigint, avg_rating double",
    "stream_top3_per_user": "user_id bigint, movie_id bigint, rating int, rated_at bigint, rank int",
    "taste_groups": "user_id bigint, taste_group int",
    "taste_profiles": "kind string, id bigint, base double, factors array<double>",
    "table_shape": "table_name string, n_rows bigint, n_columns int",
    "top3_titles": "user_id bigint, title string, rating int",
    "top_k_per_user": "user_id bigint, movie_id bigint, rating int, rated_at bigint, rank int",
    "top_movies_by_segment": "age int, position int, movie_id bigint, avg_rating double, n_ratings bigint",
    "top_rated_movies": "position int, movie_id bigint, title string, genres string, max_rating int, min_rating int, avg_rating double",
    "unknown_movie_ids": "movie_id bigint, n_ratings bigint, n_users bigint",
    "unrated_count": "n_unrated bigint",
    "unrated_movies": "movie_id bigint",
    "user_activity_profile": "user_id bigint, n_ratings bigint, n_movies bigint, avg_rating double, first_rated_at bigint, last_rated_at bigint",
    "user_normalized_ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint, user_mean double, z_score double",
    "users_by_age": "age int, n_users bigint",
    "users_by_gender": "gender string, n_users bigint",
    "users_by_occupation": "occupation int, n_users bigint",
    "users_without_ratings": "user_id bigint",
    "write_clean_tables": "dataset string, n_rows bigint",
    "write_stats_single_file": "movie_id bigint, title string, genres string, max_rating int, min_rating int, avg_rating double",
}


def test_every_report_has_a_schema():
    assert set(SCHEMAS) == set(cli.available_reports())


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_report_schema(spark, sf_small, name):
    df = cli.available_reports()[name](spark, sf_small)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
