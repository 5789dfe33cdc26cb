"""Sketch-based reports against exact answers, within their error bounds."""

from __future__ import annotations

import os

import numpy as np
import pytest

from reelstats.plans import inputs, sketch_reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    clean = inputs.clean_ratings(spark, data_dir).toPandas()
    return data_dir, clean


def test_distinct_raters_within_bounds(spark, case):
    data_dir, clean = case
    rated = clean.dropna(subset=["movie_id"])
    exact = rated.groupby("movie_id").agg(n=("rating", "size"), users=("user_id", "nunique"))
    got = sketch_reports.approx_distinct_raters_per_movie(spark, data_dir).toPandas().set_index("movie_id")
    assert set(got.index) == set(exact.index)
    joined = exact.join(got)
    assert (joined.n == joined.n_ratings).all()
    err = (joined.est_users - joined.users).abs()
    assert (err <= 0.15 * joined.users).all()
    assert (err <= 0.05 * joined.users).mean() >= 0.99
    assert ((joined.est_users == 0) == (joined.users == 0)).all()


def test_median_rank_error(spark, case):
    data_dir, clean = case
    got = sketch_reports.approx_median_rating_per_movie(spark, data_dir).toPandas().set_index("movie_id")
    for movie, values in clean.dropna(subset=["movie_id"]).groupby("movie_id").rating:
        v = np.asarray(values)
        m = got.loc[movie, "median_rating"]
        assert got.loc[movie, "n_ratings"] == len(v)
        assert m in set(v)
        assert (v <= m).mean() >= 0.49 and (v >= m).mean() >= 0.49


def test_heavy_hitters(spark, case):
    data_dir, clean = case
    rated = clean.dropna(subset=["movie_id"])
    total = len(rated)
    counts = rated.groupby("movie_id").size()
    got = sketch_reports.approx_most_rated_movies(spark, data_dir).toPandas().set_index("movie_id")
    assert set(counts[counts >= 0.01 * total].index) <= set(got.index)
    assert not set(counts[counts < 0.005 * total].index) & set(got.index)
    for movie, row in got.iterrows():
        assert abs(row.est_ratings - counts[movie]) <= 0.001 * total


def test_activity_percentiles(spark, case):
    data_dir, clean = case
    activity = np.sort(clean.dropna(subset=["user_id"]).groupby("user_id").size().to_numpy())
    users = len(activity)
    got = sketch_reports.approx_user_activity_percentiles(spark, data_dir).collect()
    assert [r.percentile for r in got] == [0.5, 0.9, 0.99, 0.999]
    for row in got:
        ranks = np.nonzero(activity == row.n_ratings)[0] + 1
        target = row.percentile * users
        assert ranks.size and np.min(np.abs(ranks - target)) <= max(0.001 * users, 1)
