"""Bias model against an exact dense solve; prediction and recommendation
against their baselines."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reelstats.operators import biases, recommend
from reelstats.plans import inputs, model_reports
from reelstats.schemas import RATINGS


def _dense_biases(df: pd.DataFrame, reg: float):
    df = df.dropna(subset=["user_id", "movie_id"])
    mu = df.rating.mean()
    users = sorted(df.user_id.unique())
    movies = sorted(df.movie_id.unique())
    index = {("user", u): k for k, u in enumerate(users)}
    index.update({("movie", m): len(users) + k for k, m in enumerate(movies)})
    a = np.eye(len(index)) * reg
    g = np.zeros(len(index))
    for u, m, r in zip(df.user_id, df.movie_id, df.rating):
        i, j = index[("user", u)], index[("movie", m)]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        g[i] += r - mu
        g[j] += r - mu
    x = np.linalg.solve(a, g)
    return mu, {key: x[k] for key, k in index.items()}


def test_biases_equal_the_exact_minimiser(spark, sf_odd):
    clean = inputs.clean_ratings(spark, sf_odd).where(F.col("user_id") < 40)
    mu, expected = _dense_biases(clean.toPandas(), 10.0)
    got = biases.fit_biases(clean, reg=10.0).collect()
    assert len(got) == len(expected)
    for row in got:
        assert abs(row.mu - mu) < 1e-12
        assert abs(row.bias - expected[(row.kind, row.id)]) < 1e-6


def test_biases_skip_rows_without_ids(spark):
    # Made-up rows: a null user and a null movie must not get a bias.
    df = spark.createDataFrame([(1, 1, 5, 1), (1, 2, 3, 2), (None, 1, 1, 3), (2, None, 1, 4), (2, 2, 4, 5)], RATINGS)
    got = {(r.kind, r.id) for r in biases.fit_biases(df).collect()}
    assert got == {("user", 1), ("user", 2), ("movie", 1), ("movie", 2)}


def test_prediction_beats_the_movie_mean(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    predicted = model_reports.predict_ratings_holdout(spark, data_dir)
    train, test = model_reports.split_by_time(model_reports.complete_clean_ratings(spark, data_dir))
    assert predicted.count() == test.count()
    rmse = predicted.select(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("m"))
    baseline = test.join(means, "movie_id").select(F.sqrt(F.avg((F.col("rating") - F.col("m")) ** 2))).first()[0]
    assert rmse <= baseline


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(500)], "movie_id bigint, score double").repartition(9)
    ranked = recommend.global_row_number(df, [F.col("score").desc(), F.col("movie_id").asc()]).toPandas()
    expected = ranked.sort_values(["score", "movie_id"], ascending=[False, True]).reset_index(drop=True)
    assert list(expected["rank"]) == list(range(1, 501))


def test_recommendations_are_unseen_and_meet_the_popularity_bar(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rec = model_reports.recommend_top10_per_user(spark, data_dir).toPandas()
    train, test = model_reports.split_by_time(model_reports.complete_clean_ratings(spark, data_dir))
    train_pd = train.toPandas()
    seen = train_pd.groupby("user_id").movie_id.apply(set).to_dict()
    movies_in_train = set(train_pd.movie_id)
    assert set(rec.user_id) == {u for u, s in seen.items() if movies_in_train - s}
    for user, group in rec.groupby("user_id"):
        assert sorted(group.position) == list(range(1, len(group) + 1))
        assert len(set(group.movie_id)) == len(group)
        assert not set(group.movie_id) & seen[user]
        assert set(group.movie_id) <= movies_in_train
        assert len(group) == min(10, len(movies_in_train - seen[user]))
    popularity = train_pd.groupby("movie_id").size().reset_index(name="n")
    order = popularity.sort_values(["n", "movie_id"], ascending=[False, True]).movie_id.tolist()
    test_sets = test.select("user_id", "movie_id").toPandas().groupby("user_id").movie_id.apply(set).to_dict()
    recs = rec.groupby("user_id").movie_id.apply(set).to_dict()
    model_hits, base_hits = [], []
    for user, wanted in test_sets.items():
        baseline = [m for m in order if m not in seen[user]][:10]
        base_hits.append(len(set(baseline) & wanted))
        model_hits.append(len(recs.get(user, set()) & wanted))
    assert np.mean(model_hits) >= 0.5 * np.mean(base_hits)


def test_recommendations_do_not_depend_on_the_join_strategy(spark, sf_small):
    train, _ = model_reports.split_by_time(model_reports.complete_clean_ratings(spark, sf_small))
    scores = recommend.popularity_scores(train)
    broadcast = sorted(tuple(r) for r in recommend.recommend_unseen(train, scores, 10).collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = sorted(tuple(r) for r in recommend.recommend_unseen(train, scores, 10).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert broadcast == merged
