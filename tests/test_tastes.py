"""Taste profiles and groups predict later ratings better than offsets and means alone."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.operators import biases, tastes
from reelstats.plans import model_reports


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def split(spark, data_dir):
    train, test = model_reports.split_by_time(model_reports.complete_clean_ratings(spark, data_dir))
    return train.checkpoint(), test.checkpoint()


@pytest.fixture(scope="module")
def model(split):
    return biases.fit_biases(split[0], reg=model_reports.BIAS_REG).checkpoint()


@pytest.fixture(scope="module")
def profiles(split, model):
    return tastes.taste_profiles(split[0], model).checkpoint()


def error(rows) -> float:
    return rows.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).first()[0]


def test_profiles_predict_later_ratings(split, model, profiles):
    predicted = tastes.predict(split[1], profiles)
    assert predicted.count() == split[1].count()
    assert error(predicted) <= 0.93 * error(biases.predict(split[1], model))
    sizes = profiles.select(F.size("factors").alias("n"), F.exists("factors", F.isnan).alias("bad")).distinct().collect()
    assert [(r.n, r.bad) for r in sizes] == [(10, False)]


def test_groups_share_a_taste(split, profiles):
    groups = tastes.taste_groups(profiles).toPandas().set_index("user_id")["taste_group"]
    train, test = (rows.select("user_id", "movie_id", "rating").toPandas() for rows in split)
    assert set(groups) == set(range(1, 9)) and set(groups.index) == set(train["user_id"])
    means = train.groupby("user_id")["rating"].mean()
    for rows in (train, test):
        rows["deviation"] = rows["rating"] - rows["user_id"].map(means)
        rows["taste"] = rows["user_id"].map(groups)
    everyone = test["movie_id"].map(train.groupby("movie_id")["deviation"].mean())
    alike = test.join(train.groupby(["movie_id", "taste"])["deviation"].mean().rename("guess"), ["movie_id", "taste"])["guess"]
    errors = [np.sqrt(np.mean((guess - test["deviation"]) ** 2)) for guess in (alike.fillna(everyone), everyone)]
    assert errors[0] <= 0.96 * errors[1]
