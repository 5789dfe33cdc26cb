"""Standings, sessions and retention across stretches, against plain loops; reliability against a dense solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelstats.operators import timelines
from reelstats.operators.reliability import rater_reliability
from reelstats.schemas import RATINGS
from tests.compare import assert_same_rows, spark_rows

LONG = 2**63 - 1


def rows() -> list[tuple]:
    """Made-up ratings: one user and one movie hold a third each, many share a second, some times are extreme."""
    rng = random.Random(6)
    out = {
        (1 if i % 3 else rng.randint(2, 6), 1 if i % 3 == 1 else rng.randint(2, 9), rng.randint(1, 5), 10**9 + rng.randint(0, 90) * 450)
        for i in range(400)
    }
    return [*out, (None, 1, 3, 10**9), (1, None, 3, 10**9 + 7), (1, 1, 3, None), (9, 1, 2, -LONG - 1), (9, 1, 4, LONG), (9, None, 4, LONG - 1800)]


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(rows(), RATINGS).repartition(5)


@pytest.mark.parametrize("length", [7, 100_000])
def test_standing_equals_a_plain_count(ratings, length):
    expected = []
    for row in rows():
        if row[1] is not None and row[3] is not None:
            before = [r[2] for r in rows() if r[1] == row[1] and r[3] is not None and r[3] < row[3]]
            expected.append((*row, len(before), sum(before) / len(before) if before else None))
    assert_same_rows(spark_rows(timelines.movie_standing(ratings, length)), expected)


@pytest.mark.parametrize("length", [7, 100_000])
def test_sessions_equal_a_plain_scan(ratings, length):
    expected = []
    for user in {r[0] for r in rows()} - {None}:
        own = sorted((r for r in rows() if r[0] == user and r[3] is not None), key=lambda r: r[3])
        sessions = [[own[0]]]
        for earlier, row in zip(own, own[1:], strict=False):
            sessions.append([row]) if row[3] - earlier[3] > 1800 else sessions[-1].append(row)
        for s in sessions:
            stars = [r[2] for r in s]
            expected.append((user, s[0][3], s[-1][3], len(s), len({r[1] for r in s} - {None}), sum(stars) / len(s)))
    assert len(expected) > 12
    assert_same_rows(spark_rows(timelines.rating_sessions(ratings, length=length)), expected)


def test_retention(spark):
    # Made-up ratings: user 1 in December 2001 and March 2002, users 2 and 3 in December, 3 before the year 100.
    times = [(1, 1009756800), (1, 1009756801), (1, 1015000000), (2, 1009800000), (3, -60000000000), (3, 1009800000), (4, LONG), (None, 0)]
    table = spark.createDataFrame([(u, 1, 3, t) for u, t in times], RATINGS)
    expected = [("0068-09", 0, 1, 1, 1.0), ("0068-09", 23199, 1, 1, 1.0), ("2001-12", 0, 2, 2, 1.0), ("2001-12", 3, 2, 1, 0.5)]
    assert_same_rows(spark_rows(timelines.rater_retention(table)), expected)


def test_reliability_equals_a_dense_solution(ratings):
    known = [r for r in rows() if r[0] is not None and r[1] is not None]
    users, movies = (sorted({r[i] for r in known}) for i in (0, 1))
    u, m = (np.array([ids.index(r[i]) for r in known]) for i, ids in ((0, users), (1, movies)))
    stars = np.array([r[2] for r in known], float)
    weight = np.ones(len(users))
    for _ in range(20):
        score = (10 * stars.mean() + np.bincount(m, weight[u] * stars)) / (10 + np.bincount(m, weight[u]))
        weight = (10 + np.bincount(u)) / (10 + np.bincount(u, (stars - score[m]) ** 2))
    expected = [("movie", i, int(n), float(x)) for i, n, x in zip(movies, np.bincount(m), score, strict=True)]
    expected += [("user", i, int(n), float(x)) for i, n, x in zip(users, np.bincount(u), weight, strict=True)]
    assert_same_rows(spark_rows(rater_reliability(ratings)), expected)
    assert rater_reliability(ratings.limit(0)).count() == 0
