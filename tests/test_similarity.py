"""Similar movies against a plain count over common raters, for tiles of any size."""

from __future__ import annotations

import random
from math import sqrt

import pytest

from reelstats.operators.similarity import similar_movies
from reelstats.schemas import RATINGS
from tests.compare import assert_same_rows, spark_rows


def rows() -> list[tuple]:
    """Made-up ratings: user 1 and movie 1 are in most of them, some pairs are rated again, some ids are missing."""
    rng = random.Random(8)
    out = [(1, m, rng.randint(1, 5), 5) for m in range(1, 30)] + [(u, 1, rng.randint(1, 5), 5) for u in range(2, 40)]
    out += [(rng.randint(2, 40), rng.randint(2, 30), rng.randint(1, 5), rng.randint(1, 9)) for _ in range(500)]
    out += [(u, 31, 3, 1) for u in range(1, 40)]
    return [*set(out), (None, 1, 5, 1), (1, None, 5, 1), (41, 32, 5, None)]


def expected(k: int) -> list[tuple]:
    latest = {}
    for user, movie, rating, time in sorted(rows(), key=lambda r: (r[3] or 0, r[2])):
        if user is not None and movie is not None:
            latest.setdefault(movie, {})[user] = rating
    out = []
    for movie, own in latest.items():
        found = []
        for other, theirs in latest.items():
            pairs = [(own[u], theirs[u]) for u in own.keys() & theirs.keys()]
            n, x, y = len(pairs), sum(a for a, _ in pairs), sum(b for _, b in pairs)
            spread = sqrt(n * sum(a * a for a, _ in pairs) - x * x) * sqrt(n * sum(b * b for _, b in pairs) - y * y)
            top = (n * sum(a * b for a, b in pairs) - x * y) * (n / (n + 50))
            if other != movie and spread and top > 0:
                found.append((-top / spread, -n, other))
        out += [(movie, rank, other, -n, -s) for rank, (s, n, other) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.mark.parametrize("k,block,part", [(3, 1000, 1000), (3, 6, 1000), (40, 6, 1000), (3, 6, 40), (3, 1000, 50)])
def test_equals_a_plain_count(spark, k, block, part):
    ratings = spark.createDataFrame(rows(), RATINGS)
    assert len(expected(k)) > 80
    assert_same_rows(spark_rows(similar_movies(ratings, k, block, part)), expected(k))


def test_without_ratings(spark):
    assert similar_movies(spark.createDataFrame([], RATINGS)).count() == 0
