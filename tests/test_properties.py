"""Property tests: random small tables (made up by Hypothesis, with many
ties, copies, nulls and out-of-range ratings) against brute-force Python."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstats.operators import cleaning, movies, quality, ranking
from reelstats.schemas import RATINGS
from tests.compare import assert_same_rows, spark_rows


def maybe(strategy):
    """A value of ``strategy`` or null."""
    return st.one_of(st.none(), strategy)


row = st.tuples(
    maybe(st.integers(1, 4)),
    maybe(st.integers(1, 5)),
    maybe(st.integers(-1, 7)),
    maybe(st.integers(0, 3)),
)
tables = st.lists(row, min_size=0, max_size=40).flatmap(
    lambda base: st.lists(st.sampled_from(base), max_size=10).map(lambda copies: base + copies) if base else st.just(base)
)


def _clean(rows):
    return {r for r in rows if r[2] is not None and 1 <= r[2] <= 5}


def _null_first(v):
    return (0, 0) if v is None else (1, v)


def _top3(rows):
    best = {}
    for u, m, r, t in _clean(rows):
        key = (-r, _null_first(t))
        if (u, m) not in best or key < best[(u, m)][0]:
            best[(u, m)] = (key, (u, m, r, t))
    per_user = defaultdict(list)
    for (u, m), (key, picked) in best.items():
        per_user[u].append((key, _null_first(m), picked))
    out = []
    for items in per_user.values():
        for rank, (_, _, picked) in enumerate(sorted(items)[:3], start=1):
            out.append((*picked, rank))
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=tables)
def test_cleaning_profile_and_favourites(spark, rows):
    df = spark.createDataFrame(rows, RATINGS)
    assert_same_rows(spark_rows(cleaning.clean_ratings(df)), list(_clean(rows)), "clean")
    dups = quality.duplicate_count({"ratings": df}).first().n_duplicates
    assert dups == len(rows) - len(set(rows))
    top = ranking.top_k_per_user(ranking.best_rating_per_pair(cleaning.clean_ratings(df)), 3)
    assert_same_rows(spark_rows(top), _top3(rows), "top3")


@SETTINGS
@given(rows=tables)
def test_movie_statistics(spark, rows):
    df = spark.createDataFrame(rows, RATINGS)
    groups = defaultdict(list)
    for _, m, r, _ in _clean(rows):
        groups[m].append(r)
    expected = [(m, max(v), min(v), sum(v) / len(v)) for m, v in groups.items()]
    assert_same_rows(spark_rows(movies.rating_stats(cleaning.clean_ratings(df))), expected, "stats")
