"""Nearest vectors against all distances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import neighbours
from reelstats.llm.neighbours import hilbert_index, nearest_vectors


@pytest.mark.parametrize(("directions", "bits"), [(2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_on_the_grid(directions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * directions), -1).reshape(-1, directions)
    places = hilbert_index(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def plain_search(rows: list[tuple], k: int) -> list[tuple]:
    usable = [
        (vec_id, np.array([*vector, *[0.0] * (12 - len(vector))]))
        for vec_id, vector in rows
        if vec_id is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)
    ]
    out = []
    for own, (query, a) in enumerate(usable):
        if query % 10 == 0:
            near = sorted((float(np.sqrt(((a - b) ** 2).sum())), i) for n, (i, b) in enumerate(usable) if n != own)
            out += [(query, rank, i, round(score, 9)) for rank, (score, i) in enumerate(near[:k], 1)]
    return sorted(out)


def vectors() -> list[tuple]:
    """Groups of near vectors, copies, ties and rows that hold no usable vector."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12)) * 5
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * (0.1 if i % 2 else 1)).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)]
    rows += [(2000 + i, [0.5 * (-1) ** i, 0.0]) for i in range(8)]
    rows += [(3000, None), (3010, [0.0] * 12), (3020, [math.nan] * 12), (3030, [1.0, None]), (3040, []), (3050, [math.inf, 1.0]), (None, rows[0][1])]
    return [*rows, rows[10], (20, rows[31][1])]


@pytest.mark.parametrize("small", [False, True])
def test_neighbours_equal_all_distances(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(neighbours, "STRETCH", 40)
        monkeypatch.setattr(neighbours, "TOGETHER", 15)
    table = spark.createDataFrame([(*r, "x") for r in vectors()], "vec_id long, embedding array<double>, stretch string").repartition(3)
    got = nearest_vectors(table, F.col("vec_id") % 10 == 0, 10)
    assert sorted((*r[:3], round(r.score, 9)) for r in got.collect()) == plain_search(vectors(), 10)


def test_few_vectors(spark):
    rows = [(0, [1.0, 2.0]), (10, [1.0, 2.0]), (3, [4.0, 6.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 10, 0.0), (0, 2, 3, 5.0), (10, 1, 0, 0.0), (10, 2, 3, 5.0)]
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert nearest_vectors(table.limit(1), F.col("vec_id") % 10 == 0).count() == 0
