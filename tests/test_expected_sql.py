"""Every job that has an expected-result SQL statement must return the same rows
(as a multiset, floats to 9 decimals) and column names as DuckDB running
that statement over the same Parquet tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import reelstats.plans
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def _pairs():
    found = []
    for info in pkgutil.iter_modules(reelstats.plans.__path__):
        module = importlib.import_module(f"reelstats.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=f"{info.name}.{job.__name__}"))
    return found


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_expected_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    names, expected = duckdb_rows(data_dir, sql)
    assert df.columns == names
    assert_same_rows(spark_rows(df), expected, job.__name__)
