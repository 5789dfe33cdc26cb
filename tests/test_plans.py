"""Physical plan checks: work stays in the JVM, filters and projections
reach the Parquet scan, and top-k pruning happens before the shuffle."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import reelstats.plans
from reelstats.plans import cleaning_reports, movie_reports, user_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sql_jobs():
    jobs = []
    for info in pkgutil.iter_modules(reelstats.plans.__path__):
        if info.name in ("stream_reports", "incremental_reports", "writes", "batch_job", "model_reports", "deliveries"):
            continue
        module = importlib.import_module(f"reelstats.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    jobs.append(pytest.param(job, id=job.__name__))
    return jobs


@pytest.mark.parametrize("job", _sql_jobs())
def test_no_python_evaluation(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_range_rule_is_pushed_into_the_scan(spark, sf_small):
    text = plan_text(cleaning_reports.reject_invalid_ratings(spark, sf_small))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)]" in text


def test_scans_read_only_needed_columns(spark, sf_small):
    text = plan_text(cleaning_reports.unrated_movies(spark, sf_small))
    assert "ReadSchema: struct<movie_id:bigint>" in text
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in text


def test_quality_report_scans_each_table_once(spark, sf_small):
    text = plan_text(cleaning_reports.quality_report(spark, sf_small))
    assert text.count("FileScan parquet") == 3


def test_top_k_prunes_before_the_shuffle(spark, sf_small):
    df = movie_reports.top_k_per_user(spark, sf_small)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
    assert "Partial" in text


def test_segment_means_join_users_after_reducing_ratings(spark, sf_small):
    text = plan_text(user_reports.avg_rating_summary(spark, sf_small))
    # the plan prints parents first: the per-user aggregate sits below the join
    assert text.index("Join") < text.rindex("HashAggregate")
