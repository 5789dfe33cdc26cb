"""The report command line."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from reelstats.plans import cli


def test_reports_are_discovered():
    reports = cli.available_reports()
    for name in ("movies_with_stats", "top3_titles", "users_by_age", "ratings_batch_job", "stream_top3_per_user"):
        assert name in reports
    assert "split_by_time" not in reports and "run" not in reports


def test_cli_writes_a_report(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "stats")
    cli.main(["movies_with_stats", "--data", sf_small, "--output", out, "--num-files", "1"])
    table = pq.read_table(out)
    assert table.column_names == ["movie_id", "title", "genres", "max_rating", "min_rating", "avg_rating"]
    assert table.num_rows == spark.read.parquet(os.path.join(sf_small, "movies.parquet")).distinct().count()
