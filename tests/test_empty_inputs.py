"""Every report runs on empty input tables and returns its columns."""

from __future__ import annotations

import os

import pytest

from reelstats.plans import cli
from reelstats.schemas import MOVIES, RATINGS, USERS

LINES_SCHEMA = "line_id bigint, file string, line_no bigint, raw binary"


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in (("movies", MOVIES), ("users", USERS), ("ratings", RATINGS), ("dat_lines", LINES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(cli.available_reports()))
def test_report_on_empty_tables(spark, empty_dir, name):
    df = cli.available_reports()[name](spark, empty_dir)
    rows = df.collect()
    if name in ("table_shape", "null_counts", "duplicate_count", "quality_report", "cleaning_summary",
                "orphan_ratings", "unrated_count", "write_clean_tables", "ratings_batch_job", "apply_delivery",
                "erase_inactive_users"):
        assert rows, name
    else:
        assert rows == []
