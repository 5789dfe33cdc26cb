"""Published datasets change together, and deliveries and erasures change the right rows."""

from __future__ import annotations

import glob
import os

import pytest

from reelstats.plans import deliveries
from reelstats.plans.batch_job import DATASETS
from reelstats.schemas import MOVIES, RATINGS, USERS
from reelstats.sources.published import PublishedFolder
from tests.compare import assert_same_rows, spark_rows

# Made-up tables: an id with two rows, null ids, and a user whose only rating is old.
STORED = {
    "movies": [(1, "One (1990)", "Drama"), (1, "One again", None), (2, "Two", "Comedy"), (3, None, None)],
    "users": [(1, "F", 25, 1, "1"), (2, "M", 35, 2, "2"), (None, "M", 1, 1, "0"), (7, "F", 18, 3, "7")],
    "ratings": [(1, 1, 5, 900), (1, 2, 3, 100), (2, 2, 4, 100), (None, 1, 2, 100), (3, 3, 1, None), (3, 9, 1, 50)],
}
DELIVERED = {
    "movies": [(1, "One (1990)", "Drama"), (4, "Four", "Drama"), (4, "Four", "Drama"), (3, "Three", None)],
    "users": [(2, "M", 45, 2, "2"), (2, "M", 50, 2, "2"), (None, None, None, None, None)],
    "ratings": [(1, 1, 5, 900), (2, 4, 5, 950), (2, 4, 5, 950), (2, 2, 9, 960), (8, 1, 1, 970)],
}
SCHEMAS = {"movies": MOVIES, "users": USERS, "ratings": RATINGS}


def tables(spark, rows: dict) -> dict:
    return {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in ("movies", "users", "ratings")}


@pytest.fixture()
def folder(spark, scratch_dir):
    out = PublishedFolder(os.path.join(scratch_dir, "published"))
    deliveries.publish(spark, out, tables(spark, STORED))
    return out


def published(spark, folder) -> dict:
    return {name: sorted(spark_rows(folder.read(spark, name)), key=repr) for name in DATASETS}


def test_delivery(spark, folder):
    report = {r[0]: tuple(r[1:]) for r in deliveries.deliver(spark, folder, **tables(spark, DELIVERED)).collect()}
    assert report == {
        "movies": (4, 2, 2, 4),
        "users": (4, 3, 2, 5),
        "ratings": (6, 2, 0, 8),
        # Movie 1 has a new mean and one row less; 3 has its title; 4 is new.
        "movies_with_stats": (4, 3, 3, 4),
        # Title 'One again' no longer doubles two users' favourites; 3 has its title; users 2 and 8 have new ones.
        "top_3_movies_per_user": (8, 3, 3, 8),
    }
    rows = published(spark, folder)
    assert_same_rows(rows["movies"], [(1, "One (1990)", "Drama"), (2, "Two", "Comedy"), (3, "Three", None), (4, "Four", "Drama")])
    assert_same_rows(rows["ratings"], [*STORED["ratings"], (2, 4, 5, 950), (8, 1, 1, 970)])
    assert (4, "Four", "Drama", 5, 5, 5.0) in rows["movies_with_stats"] and (2, "Four", 5) in rows["top_3_movies_per_user"]
    again = deliveries.deliver(spark, folder, **tables(spark, DELIVERED)).collect()
    assert all(r.n_added == r.n_removed == 0 and r.n_before == r.n_after == report[r.dataset][3] for r in again)
    assert published(spark, folder) == rows


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_a_stopped_run_changes_nothing_and_its_rerun_everything(spark, folder, monkeypatch, stop_after):
    before, writes = published(spark, folder), []

    def write(*arguments):
        if len(writes) == stop_after:
            raise RuntimeError("stopped")
        writes.append(arguments)
        return real(*arguments)

    real = deliveries.write_datasets
    monkeypatch.setattr(deliveries, "write_datasets", write)
    if stop_after == 2:
        monkeypatch.setattr(PublishedFolder, "switch", lambda *_: write())
    with pytest.raises(RuntimeError, match="stopped"):
        deliveries.deliver(spark, folder, **tables(spark, DELIVERED))
    assert published(spark, folder) == before
    monkeypatch.undo()
    deliveries.deliver(spark, folder, **tables(spark, DELIVERED))
    assert len(published(spark, folder)["ratings"]) == 8


def test_no_file_keeps_an_erased_user(spark, folder):
    report = {r.dataset: r for r in deliveries.erase_users(spark, folder, 500).collect()}
    assert (report["users"].n_removed, report["ratings"].n_removed, report["movies"].n_removed) == (1, 1, 0)
    rows = published(spark, folder)
    assert {r[0] for r in rows["users"]} == {1, None, 7} and {r[0] for r in rows["ratings"]} == {1, None, 3}
    for name in ("users", "ratings", "top_3_movies_per_user"):
        files = glob.glob(os.path.join(folder.root, "slot=*", name, "*.parquet"))
        assert files and spark.read.parquet(*files).where("user_id = 2").count() == 0
    again = deliveries.erase_users(spark, folder, 500).collect()
    assert all(r.n_added == r.n_removed == 0 for r in again)
