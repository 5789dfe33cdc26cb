"""Streaming jobs: results after a stop and a restart equal a brute-force
computation over all rows, with nothing lost or doubled."""

from __future__ import annotations

import glob
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelstats.schemas import RATINGS
from reelstats.streaming import lines as line_streams
from reelstats.streaming import ratings as rating_streams
from reelstats.streaming.ratings import StreamPaths
from reelstats.streaming.seen import SeenRatings
from reelstats.streaming.snapshots import SnapshotTable
from tests.compare import assert_same_rows, spark_rows

DAY = 86400
T0 = 1_000_000_000

# Made-up ratings, delivered as three files.  They include a copy inside a
# file, a copy in a later file, invalid and null ratings, null ids and
# times, a later higher rating of a pair, and rows 20 days and two years late.
FILES = [
    [
        (1, 10, 4, T0),
        (1, 10, 4, T0),
        (1, 11, 3, T0 + 10),
        (2, 10, 0, T0 + 20),
        (2, 11, None, T0 + 30),
        (2, 12, 5, T0 + 40),
        (None, 10, 3, T0 + 50),
    ],
    [
        (1, 10, 4, T0),
        (1, 12, 2, T0 + 40 * DAY),
        (1, 13, 2, T0 + 40 * DAY),
        (3, None, 1, None),
        (3, 14, 6, T0 + 41 * DAY),
        (2, 12, 5, T0 + 42 * DAY),
    ],
    [
        (1, 14, 2, T0 + 20 * DAY),
        (2, 15, 1, T0 - 730 * DAY),
        (1, 10, 4, T0),
        (1, 12, 5, T0 + 45 * DAY),
        (3, None, 1, None),
        (2, 13, 3, T0 + 44 * DAY),
        (2, 13, 3, T0 + 44 * DAY),
    ],
]
ALL = [r for f in FILES for r in f]


def _write(folder: str, index: int, rows) -> None:
    table = pa.table(
        {
            "user_id": pa.array([r[0] for r in rows], pa.int64()),
            "movie_id": pa.array([r[1] for r in rows], pa.int64()),
            "rating": pa.array([r[2] for r in rows], pa.int32()),
            "rated_at": pa.array([r[3] for r in rows], pa.int64()),
        }
    )
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"part-{index:03d}.parquet"))


def _clean(rows):
    return sorted({r for r in rows if r[2] is not None and 1 <= r[2] <= 5}, key=repr)


def _top3(rows, k=3):
    best = {}
    for u, m, r, t in _clean(rows):
        key = (-r, float("-inf") if t is None else t)
        if (u, m) not in best or key < best[(u, m)][0]:
            best[(u, m)] = (key, (u, m, r, t))
    per_user = defaultdict(list)
    for (u, m), (key, row) in best.items():
        per_user[u].append((key, float("-inf") if m is None else m, row))
    out = []
    for u, items in per_user.items():
        for rank, (_, _, row) in enumerate(sorted(items)[:k], start=1):
            out.append((*row, rank))
    return out


def _run_in_two_parts(spark, scratch, start):
    src = os.path.join(scratch, "source")
    paths = StreamPaths(os.path.join(scratch, "out"))
    for i, rows in enumerate(FILES[:2]):
        _write(src, i, rows)
    for q in start(rating_streams.read_ratings_stream(spark, src, max_files_per_trigger=1), paths):
        q.awaitTermination()
    _write(src, 2, FILES[2])
    for q in start(rating_streams.read_ratings_stream(spark, src, max_files_per_trigger=1), paths):
        q.awaitTermination()
    return paths


def _as_list(q):
    return q if isinstance(q, list) else [q]


def test_clean_stream_survives_restart(spark, scratch_dir):
    paths = _run_in_two_parts(spark, scratch_dir, rating_streams.start_clean_ratings)
    assert_same_rows(spark_rows(SeenRatings(paths["clean"]).read(spark)), _clean(ALL), "clean")
    quarantined = [(*r, "null_rating" if r[2] is None else "out_of_range") for r in ALL if r[2] is None or not 1 <= r[2] <= 5]
    assert_same_rows(spark_rows(spark.read.parquet(paths["quarantine"])), quarantined, "quarantine")


def test_seen_ratings_of_a_replayed_batch(spark, scratch_dir):
    seen = SeenRatings(os.path.join(scratch_dir, "seen"))
    batches = [spark.createDataFrame(rows, RATINGS) for rows in FILES]
    new = [sorted(spark_rows(seen.add(batch, i)), key=repr) for i, batch in enumerate(batches)]
    assert sum(map(len, new)) == len(_clean(ALL))
    assert sorted(spark_rows(seen.add(batches[2], 2)), key=repr) == new[2]
    files = glob.glob(os.path.join(scratch_dir, "seen", "slot=0", "rows", "month=*", "*.parquet"))
    assert len(files) <= 8
    seen.compact(spark)
    assert_same_rows(spark_rows(seen.read(spark)), _clean(ALL), "compacted")
    assert seen.add(batches[0], 3).count() == 0


def test_top3_stream_survives_restart(spark, scratch_dir):
    paths = _run_in_two_parts(spark, scratch_dir, lambda s, p: _as_list(rating_streams.start_top3_per_user(s, p)))
    result = rating_streams.favourites_table(paths["top3_per_user"]).read(spark)
    assert_same_rows(spark_rows(result), _top3(ALL), "top3")


def test_movie_stats_stream_survives_restart(spark, scratch_dir):
    paths = _run_in_two_parts(spark, scratch_dir, lambda s, p: _as_list(rating_streams.start_movie_stats(s, p)))
    groups = defaultdict(list)
    for _, m, r, _ in _clean(ALL):
        groups[m].append(r)
    expected = [(m, len(v), max(v), min(v), sum(v) / len(v)) for m, v in groups.items()]
    assert_same_rows(spark_rows(SnapshotTable(paths["movie_stats"]).read(spark)), expected, "movie stats")


def test_ratings_per_day_stream_counts_late_rows(spark, scratch_dir):
    import datetime

    paths = _run_in_two_parts(spark, scratch_dir, lambda s, p: _as_list(rating_streams.start_ratings_per_day(s, p)))
    groups = defaultdict(list)
    for _, _, r, t in _clean(ALL):
        if t is not None:
            groups[datetime.date(1970, 1, 1) + datetime.timedelta(days=t // DAY)].append(r)
    expected = [(d, len(v), sum(v) / len(v)) for d, v in groups.items()]
    assert_same_rows(spark_rows(SnapshotTable(paths["ratings_per_day"]).read(spark)), expected, "per day")


def test_rating_lines_stream_keeps_every_line_once(spark, scratch_dir):
    # Made-up delivery lines: valid, repeated, decimal, padded, short, empty,
    # out of range and a non-numeric id.
    raw = [b"1::10::4::100", b"1::10::4::100", b"1::11::4.5::101", b"2:: 3::2::102", b"3::12::5",
           b"", b"4::13::6::103", b"u5::14::1::104", b"5::15::1::105::extra"]
    src = os.path.join(scratch_dir, "lines")
    paths = StreamPaths(os.path.join(scratch_dir, "out"))
    for part, chunk in enumerate((raw[:4], raw[4:])):
        offset = 0 if part == 0 else 4
        table = pa.table(
            {
                "line_id": pa.array(range(offset + 1, offset + len(chunk) + 1), pa.int64()),
                "file": pa.array(["ratings.dat"] * len(chunk)),
                "line_no": pa.array(range(offset + 1, offset + len(chunk) + 1), pa.int64()),
                "raw": pa.array(chunk, pa.binary()),
            }
        )
        os.makedirs(src, exist_ok=True)
        pq.write_table(table, os.path.join(src, f"part-{part}.parquet"))
        for q in line_streams.start_rating_lines(line_streams.read_lines_stream(spark, src), paths):
            q.awaitTermination()
    valid = spark_rows(spark.read.parquet(paths["ratings"]))
    assert_same_rows(valid, [(1, 1, 10, 4, 100), (2, 1, 10, 4, 100), (9, 5, 15, 1, 105)], "valid lines")
    rejected = sorted(r.line_id for r in spark.read.parquet(paths["quarantine"]).collect())
    assert rejected == [3, 4, 5, 7, 8]


def test_snapshot_table_skips_replayed_batches(spark, scratch_dir):
    table = SnapshotTable(os.path.join(scratch_dir, "snap"))
    schema = "v int"
    assert table.read(spark, schema).count() == 0
    for batch_id, value in ((0, 10), (1, 11), (2, 12)):
        assert table.write(spark.createDataFrame([(value,)], schema), batch_id)
    assert not table.write(spark.createDataFrame([(99,)], schema), 2)
    assert not table.write(spark.createDataFrame([(98,)], schema), 1)
    assert table.last_batch(spark) == 2
    assert [r.v for r in table.read(spark).collect()] == [12]
    # a gap in batch ids still alternates slots, so a batch never overwrites what it reads
    previous = table.read(spark)
    assert table.write(previous.selectExpr("v + 1 AS v"), 4)
    assert [r.v for r in table.read(spark).collect()] == [13]


def test_summary_stream_survives_restart(spark, scratch_dir):
    from reelstats.schemas import USERS

    # Made-up users, one of them twice with different attributes, one with a null gender.
    users = spark.createDataFrame(
        [(1, "F", 25, 3, "1"), (1, "F", 25, 3, "1"), (2, "M", 35, 4, "2"), (2, "M", 18, 4, "2"), (3, None, 25, 3, "3")],
        USERS,
    )
    paths = _run_in_two_parts(
        spark, scratch_dir, lambda s, p: _as_list(rating_streams.start_avg_rating_summary(s, users, p))
    )
    user_rows = {1: [("F", 25, 3)], 2: [("M", 35, 4), ("M", 18, 4)], 3: [(None, 25, 3)]}
    groups = defaultdict(list)
    for u, _, r, _ in _clean(ALL):
        for gender, age, occupation in user_rows.get(u, []):
            groups[("gender", gender)].append(r)
            groups[("age", str(age))].append(r)
            groups[("occupation", str(occupation))].append(r)
    expected = [(d, s, len(v), sum(v) / len(v)) for (d, s), v in groups.items()]
    result = SnapshotTable(paths["avg_rating_summary"]).read(spark)
    assert_same_rows(spark_rows(result), expected, "summary")
