"""The whole batch job over '::' files written here, and its reruns."""

from __future__ import annotations

import os

from reelstats.operators import cleaning, ranking
from reelstats.operators import movies as movie_ops
from reelstats.plans import batch_job
from reelstats.schemas import MOVIES, RATINGS, USERS
from reelstats.sources.delimited import read_delimited
from tests.compare import assert_same_rows, spark_rows

# Made-up delivery: a Latin-1 title, a quoted title, a repeated line, a
# header in the users file, bad numbers and out-of-range ratings.
MOVIE_LINES = [b"1::Tin Parade (1995)::Animation|Comedy", b'2::"Quoted" (1990)::Drama', b"3::Caf\xe9 (1970):::Drama",
               b"2::\"Quoted\" (1990)::Drama", b"2::\"Quoted\" (1990)::Drama"]
USER_LINES = [b"user_id::gender::age::occupation::zip", b"1::F::25::4::12345", b"2::M::25.0::x::", b"2::M::25.0::x::"]
RATING_LINES = [b"1::1::5::100", b"1::1::5::100", b"1::2::4::101", b"1::3::4.5::102", b"2::3::6::103", b"2::1::2::104",
                b"", b"3::9::1::105", b"u4::1::3::106", b"1::3::3"]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(b"\n".join(lines) + b"\n")


def test_batch_job_writes_five_datasets_and_rerun_replaces(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "out")
    _write(src, "movies.dat", MOVIE_LINES)
    _write(src, "users.dat", USER_LINES)
    _write(src, "ratings.dat", RATING_LINES)
    result = batch_job.run_from_files(spark, src, out)
    counts = {r.dataset: r.n_rows for r in result.counts.collect()}

    m = read_delimited(spark, src, MOVIES, file_glob="movies*.dat")
    r = read_delimited(spark, src, RATINGS, file_glob="ratings*.dat")
    u = read_delimited(spark, src, USERS, file_glob="users*.dat")
    cm, cr, cu = cleaning.clean_dimension(m), cleaning.clean_ratings(r), cleaning.clean_dimension(u)
    stats = movie_ops.with_rating_stats(cm, movie_ops.rating_stats(cr))
    top = ranking.favourite_titles(ranking.top_k_per_user(ranking.best_rating_per_pair(cr), 3), cm)
    expected = {"movies": cm, "ratings": cr, "users": cu, "movies_with_stats": stats, "top_3_movies_per_user": top}
    assert counts == {name: df.count() for name, df in expected.items()}
    for name, df in expected.items():
        assert_same_rows(spark_rows(spark.read.parquet(os.path.join(out, name))), spark_rows(df), name)
    assert {x.table_name for x in result.quality.collect()} == {"movies", "users", "ratings"}
    assert spark.read.parquet(os.path.join(out, "movies")).where("movie_id = 3").first().title == "Café (1970)"

    _write(src, "ratings.dat", [b"1::2::1::200"])
    again = {r.dataset: r.n_rows for r in batch_job.run_from_files(spark, src, out).counts.collect()}
    assert again["ratings"] == 1
    assert spark_rows(spark.read.parquet(os.path.join(out, "ratings"))) == [(1, 2, 1, 200)]


def test_single_file_output(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "out")
    _write(src, "movies.dat", MOVIE_LINES)
    _write(src, "users.dat", USER_LINES)
    _write(src, "ratings.dat", RATING_LINES)
    batch_job.run_from_files(spark, src, out, num_files=1)
    for name in batch_job.DATASETS:
        files = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".parquet")]
        assert len(files) == 1, name
