"""The whole batch job: parse the delivered ``::`` files, profile and clean
them, compute movie statistics and each user's favourites, and write five
Parquet datasets.

Run it from the command line::

    python -m reelstats.plans.batch_job --input DIR --output DIR

``--input`` holds ``movies*.dat``, ``users*.dat`` and ``ratings*.dat``.
The cleaned tables are written first and the statistics are computed from
what was written, which cuts the lineage: a lost executor recomputes from
the written files, not from the raw text.  Each run overwrites all five
datasets, so a rerun after a stop leaves five datasets of one complete run.
"""

from __future__ import annotations

import argparse
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.columns import valid_rating
from reelstats.operators import cleaning, quality, ranking
from reelstats.operators import movies as movie_ops
from reelstats.plans.writes import dataset_counts, write_datasets
from reelstats.schemas import MOVIES, RATINGS, USERS
from reelstats.session import build_session, checkpoint_root, work_dir
from reelstats.sources.delimited import parse_delivered_lines, read_delimited
from reelstats.sources.tables import read_table

log = logging.getLogger(__name__)

DATASETS = ("movies", "ratings", "users", "movies_with_stats", "top_3_movies_per_user")


@dataclass
class BatchResult:
    """What a run wrote: the dataset paths, the row counts read back and the
    quality report of the parsed inputs."""

    paths: dict[str, str]
    counts: DataFrame
    quality: DataFrame


def profile_and_clean(spark: SparkSession, parsed: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The quality report of parsed movies, users and ratings, which is logged too, and the cleaned tables.

    Each table is grouped by its full row once (one scan of the text, one
    shuffle) and materialised in the checkpoint folder; the profile and the
    cleaned table both read that grouping, so the raw text is never parsed
    twice.
    """
    checkpoint_root(spark)
    # The three groupings are independent jobs; submitted from separate
    # threads they run side by side.
    with ThreadPoolExecutor(max_workers=len(parsed)) as pool:
        futures = {name: pool.submit(quality.row_multiplicity(df).checkpoint, True) for name, df in parsed.items()}
        grouped = {name: future.result() for name, future in futures.items()}
    report = quality.quality_report_from_multiplicity(grouped)
    for row in report.collect():
        log.info("quality %s.%s: %d null, %d rows, %d duplicates", *row)

    distinct = {name: g.drop(quality.MULTIPLICITY) for name, g in grouped.items()}
    return report, distinct | {"ratings": cleaning.reject_invalid(distinct["ratings"], valid_rating("rating"))}


def analysed(clean_movies: DataFrame, clean_ratings: DataFrame) -> dict[str, DataFrame]:
    """The two datasets that follow from the cleaned tables."""
    top = ranking.top_k_per_user(ranking.best_rating_per_pair(clean_ratings), 3)
    return {
        "movies_with_stats": movie_ops.with_rating_stats(clean_movies, movie_ops.rating_stats(clean_ratings)),
        "top_3_movies_per_user": ranking.favourite_titles(top, clean_movies),
    }


def run(
    spark: SparkSession,
    movies: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    output_dir: str,
    num_files: int | None = None,
) -> BatchResult:
    """Profile, clean, analyse and write parsed input tables."""
    report, cleaned = profile_and_clean(spark, {"movies": movies, "users": users, "ratings": ratings})
    paths = write_datasets(cleaned, output_dir, num_files)
    analyses = analysed(spark.read.parquet(paths["movies"]), spark.read.parquet(paths["ratings"]))
    paths.update(write_datasets(analyses, output_dir, num_files))
    return BatchResult(paths, dataset_counts(spark, paths), report)


def run_from_files(spark: SparkSession, input_dir: str, output_dir: str, num_files: int | None = None) -> BatchResult:
    """The job over delimited files in ``input_dir``."""
    return run(
        spark,
        read_delimited(spark, input_dir, MOVIES, file_glob="movies*.dat"),
        read_delimited(spark, input_dir, USERS, file_glob="users*.dat"),
        read_delimited(spark, input_dir, RATINGS, file_glob="ratings*.dat"),
        output_dir,
        num_files,
    )


def run_from_lines(spark: SparkSession, dat_lines: DataFrame, output_dir: str, num_files: int | None = None) -> BatchResult:
    """The job over a table of raw lines with ``file`` and ``raw`` columns."""
    return run(
        spark,
        parse_delivered_lines(dat_lines, MOVIES, "movies"),
        parse_delivered_lines(dat_lines, USERS, "users"),
        parse_delivered_lines(dat_lines, RATINGS, "ratings"),
        output_dir,
        num_files,
    )


def ratings_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job over the raw-line table of ``data_dir`` into a new
    working folder; returns ``dataset, n_rows`` for the five datasets."""
    lines = read_table(spark, data_dir, "dat_lines")
    return run_from_lines(spark, lines, work_dir(spark, "ratings_batch_job")).counts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--input", required=True, help="folder with movies*.dat, users*.dat, ratings*.dat")
    parser.add_argument("--output", required=True, help="folder that receives the five Parquet datasets")
    parser.add_argument("--num-files", type=int, default=None, help="files per dataset (default: one per task)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session()
    result = run_from_files(spark, args.input, args.output, args.num_files)
    for row in result.counts.collect():
        log.info("wrote %s: %d rows", row.dataset, row.n_rows)


if __name__ == "__main__":
    main()
