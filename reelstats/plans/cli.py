"""Run any report by name and write its result as Parquet.

    python -m reelstats.plans.cli movies_with_stats --data /data/ratings_db --output /data/out/stats

``--data`` holds the input tables (``movies.parquet``, ``users.parquet``,
``ratings.parquet``, ``dat_lines.parquet``); ``--output`` is replaced by the
report's rows.  ``--list`` prints the available reports.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil

import reelstats.plans
from reelstats.session import build_session
from reelstats.sources.sinks import write_parquet

log = logging.getLogger(__name__)

_NOT_REPORTS = {
    "main",
    "run",
    "run_from_files",
    "run_from_lines",
    "split_by_time",
    "complete_clean_ratings",
    "raw",
    "raw_tables",
    "dataset_counts",
    "write_datasets",
}


def available_reports() -> dict:
    """Report name -> function of (spark, data_dir), found in the plan modules."""
    found = {}
    for info in pkgutil.iter_modules(reelstats.plans.__path__):
        if info.name in ("cli", "inputs"):
            continue
        module = importlib.import_module(f"reelstats.plans.{info.name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _NOT_REPORTS or not callable(fn) or inspect.isclass(fn):
                continue
            if getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a reelstats report and write it as Parquet.")
    parser.add_argument("report", nargs="?", help="report name, e.g. movies_with_stats")
    parser.add_argument("--data", help="folder with the input tables")
    parser.add_argument("--output", help="folder that receives the report's rows")
    parser.add_argument("--num-files", type=int, default=None, help="number of output files (default: one per task)")
    parser.add_argument("--list", action="store_true", help="list the available reports")
    args = parser.parse_args(argv)
    reports = available_reports()
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return
    if args.report not in reports or not args.data or not args.output:
        parser.error("give a known report name, --data and --output (see --list)")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session()
    write_parquet(reports[args.report](spark, args.data), args.output, args.num_files)
    log.info("wrote %s to %s", args.report, args.output)


if __name__ == "__main__":
    main()
