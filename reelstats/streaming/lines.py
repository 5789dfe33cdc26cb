"""Streaming ingestion of delivered rating lines.

Lines are parsed with the same strict parser as the batch readers.  A line
is valid when all four fields parse and the rating is 1..5; valid rows are
appended to a ratings table keyed by ``line_id`` and every other non-empty
line goes to a quarantine with its ``line_id``, ``file`` and text.  Both
sinks are Parquet file sinks, which commit each batch exactly once, so a
restart neither loses nor repeats a line.  Repeated lines stay separate
rows: they are different deliveries with their own line ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.columns import decode_line, valid_rating
from reelstats.schemas import RATINGS
from reelstats.sources.delimited import parse_delivered_lines
from reelstats.streaming.ratings import StreamPaths, apply_trigger

LINES_SCHEMA = "line_id bigint, file string, line_no bigint, raw binary"


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def split_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined lines) of the ratings lines of ``lines``."""
    parsed = parse_delivered_lines(lines, RATINGS, "ratings", keep=("line_id", "file", "line_no", "raw"))
    fields = [f.name for f in RATINGS.fields]
    complete = F.lit(True)
    for name in fields:
        complete = complete & F.col(name).isNotNull()
    ok = complete & valid_rating("rating")
    valid = parsed.where(ok).select("line_id", *fields)
    rejected = parsed.where(~ok).select("line_id", "file", "line_no", decode_line("raw").alias("line"))
    return valid, rejected


def start_rating_lines(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> list[StreamingQuery]:
    valid, rejected = split_rating_lines(lines)
    queries = []
    for name, df in (("ratings", valid), ("quarantine", rejected)):
        writer = (
            df.writeStream.format("parquet")
            .option("path", paths[name])
            .option("checkpointLocation", paths[f"_checkpoint_{name}"])
            .outputMode("append")
        )
        queries.append(apply_trigger(writer, available_now).start())
    return queries
