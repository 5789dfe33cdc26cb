"""Headerless delimited text parsed against a declared schema.

Every line becomes one row (empty lines become none).  The line is split at
each separator, scanning left to right without overlap, and fields map to
the schema in order: extra fields are ignored, missing or empty fields are
null.  Integer fields must be an optional minus sign and ASCII digits within
the type's range, otherwise they are null; text fields are kept verbatim,
quotes included.  Bytes are decoded as UTF-8, falling back to Latin-1 for
lines that are not valid UTF-8.

The same parser serves text files (``read_delimited``) and tables of raw
lines (``parse_delivered_lines``), so both give identical rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, ShortType, StringType, StructType

from reelstats.functions.columns import decode_line, strict_integer

_INTEGER_TYPES = {LongType: "bigint", IntegerType: "int", ShortType: "smallint"}


def _field(parts: Column, index: int, dtype) -> Column:
    piece = F.nullif(F.get(parts, index), F.lit(""))
    for cls, name in _INTEGER_TYPES.items():
        if isinstance(dtype, cls):
            return strict_integer(piece, name)
    if isinstance(dtype, StringType):
        return piece
    return piece.try_cast(dtype)


def parse_delimited(
    lines: DataFrame,
    schema: StructType,
    line_col: str = "raw",
    sep: str = "::",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse a column of lines (binary or string) into ``schema``.

    ``keep`` names columns of ``lines`` to carry along (for example a line id).
    """
    line = F.col(line_col)
    if isinstance(lines.schema[line_col].dataType, BinaryType):
        non_empty = F.length(line) > 0
        text = decode_line(line)
    else:
        non_empty = F.length(line.cast("binary")) > 0
        text = decode_line(line.cast("binary"))
    parts = F.split(text, re.escape(sep))
    staged = lines.where(non_empty).select(*keep, parts.alias("_parts"))
    fields = [_field(F.col("_parts"), i, f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return staged.select(*keep, *fields)


def parse_delivered_lines(
    dat_lines: DataFrame,
    schema: StructType,
    file_prefix: str,
    keep: tuple[str, ...] = (),
    sep: str = "::",
) -> DataFrame:
    """Parse the lines of a raw-line table whose ``file`` starts with ``file_prefix``."""
    selected = dat_lines.where(F.col("file").startswith(file_prefix))
    return parse_delimited(selected, schema, line_col="raw", sep=sep, keep=keep)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = "::", file_glob: str | None = None
) -> DataFrame:
    """Read headerless delimited text files at ``path`` against ``schema``.

    ``path`` is a file, a folder or a glob; ``file_glob`` (for example
    ``"movies*.dat"``) selects files by name within a folder.  The text
    source keeps each line's bytes untouched, so the UTF-8/Latin-1 decision
    is made per line by ``decode_line``.
    """
    reader = spark.read.option("pathGlobFilter", file_glob) if file_glob else spark.read
    lines = reader.text(path).select(F.col("value").cast("binary").alias("raw"))
    return parse_delimited(lines, schema, line_col="raw", sep=sep)
