"""Readers for the input tables and writers for the results."""

from reelstats.sources.delimited import parse_delimited, parse_delivered_lines, read_delimited
from reelstats.sources.sinks import write_parquet
from reelstats.sources.tables import read_inputs, read_table

__all__ = [
    "parse_delimited",
    "parse_delivered_lines",
    "read_delimited",
    "read_inputs",
    "read_table",
    "write_parquet",
]
