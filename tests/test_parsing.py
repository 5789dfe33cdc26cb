"""The strict '::' parser against a brute-force Python parser, on the
raw-line tables and on text files written here."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from reelstats.plans import line_reports
from reelstats.schemas import MOVIES, RATINGS, USERS
from reelstats.sources.delimited import parse_delimited, read_delimited
from tests.compare import assert_same_rows, spark_rows

INT_RANGES = {"bigint": 2**63, "int": 2**31}


def _decode(raw: bytes) -> str:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def _int(text, kind):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -INT_RANGES[kind] <= value < INT_RANGES[kind] else None


def brute_parse(raw_lines, kinds):
    out = []
    for raw in raw_lines:
        if len(raw) == 0:
            continue
        parts = _decode(raw).split("::")
        row = []
        for i, kind in enumerate(kinds):
            piece = parts[i] if i < len(parts) and parts[i] != "" else None
            row.append(piece if kind == "text" else _int(piece, kind))
        out.append(tuple(row))
    return out


KINDS = {
    "movies": ["bigint", "text", "text"],
    "users": ["bigint", "text", "int", "int", "text"],
    "ratings": ["bigint", "bigint", "int", "bigint"],
}
JOBS = {
    "movies": line_reports.parse_movie_lines,
    "users": line_reports.parse_user_lines,
    "ratings": line_reports.parse_rating_lines,
}


@pytest.mark.parametrize("kind", ["movies", "users", "ratings"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_lines_match_brute_force(spark, data_root, folder, kind):
    data_dir = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(data_dir, "dat_lines.parquet")).to_pydict()
    raw = [r for f, r in zip(table["file"], table["raw"]) if f.startswith(kind)]
    assert_same_rows(spark_rows(JOBS[kind](spark, data_dir)), brute_parse(raw, KINDS[kind]), kind)


# Made-up lines covering the odd cases of the format.
ODD_LINES = [
    b"1::plain, with: colon::7",
    b"2::short",
    b"3::long::7::extra",
    b"x::badkey::7",
    b"5::::7",
    b"",
    b"6::half::4.5",
    b"7::caf\xe9::7",
    b'8::"Quoted" tail::7',
    b'9::"open::7',
    b"10::ends:::7",
    b"11::pad:: 7",
    b"k::s::v",
    b'12::"whole"::7',
    b"-13::neg::-7",
    b"99999999999::big::99999999999",
    b"14::r\xc3\xa5g::+7",
]
ODD_SCHEMA = "k int, s string, v int"


def test_odd_lines_from_a_table(spark):
    df = spark.createDataFrame([(x,) for x in ODD_LINES], "raw binary")
    got = spark_rows(parse_delimited(df, spark.createDataFrame([], ODD_SCHEMA).schema))
    assert_same_rows(got, brute_parse(ODD_LINES, ["int", "text", "int"]), "odd lines")
    as_dict = {r[0]: r for r in got if r[0] is not None}
    assert as_dict[7][1] == "café" and as_dict[14][1] == "råg"
    assert as_dict[10] == (10, "ends", None)
    assert as_dict[8] == (8, '"Quoted" tail', 7)


def test_odd_lines_from_text_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "delivery")
    os.makedirs(folder)
    with open(os.path.join(folder, "things1.dat"), "wb") as fh:
        fh.write(b"\n".join(ODD_LINES[:8]) + b"\n")
    with open(os.path.join(folder, "things2.dat"), "wb") as fh:
        fh.write(b"\n".join(ODD_LINES[8:]) + b"\n")
    schema = spark.createDataFrame([], ODD_SCHEMA).schema
    got = spark_rows(read_delimited(spark, os.path.join(folder, "things*.dat"), schema))
    assert_same_rows(got, brute_parse(ODD_LINES, ["int", "text", "int"]), "odd files")


def test_declared_schema_is_applied(spark, sf_small):
    assert line_reports.parse_movie_lines(spark, sf_small).schema == MOVIES
    assert line_reports.parse_user_lines(spark, sf_small).schema == USERS
    assert line_reports.parse_rating_lines(spark, sf_small).schema == RATINGS
