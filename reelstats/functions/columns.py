"""Column expressions.  All are built-in Spark functions, so they run inside
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating is valid from 1 to 5 stars inclusive.
RATING_LOW = 1
RATING_HIGH = 5

# Genre text that means "no genre" in the catalogue.
NO_GENRES = "(no genres listed)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_rating(rating: str | Column = "rating", low: int = RATING_LOW, high: int = RATING_HIGH) -> Column:
    """True when the rating lies in [low, high]; null (so the row is dropped
    by a filter) when the rating is null."""
    return _col(rating).between(low, high)


def strict_integer(text: str | Column, dtype: str = "bigint") -> Column:
    """Parse text that is an optional minus sign and ASCII digits.

    Anything else -- spaces, a decimal point, a plus sign, letters -- and
    values outside the range of ``dtype`` give null.
    """
    t = _col(text)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast(dtype))


def decode_line(raw: str | Column) -> Column:
    """Decode bytes as UTF-8, or as Latin-1 when they are not valid UTF-8."""
    b = _col(raw)
    as_utf8 = b.cast("string")
    return F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(b, "ISO-8859-1"))


def as_segment(value: str | Column) -> Column:
    """A dimension value as text: integers in plain decimal, strings as they are."""
    return _col(value).cast("string")


def release_year(title: str | Column) -> Column:
    """The year written as a final ``(dddd)`` of the trimmed title, else null."""
    year = F.regexp_extract(F.trim(_col(title)), r"\(([0-9]{4})\)\z", 1)
    return F.when(year != "", year.cast("int"))


def genre_pieces(genres: str | Column) -> Column:
    """The pieces of a pipe-joined genre list, as they are written."""
    return F.split(_col(genres), r"\|")


def normalise_genre(piece: str | Column) -> Column:
    """A genre name trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_col(piece)))


def is_real_genre(name: str | Column) -> Column:
    """False for empty names and the "no genres" marker."""
    n = _col(name)
    return (n != "") & (n != NO_GENRES)


def utc_day(epoch_seconds: str | Column) -> Column:
    """The UTC calendar date of an epoch-seconds value, independent of the
    session time zone (null for values beyond the date range)."""
    secs = _col(epoch_seconds)
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).try_cast("int"))


# Epoch seconds whose microseconds still fit in a timestamp.
_MAX_TIMESTAMP_SECONDS = 9_000_000_000_000
