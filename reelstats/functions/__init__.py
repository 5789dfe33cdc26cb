"""Column expressions shared by the readers and the operators."""

from reelstats.functions.columns import (
    as_segment,
    decode_line,
    genre_pieces,
    is_real_genre,
    normalise_genre,
    release_year,
    strict_integer,
    utc_day,
    valid_rating,
)

__all__ = [
    "as_segment",
    "decode_line",
    "genre_pieces",
    "is_real_genre",
    "normalise_genre",
    "release_year",
    "strict_integer",
    "utc_day",
    "valid_rating",
]
