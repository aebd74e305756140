"""Column expressions shared by every operator."""

from solum.functions.text import (
    WHITESPACE,
    as_col,
    blank_to,
    ends_in_digit,
    invalid_date,
    is_blank,
    non_blank,
    null_if_blank,
    num,
    parse_date,
    plain_decimal,
    raw_when_unparsed,
    round3,
    trim_spaces,
    trim_ws,
    valid_coordinates,
)

__all__ = [
    "WHITESPACE",
    "as_col",
    "blank_to",
    "ends_in_digit",
    "invalid_date",
    "is_blank",
    "non_blank",
    "null_if_blank",
    "num",
    "parse_date",
    "plain_decimal",
    "raw_when_unparsed",
    "round3",
    "trim_spaces",
    "trim_ws",
    "valid_coordinates",
]
