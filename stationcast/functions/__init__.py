"""Scalar column expressions: text decoding, number and time parsing, rounding, hashing."""

from stationcast.functions.hashing import unit_hash
from stationcast.functions.numbers import (
    is_missing,
    is_nan_or_null,
    parse_decimal_comma,
    round_half_even_2,
)
from stationcast.functions.text import decode_line, header_names, split_fields, strip_ws
from stationcast.functions.times import hour_of, hours_in_month, month_of, parse_obs_time, seconds_between

__all__ = [
    "decode_line",
    "header_names",
    "hour_of",
    "hours_in_month",
    "is_missing",
    "is_nan_or_null",
    "month_of",
    "parse_decimal_comma",
    "parse_obs_time",
    "round_half_even_2",
    "seconds_between",
    "split_fields",
    "strip_ws",
    "unit_hash",
]
