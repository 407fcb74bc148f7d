"""Number parsing and rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.text import strip_ws

# A signed decimal with an optional exponent, after ',' has become '.'.
# Rejects 'NaN', 'Infinity', '1d', hex floats and thousands separators.
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def normalised_number_text(value: Column) -> Column:
    """Trimmed field text with the decimal comma turned into a point."""
    return F.replace(strip_ws(value), F.lit(","), F.lit("."))


def is_decimal(text: Column) -> Column:
    """Whether a text is a plain signed decimal with a point and an optional exponent."""
    return text.rlike(_DECIMAL)


def parse_decimal_comma(value: Column) -> Column:
    """Parse a reading written with a decimal comma ('25,8', ',8', '-,5', '1e3').

    Anything that is not a plain signed decimal ('', 'n/a', 'NaN', '1.013,2')
    becomes null.  Sentinels such as -9999 are numbers and are kept.
    """
    text = normalised_number_text(value)
    return F.when(is_decimal(text), text.try_cast("double"))


def is_missing(value: Column) -> Column:
    """A field that is absent, or empty after trimming."""
    return value.isNull() | (F.length(strip_ws(value)) == 0)


def is_nan_or_null(value: Column) -> Column:
    return value.isNull() | F.isnan(value)


# Beyond 2**46 a double has no more than 1/64 of fractional resolution, so
# rounding to two decimals returns the value itself.
_ROUND_EXACT_LIMIT = float(2**46)
# Veltkamp splitter for 53-bit doubles: 2**27 + 1.
_SPLITTER = 134217729.0


def round_half_even_2(x: Column) -> Column:
    """Round a double to two decimals as Python's ``round(x, 2)`` does.

    The result is the double nearest to the *exact* binary value rounded to
    two places, with exact halves going to the even digit, so 2.675 (stored
    just below 2.675) gives 2.67 and 0.125 gives 0.12.  ``x * 100`` is not
    exact in floating point, so its rounding error ``e`` is recovered with a
    Veltkamp split (``x * 100 == p + e`` exactly); when ``p`` looks like a
    half but the exact product is not, ``e`` decides the direction.
    """
    p = x * F.lit(100.0)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    fl = F.floor(p).cast("double")
    looks_half = (p - fl) == F.lit(0.5)
    k = (
        F.when(looks_half & (err > 0), fl + F.lit(1.0))
        .when(looks_half & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    rounded = k / F.lit(100.0)
    exact_already = (F.abs(x) >= F.lit(_ROUND_EXACT_LIMIT)) | F.isnan(x)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(exact_already, x).otherwise(rounded)
