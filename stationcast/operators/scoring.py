"""Model-free temperature formulas and the rules for serving a prediction.

The service answers without a model with a fixed linear formula, and after
a scoring error with a rain-only formula.  Served values are rounded to two
decimals as Python's ``round`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.numbers import is_nan_or_null, round_half_even_2

FEATURES = ("precipitation", "pressure", "humidity", "hour", "month")

# Per-feature values the service puts in place of a missing request field.
FEATURE_DEFAULTS = {"precipitation": 0.0, "pressure": 1013.0, "humidity": 50.0, "hour": 12, "month": 6}


def linear_baseline(precipitation: Column, pressure: Column, humidity: Column) -> Column:
    """``25.0 + precipitation*0.1 + (pressure-1013)*0.01 + (humidity-50)*0.05``, left to right."""
    return (
        F.lit(25.0)
        + precipitation * F.lit(0.1)
        + (pressure - F.lit(1013.0)) * F.lit(0.01)
        + (humidity - F.lit(50.0)) * F.lit(0.05)
    )


def rain_baseline(precipitation: Column) -> Column:
    """``25.0 + precipitation*0.1``: the answer after a scoring error."""
    return F.lit(25.0) + precipitation * F.lit(0.1)


def served_linear_baseline(precipitation: Column, pressure: Column, humidity: Column) -> Column:
    """Linear formula rounded as served; null when any input is null or NaN."""
    usable = ~(is_nan_or_null(precipitation) | is_nan_or_null(pressure) | is_nan_or_null(humidity))
    return F.when(usable, round_half_even_2(linear_baseline(precipitation, pressure, humidity)))


def served_rain_baseline(precipitation: Column) -> Column:
    """Rain formula rounded as served; null when precipitation is null or NaN."""
    return F.when(~is_nan_or_null(precipitation), round_half_even_2(rain_baseline(precipitation)))


def truncate_toward_zero(value: Column) -> Column:
    """Drop the fraction (12.9 gives 12, -0.5 gives 0) keeping a double.

    The remainder ``value % 1.0`` is exact in floating point and keeps the
    sign of ``value``, so the subtraction is exact too.  NaN, infinities and
    null (whose remainder is NaN or null) pass through unchanged.
    """
    v = value.cast("double")
    r = v % F.lit(1.0)
    return F.when(F.isnan(r), v).otherwise(v - r)
