"""Observation-time parsing and calendar helpers.

Station exports carry the date and the UTC hour in two fields.  Two layouts
exist: ``yyyy/MM/dd`` with ``HHmm UTC`` and ``yyyy-MM-dd`` with ``HH:mm``.
Both are read as UTC wall time into ``TIMESTAMP_NTZ``: fields are extracted
with patterns and assembled with ``try_make_timestamp_ntz``, so the result
never depends on the session time zone and impossible values become null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.text import strip_ws

_SLASH_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
_COMPACT_UTC_TIME = r"^[0-9]{4} UTC$"
_DASH_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COLON_TIME = r"^[0-9]{2}:[0-9]{2}$"


def parse_obs_time(date_text: Column, time_text: Column) -> Column:
    """Join a date and a UTC time field into a ``TIMESTAMP_NTZ``; null when impossible."""
    d = strip_ws(date_text)
    t = strip_ws(time_text)
    slash = d.rlike(_SLASH_DATE) & t.rlike(_COMPACT_UTC_TIME)
    dash = d.rlike(_DASH_DATE) & t.rlike(_COLON_TIME)
    year = F.substring(d, 1, 4).cast("int")
    month = F.substring(d, 6, 2).cast("int")
    day = F.substring(d, 9, 2).cast("int")
    hour = F.substring(t, 1, 2).cast("int")
    minute = F.when(slash, F.substring(t, 3, 2)).otherwise(F.substring(t, 4, 2)).cast("int")
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(slash | dash, ts)


def parse_wall_time(text: Column, pattern: str) -> Column:
    """Read a text such as ``31/12/2024 23:00`` by a pattern such as ``dd/MM/yyyy HH:mm``; null when impossible.

    Patterns consist of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and other
    characters, which must stand in the text as they are.
    """
    parts = re.split("(yyyy|MM|dd|HH|mm)", pattern)
    fields = parts[1::2]
    shape = "".join(f"([0-9]{{{len(p)}}})" if i % 2 else f"\\Q{p}\\E" for i, p in enumerate(parts))

    def field(name: str) -> Column:
        return F.regexp_extract(text, f"^{shape}$", fields.index(name) + 1).try_cast("int") if name in fields else F.lit(0)

    return F.try_make_timestamp_ntz(*(field(name) for name in ("yyyy", "MM", "dd", "HH", "mm")), F.lit(0))


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def month_of(ts: Column) -> Column:
    return F.month(ts).cast("int")


def hours_in_month(year: Column, month: Column) -> Column:
    """Days of the calendar month times 24, leap years counted."""
    first = F.make_date(year, month, F.lit(1))
    return (F.dayofmonth(F.last_day(first)) * F.lit(24)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` for two UTC wall times, in seconds with microsecond fractions.

    Both sides go through ``wall_time_as_instant``, so the session zone and
    its daylight-saving gaps never shift the result.
    """
    micros = F.unix_micros(wall_time_as_instant(later)) - F.unix_micros(wall_time_as_instant(earlier))
    return micros / F.lit(1e6)


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_time_as_instant(ts_ntz: Column) -> Column:
    """The UTC instant of a UTC wall time, exactly and under any session zone.

    Structured Streaming's event-time operators need ``TIMESTAMP``; a plain
    cast would read the wall time in the session zone instead of UTC.
    """
    return F.make_timestamp_ltz(
        F.year(ts_ntz),
        F.month(ts_ntz),
        F.dayofmonth(ts_ntz),
        F.hour(ts_ntz),
        F.minute(ts_ntz),
        F.extract(F.lit("SECOND"), ts_ntz),
        F.lit("UTC"),
    )


def instant_as_wall_time(ts: Column) -> Column:
    """The UTC wall time (``TIMESTAMP_NTZ``) of an instant, under any session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def start_of_hour(ts_ntz: Column) -> Column:
    """The wall-time hour a ``TIMESTAMP_NTZ`` falls in, built from its fields (no zone involved)."""
    return F.make_timestamp_ntz(
        F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz), F.lit(0), F.lit(0)
    )


def start_of_month(ts_ntz: Column) -> Column:
    """00:00 on the first day of the wall-time month of a ``TIMESTAMP_NTZ``."""
    return F.make_timestamp_ntz(F.year(ts_ntz), F.month(ts_ntz), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
