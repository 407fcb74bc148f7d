"""Operators on the scoring-request log.

The log is at-least-once: a request may be logged twice as identical rows.
Every request-level job first collapses it to one row per ``request_id``
(a shuffle on a uniform key, with map-side combining of local repeats).
Station codes arrive padded or lower-cased and are normalised before any
grouping; about a tenth of all requests name one hot station, which the
partial aggregations absorb before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.numbers import is_nan_or_null
from stationcast.functions.text import strip_ws
from stationcast.operators.scoring import FEATURE_DEFAULTS, FEATURES, truncate_toward_zero

REQUEST_COLUMNS = (
    "request_id",
    "requested_at",
    "received_at",
    "station_code",
    "channel",
    "precipitation",
    "pressure",
    "humidity",
    "hour",
    "month",
)

# The request form's slider ranges, ends included.
FORM_RANGES = {
    "precipitation": (0.0, 50.0),
    "pressure": (900.0, 1050.0),
    "humidity": (0.0, 100.0),
    "hour": (0.0, 23.0),
    "month": (1.0, 12.0),
}
WHOLE_FEATURES = ("hour", "month")


def normalise_station_code(code: Column) -> Column:
    """Trimmed and upper-cased; empty becomes null."""
    c = F.upper(strip_ws(code))
    return F.when(F.length(c) > 0, c)


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; repeated rows are identical, so any copy serves.

    Because repeats are whole-row copies, a row-level ``distinct`` collapses
    them: it plans as a hash aggregation keyed on the row, with repeats
    combined inside each task before the shuffle, and needs no sort.
    Grouping treats NaN as equal to NaN and returns a -0.0 reading as the
    equal value 0.0.
    """
    return requests.select(*REQUEST_COLUMNS).distinct()


def fill_request_defaults(requests: DataFrame) -> DataFrame:
    """Replace null or NaN features with the form defaults; truncate hour and month to integers.

    An hour or month too large for an integer, or infinite, takes the default too.
    """

    def filled(name: str) -> Column:
        c = F.col(name)
        return F.when(is_nan_or_null(c), F.lit(float(FEATURE_DEFAULTS[name]))).otherwise(c)

    return requests.select(
        "request_id",
        filled("precipitation").alias("precipitation"),
        filled("pressure").alias("pressure"),
        filled("humidity").alias("humidity"),
        *(
            F.coalesce(truncate_toward_zero(filled(name)).try_cast("int"), F.lit(int(FEATURE_DEFAULTS[name]))).alias(name)
            for name in ("hour", "month")
        ),
    )


def quality_report(requests: DataFrame) -> DataFrame:
    """Per feature: nulls, NaN, out-of-range values and (hour, month) non-whole values."""
    aggs = []
    for f in FEATURES:
        c = F.col(f)
        lo, hi = FORM_RANGES[f]
        present = c.isNotNull() & ~F.isnan(c)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{f}__null"),
            F.count(F.when(c.isNotNull() & F.isnan(c), 1)).alias(f"{f}__nan"),
            F.count(F.when(present & ((c < F.lit(lo)) | (c > F.lit(hi))), 1)).alias(f"{f}__range"),
            F.count(F.when(present & (c != truncate_toward_zero(c)), 1)).alias(f"{f}__frac"),
        ]
    totals = requests.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"{f}__null").alias("n_null"),
                F.col(f"{f}__nan").alias("n_nan"),
                F.col(f"{f}__range").alias("n_out_of_range"),
                (F.col(f"{f}__frac") if f in WHOLE_FEATURES else F.lit(None).cast("long")).alias("n_not_whole"),
            )
            for f in FEATURES
        ]
    )
    return totals.select(F.inline(rows))


def condition_tuple(requests: DataFrame) -> Column:
    """The five features as one hashable value where null equals null, NaN equals NaN and -0.0 equals 0.0.

    Each feature becomes (is-null flag, value with -0.0 folded into 0.0), so
    a null in one position never collides with a value in another.
    """
    parts = []
    for f in FEATURES:
        c = F.col(f)
        parts += [c.isNull().alias(f"{f}_null"), F.when(c == 0, F.lit(0.0)).otherwise(c).alias(f)]
    return F.struct(*parts)
