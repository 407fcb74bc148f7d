"""Cleaning steps for a wide station table, one string column per export header.

A wide table is what a CSV reader gives for export files that share one
header layout (``spark.read.csv(..., header=True)`` after skipping the
preamble).  These steps turn it into the typed observation table, in the
order ``prepare_observations`` runs them.  They are narrow column
expressions, so the whole chain is one stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stationcast.functions.numbers import is_decimal, parse_decimal_comma
from stationcast.functions.text import strip_ws
from stationcast.functions.times import hour_of, month_of, parse_obs_time, parse_wall_time
from stationcast.sources.exports import DATE_HEADER, MEASUREMENT_HEADERS, TIME_HEADER

LABEL = "temperature"
FEATURES = ("precipitation", "pressure", "humidity", "hour", "month")
MODEL_COLUMNS = (LABEL, *FEATURES)

# Export header name to our column name for the four measurements.
HEADER_TO_MEASUREMENT = {header: name for name, header in MEASUREMENT_HEADERS.items()}

SCHEMA_TYPES = {
    "temperature": "double",
    "precipitation": "double",
    "pressure": "double",
    "humidity": "double",
    "hour": "int",
    "month": "int",
}

DEFAULTS = {"temperature": 0.0, "precipitation": 0.0, "pressure": 1013.0, "humidity": 50.0, "hour": 12, "month": 6}


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip white space around every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def rename_measurements(df: DataFrame, mapping: Mapping[str, str] = HEADER_TO_MEASUREMENT) -> DataFrame:
    """Rename long measurement headers to short names by exact match; absent headers are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def parse_measurements(df: DataFrame, columns: Sequence[str] = tuple(MEASUREMENT_HEADERS)) -> DataFrame:
    """Decimal-comma text to doubles for the named columns that exist; bad text becomes null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_decimal_comma(F.col(c)) for c in present})


def add_time_features(
    df: DataFrame, date_col: str = DATE_HEADER, time_col: str = TIME_HEADER, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the observation time (UTC wall time) and derive ``hour`` and ``month`` from it.

    ``formats`` are patterns for date and time with a space between them, tried
    in order; without any, the loggers' two layouts are read.
    """
    joined = F.concat(strip_ws(F.col(date_col)), F.lit(" "), strip_ws(F.col(time_col)))
    given = [parse_wall_time(joined, pattern) for pattern in formats]
    ts = F.coalesce(*given) if given else parse_obs_time(F.col(date_col), F.col(time_col))
    return df.withColumn("obs_time", ts).withColumns(
        {"hour": hour_of(F.col("obs_time")), "month": month_of(F.col("obs_time"))}
    )


def select_model_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` plus the label and the five features; a missing column is an error."""
    missing = [c for c in MODEL_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"station table lacks required columns: {', '.join(missing)}")
    return df.select(*keep, *MODEL_COLUMNS)


def drop_incomplete(df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns`` (other columns do not count)."""
    return df.dropna(how="any", subset=list(columns))


def conform_schema(df: DataFrame) -> DataFrame:
    """Cast to four doubles and two ints; integer conversion truncates toward zero."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in SCHEMA_TYPES.items() if c in df.columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = DEFAULTS) -> DataFrame:
    """Replace null or NaN with fixed per-column defaults."""
    return df.fillna({c: v for c, v in defaults.items() if c in df.columns})


def drop_unconvertible(df: DataFrame, types: Mapping[str, str] = SCHEMA_TYPES) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose present values all convert and the rest.

    A missing value is not a failure (``fill_defaults`` handles it).  Text must
    be a plain signed decimal, so ``NaN`` and ``1d`` are none.
    Returns ``(kept, rejected)``.
    """
    bad = F.lit(False)
    for c, t in types.items():
        if c in df.columns:
            converts = F.col(c).try_cast(t).isNotNull()
            if df.schema[c].dataType == StringType():
                converts = is_decimal(strip_ws(F.col(c))) & F.col(c).try_cast("double").isNotNull()
            bad = bad | (F.col(c).isNotNull() & ~converts)
    return df.filter(~bad), df.filter(bad)


def prepare_observations(raw: DataFrame, keep: Sequence[str] = (), formats: Sequence[str] = ()) -> DataFrame:
    """Wide raw station table to typed observations: strip, rename, parse, derive, select, drop, cast."""
    return (
        raw.transform(strip_headers)
        .transform(rename_measurements)
        .transform(lambda d: parse_measurements(d, tuple(MEASUREMENT_HEADERS.keys())))
        .transform(lambda d: add_time_features(d, formats=formats))
        .transform(lambda d: select_model_columns(d, keep))
        .transform(drop_incomplete)
        .transform(conform_schema)
    )
