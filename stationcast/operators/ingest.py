"""From raw export lines to the typed hourly observation table.

Every data line ends up in exactly one of two tables: the observation table,
when its time and all four measurements parse, or the reject table, with the
first reason that applies.  Both come from one lazy plan with no shuffle: a
scan of the line table, a join to the small per-file header table and
column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.joins import DEFAULT_BROADCAST_MAX_ROWS
from stationcast.sources.exports import (
    MEASUREMENTS,
    OBSERVATION_COLUMNS,
    file_headers,
    header_stats,
    parsed_data_lines,
    raise_for_bad_headers,
)
from stationcast.tables import work_root

# Values the lenient conversion puts in place of a missing reading.
OBSERVATION_DEFAULTS = {
    "temperature": 0.0,
    "precipitation": 0.0,
    "pressure": 1013.0,
    "humidity": 50.0,
    "hour": 12,
    "month": 6,
}

REJECT_COLUMNS = ("file_path", "line_no", "reason", "raw_text")


def parse_exports(
    export_lines: DataFrame,
    check_headers: bool = True,
    max_broadcast_files: int = DEFAULT_BROADCAST_MAX_ROWS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """All data lines, parsed; see ``parse_exports_with_headers``."""
    return parse_exports_with_headers(export_lines, check_headers, max_broadcast_files, headers)[0]


def parse_exports_with_headers(
    export_lines: DataFrame,
    check_headers: bool = True,
    max_broadcast_files: int = DEFAULT_BROADCAST_MAX_ROWS,
    headers: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """All data lines parsed (``reason`` null for good observations), and the header table.

    With ``check_headers`` a file whose header lacks a required name, or is absent, stops
    the job with an error naming it, before any line is parsed.

    ``headers`` may be a stored header table covering these lines (see
    ``stationcast.sources.header_index``).  Otherwise the per-file header
    table is computed once and checkpointed to the shared checkpoint folder
    (one small row per file), so the header check, the broadcast decision
    and the join all reuse it instead of reading the line table again.
    """
    if headers is None:
        work_root(export_lines.sparkSession)
        headers = file_headers(export_lines).checkpoint(eager=True)
    files, _ = header_stats(headers)
    if check_headers:
        raise_for_bad_headers(export_lines, headers)
    parsed = parsed_data_lines(
        export_lines, headers, max_broadcast_files, broadcast_headers=files <= max_broadcast_files
    )
    return parsed, headers


def observations_from(parsed: DataFrame) -> DataFrame:
    """The typed observation table: one row per data line with all six values."""
    return parsed.filter(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)


def rejects_from(parsed: DataFrame) -> DataFrame:
    """The reject table: one row per data line that gives no observation."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason", F.col("text").alias("raw_text")
    )


def ingest_observations(export_lines: DataFrame) -> DataFrame:
    """Typed observations from raw export lines (fails on a file with an unusable header)."""
    return observations_from(parse_exports(export_lines))


def lenient_observations(parsed: DataFrame) -> DataFrame:
    """The lenient row conversion: skip unconvertible rows, fill gaps with defaults.

    A line is skipped only when a measurement holds text that is not a
    number.  Missing readings, and hour and month when the time does not
    parse, take the fixed defaults, so no output value is null.
    """
    return parsed.filter(~F.col("any_bad")).select(
        "file_path",
        "line_no",
        *[F.coalesce(F.col(m), F.lit(OBSERVATION_DEFAULTS[m])).alias(m) for m in MEASUREMENTS],
        F.coalesce(F.col("hour"), F.lit(OBSERVATION_DEFAULTS["hour"])).alias("hour"),
        F.coalesce(F.col("month"), F.lit(OBSERVATION_DEFAULTS["month"])).alias("month"),
    )


def ingest_rows(parsed: DataFrame) -> DataFrame:
    """Observation and reject rows in one table, told apart by ``table``.

    Written partitioned by ``table`` (``observations`` / ``rejects``), the
    lines are parsed once and ``split_ingest`` splits them again by partition
    pruning.
    """
    is_reject = F.col("reason").isNotNull()
    return parsed.select(
        *OBSERVATION_COLUMNS,
        "any_bad",
        "reason",
        F.when(is_reject, F.col("text")).alias("raw_text"),
        F.when(is_reject, F.lit("rejects")).otherwise(F.lit("observations")).alias("table"),
    )


def split_ingest(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The observation and reject tables out of written ``ingest_rows``."""
    observations = rows.filter(F.col("table") == "observations").select(*OBSERVATION_COLUMNS)
    rejects = rows.filter(F.col("table") == "rejects").select(*REJECT_COLUMNS)
    return observations, rejects
