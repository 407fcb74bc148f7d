"""Station export files, stored one row per line.

An export file covers one station and one calendar month.  Lines 1-8 are a
preamble of ``KEY:;value`` pairs, line 9 is the ``;``-separated header and
every later non-blank line is one hourly record.  Files come from loggers
with different column orders, so fields are bound to columns by header name
per file: the header line of each file is reduced to the 1-based positions of
the fields we need (one small row per file) and joined back to the file's
data lines.

The line table has columns ``file_path string, line_no int, raw binary``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.numbers import is_missing, parse_decimal_comma
from stationcast.functions.text import (
    EXPORT_ENCODING,
    SEPARATOR,
    decode_line,
    field_at,
    header_names,
    is_blank,
    split_fields,
    strip_ws,
)
from stationcast.functions.times import hour_of, month_of, parse_obs_time
from stationcast.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, join_dimension, salted_join
from stationcast.tables import work_root

PREAMBLE_LINES = 8
HEADER_LINE = 9
FIRST_DATA_LINE = 10

# Header names written by the station loggers for the fields the model uses.
DATE_HEADER = "Data"
TIME_HEADER = "Hora UTC"
MEASUREMENT_HEADERS = {
    "temperature": "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)",
    "precipitation": "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)",
    "pressure": "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)",
    "humidity": "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)",
}
MEASUREMENTS = tuple(MEASUREMENT_HEADERS)
REQUIRED_HEADERS = (DATE_HEADER, TIME_HEADER, *MEASUREMENT_HEADERS.values())

# Preamble keys (text before ':;') and the metadata they carry.
PREAMBLE_KEYS = {
    "region": "REGIAO",
    "state": "UF",
    "name": "ESTACAO",
    "station_code": "CODIGO",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "altitude_m": "ALTITUDE",
    "founded": "DATA DE FUNDACAO",
}

CORRECTION_SUFFIX = "_r1.csv"

OBSERVATION_COLUMNS = (
    "file_path",
    "line_no",
    "station_code",
    "obs_time",
    "temperature",
    "precipitation",
    "pressure",
    "humidity",
    "hour",
    "month",
)


def station_code_of_path(path: Column) -> Column:
    """Station code from ``exports/<code>/<code>_<yyyy>-<mm>.csv``: the second path segment."""
    return F.element_at(F.split(path, "/"), 2)


def is_correction_path(path: Column) -> Column:
    return path.endswith(CORRECTION_SUFFIX)


def base_of_correction(path: Column) -> Column:
    """The regular file a correction replaces: the same path without ``_r1``."""
    return F.regexp_replace(path, r"_r1\.csv$", ".csv")


def spread_for_parsing(lines: DataFrame, keys: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Hash-spread rows over the cluster when the scan gives fewer splits than cores.

    Parsing is CPU-bound; a table stored as one large row group would
    otherwise be parsed by a single task.  A scan that already has at least
    one split per core (any table of real size) is left as it is, so no
    shuffle is added at scale.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= parallelism:
        return lines
    return lines.repartition(parallelism, *keys)


@dataclass(frozen=True)
class FileLayout:
    """How export files are written: lines before the header, separator and encoding."""

    skip_lines: int = PREAMBLE_LINES
    separator: str = SEPARATOR
    encoding: str = EXPORT_ENCODING


STATION_LAYOUT = FileLayout()


def decoded_lines(export_lines: DataFrame, layout: FileLayout = STATION_LAYOUT) -> DataFrame:
    """``file_path, line_no, text`` with the bytes decoded and one trailing CR dropped."""
    return export_lines.select("file_path", "line_no", decode_line(F.col("raw"), layout.encoding).alias("text"))


def _header_position(names: Column, header: str) -> Column:
    return F.array_position(names, F.lit(header)).cast("int")


def file_headers(export_lines: DataFrame, layout: FileLayout = STATION_LAYOUT) -> DataFrame:
    """One row per file that has a header line.

    Columns: ``file_path``, ``header`` (trimmed names), ``pos_date``,
    ``pos_time``, ``pos_<measurement>`` (1-based, 0 when absent),
    ``missing_headers`` (required names the header lacks) and ``header_ok``.
    """
    header = (
        decoded_lines(export_lines.filter(F.col("line_no") == layout.skip_lines + 1), layout)
        .select("file_path", header_names(F.col("text"), layout.separator).alias("header"))
    )
    names = F.col("header")
    positions = [
        _header_position(names, DATE_HEADER).alias("pos_date"),
        _header_position(names, TIME_HEADER).alias("pos_time"),
    ] + [_header_position(names, h).alias(f"pos_{m}") for m, h in MEASUREMENT_HEADERS.items()]
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    missing = F.array_except(required, names)
    return header.select(
        "file_path",
        "header",
        *positions,
        missing.alias("missing_headers"),
        (F.size(missing) == 0).alias("header_ok"),
    )


def header_stats(headers: DataFrame) -> tuple[int, int]:
    """``(files, files with an unusable header)`` in one small aggregation."""
    row = headers.agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(~F.col("header_ok"), 1)).alias("bad")
    ).first()
    return int(row["files"]), int(row["bad"])


def unusable_headers(export_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Files with data lines whose header lacks required names or is absent (``file_path, missing_headers``)."""
    files = export_lines.filter(F.col("line_no") >= FIRST_DATA_LINE).select("file_path").distinct()
    absent = files.join(headers.select("file_path"), "file_path", "left_anti")
    every_name = F.array(*[F.lit(h) for h in REQUIRED_HEADERS]).alias("missing_headers")
    lacking = headers.filter(~F.col("header_ok")).select("file_path", "missing_headers")
    return lacking.unionByName(absent.select("file_path", every_name))


def raise_for_bad_headers(export_lines: DataFrame, headers: DataFrame) -> None:
    """Raise if any file has an unusable header.

    All such files are written to a table, which the error names beside the first of them.
    """
    bad = unusable_headers(export_lines, headers)
    if bad.isEmpty():
        return
    spark = export_lines.sparkSession
    path = f"{work_root(spark)}/unusable-headers-{uuid.uuid4().hex[:16]}"
    bad.write.parquet(path)
    first = spark.read.parquet(path).orderBy("file_path").limit(20).collect()
    detail = "; ".join(f"{r.file_path} lacks {', '.join(r.missing_headers)}" for r in first)
    raise ValueError(f"export files with unusable headers, all listed in {path}: {detail}")


def bound_fields(
    export_lines: DataFrame,
    headers: DataFrame,
    max_broadcast_files: int = DEFAULT_BROADCAST_MAX_ROWS,
    broadcast_headers: bool | None = None,
    layout: FileLayout = STATION_LAYOUT,
) -> DataFrame:
    """Data lines with the text of each needed field, bound by the file's header names.

    Columns: ``file_path, line_no, text, raw_date, raw_time`` and
    ``raw_<measurement>``; a field the header lacks, or a line too short to
    reach it, is null.  The per-file positions are broadcast when
    ``broadcast_headers`` says so (or, when it is None, when a count proves
    them small); otherwise the join shuffles.
    """
    positions = headers.select("file_path", "pos_date", "pos_time", *[f"pos_{m}" for m in MEASUREMENTS])
    data = spread_for_parsing(export_lines.filter(F.col("line_no") >= layout.skip_lines + 2))
    lines = decoded_lines(data, layout).filter(~is_blank(F.col("text")))
    if broadcast_headers is None:
        joined = join_dimension(lines, positions, "file_path", "left", max_broadcast_files)
    elif broadcast_headers:
        joined = lines.join(F.broadcast(positions), "file_path", "left")
    else:
        joined = salted_join(lines, positions, ["file_path"], "left", salt_by=("file_path", "line_no"))
    fields = F.col("fields")
    return joined.withColumn("fields", split_fields(F.col("text"), layout.separator)).select(
        "file_path",
        "line_no",
        "text",
        field_at(fields, F.col("pos_date")).alias("raw_date"),
        field_at(fields, F.col("pos_time")).alias("raw_time"),
        *[field_at(fields, F.col(f"pos_{m}")).alias(f"raw_{m}") for m in MEASUREMENTS],
    )


def raw_station_table(export_lines: DataFrame, layout: FileLayout = STATION_LAYOUT) -> DataFrame:
    """The wide raw station table: one string column per needed export header.

    Columns ``source_file, line_no`` and the header names ``Data``,
    ``Hora UTC`` and the four measurement headers, each holding the line's
    field text as written, so column order differences between files are
    already resolved.
    """
    bound = bound_fields(export_lines, file_headers(export_lines, layout), layout=layout)
    return bound.select(
        F.col("file_path").alias("source_file"),
        "line_no",
        F.col("raw_date").alias(DATE_HEADER),
        F.col("raw_time").alias(TIME_HEADER),
        *[F.col(f"raw_{m}").alias(h) for m, h in MEASUREMENT_HEADERS.items()],
    )


def parsed_data_lines(
    export_lines: DataFrame,
    headers: DataFrame | None = None,
    max_broadcast_files: int = DEFAULT_BROADCAST_MAX_ROWS,
    broadcast_headers: bool | None = None,
) -> DataFrame:
    """Every data line with its fields bound by header name and parsed.

    Data lines are lines from 10 on that are not blank.  Returns the
    observation columns plus ``text`` (the decoded line), ``reason`` (null
    for a usable observation, else ``bad_time``, ``missing_value`` or
    ``bad_number``), ``any_bad`` (a measurement holds text that is no number)
    and, per measurement, ``missing_<m>`` and ``bad_<m>`` flags.  A file without a header line binds no fields.  The per-file
    header positions are broadcast when ``broadcast_headers`` says so (or,
    when it is None, when a count proves them small); otherwise the join
    shuffles.
    """
    if headers is None:
        headers = file_headers(export_lines)
    parsed = bound_fields(export_lines, headers, max_broadcast_files, broadcast_headers).select(
        "file_path",
        "line_no",
        "text",
        station_code_of_path(F.col("file_path")).alias("station_code"),
        parse_obs_time(F.col("raw_date"), F.col("raw_time")).alias("obs_time"),
        *[f"raw_{m}" for m in MEASUREMENTS],
    )
    values = {m: parse_decimal_comma(F.col(f"raw_{m}")) for m in MEASUREMENTS}
    flagged = parsed.select(
        "file_path",
        "line_no",
        "text",
        "station_code",
        "obs_time",
        *[values[m].alias(m) for m in MEASUREMENTS],
        *[is_missing(F.col(f"raw_{m}")).alias(f"missing_{m}") for m in MEASUREMENTS],
    )
    bad = {m: (~F.col(f"missing_{m}")) & F.col(m).isNull() for m in MEASUREMENTS}
    any_missing = F.greatest(*[F.col(f"missing_{m}") for m in MEASUREMENTS])
    any_bad = F.greatest(*bad.values())
    reason = (
        F.when(F.col("obs_time").isNull(), F.lit("bad_time"))
        .when(any_missing, F.lit("missing_value"))
        .when(any_bad, F.lit("bad_number"))
    )
    row = F.struct(
        F.col("station_code"),
        F.col("obs_time"),
        *[F.col(m) for m in MEASUREMENTS],
        hour_of(F.col("obs_time")).alias("hour"),
        month_of(F.col("obs_time")).alias("month"),
        *[F.col(f"missing_{m}") for m in MEASUREMENTS],
        *[bad[m].alias(f"bad_{m}") for m in MEASUREMENTS],
        any_bad.alias("any_bad"),
        reason.alias("reason"),
    )
    # The one-element generator fixes the parsed values as its output.  A later
    # filter on them (say ``reason IS NULL``) then runs on these columns instead
    # of being pushed below and re-splitting the line once per reference.
    return flagged.select("file_path", "line_no", "text", F.inline(F.array(row))).select(
        "file_path",
        "line_no",
        "station_code",
        "obs_time",
        *MEASUREMENTS,
        "hour",
        "month",
        "text",
        *[f"missing_{m}" for m in MEASUREMENTS],
        *[f"bad_{m}" for m in MEASUREMENTS],
        "any_bad",
        "reason",
    )


def _preamble_value(key: str) -> Column:
    return F.min_by(
        F.when(F.col("key") == key, F.col("value")), F.when(F.col("key") == key, F.col("line_no"))
    )


def _two_digit_year_date(text: Column) -> Column:
    """``dd/MM/yy`` with years 00-49 in 2000-2049 and 50-99 in 1950-1999; null if invalid."""
    t = strip_ws(text)
    ok = t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$")
    yy = F.substring(t, 7, 2).cast("int")
    year = F.when(yy < 50, yy + 2000).otherwise(yy + 1900)
    ts = F.try_make_timestamp_ntz(
        year, F.substring(t, 4, 2).cast("int"), F.substring(t, 1, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(ok, ts.cast("date"))


def preamble_metadata(export_lines: DataFrame) -> DataFrame:
    """One row per file with the station metadata its logger wrote in lines 1-8.

    Columns: ``file_path, station_code, state, name, latitude, longitude,
    altitude_m, founded``.  Values are the text after the first ``;``,
    trimmed; coordinates and altitude use the decimal comma; a key absent
    from the preamble gives null.  Files without preamble lines still get a
    row, of nulls.
    """
    lines = decoded_lines(export_lines.filter(F.col("line_no") <= PREAMBLE_LINES))
    kv = lines.select(
        "file_path",
        "line_no",
        F.regexp_replace(strip_ws(F.substring_index(F.col("text"), ";", 1)), r":$", "").alias("key"),
        strip_ws(
            F.when(F.instr(F.col("text"), ";") > 0, F.expr("substring(text, instr(text, ';') + 1)"))
        ).alias("value"),
    )
    per_file = kv.groupBy("file_path").agg(
        *[_preamble_value(k).alias(name) for name, k in PREAMBLE_KEYS.items() if name != "region"]
    )
    files = export_lines.select("file_path").distinct()
    per_file = files.join(per_file, "file_path", "left")
    return per_file.select(
        "file_path",
        "station_code",
        "state",
        "name",
        parse_decimal_comma(F.col("latitude")).alias("latitude"),
        parse_decimal_comma(F.col("longitude")).alias("longitude"),
        parse_decimal_comma(F.col("altitude_m")).alias("altitude_m"),
        _two_digit_year_date(F.col("founded")).alias("founded"),
    )
