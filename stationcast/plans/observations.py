"""Jobs over the typed observation table ingested from station export lines.

Each job takes a session and the folder holding the input tables and
returns a DataFrame.  The export lines are parsed in one scan (a broadcast
of the per-file header positions, no shuffle) and written as the typed
observation and reject tables.  The jobs read those tables, and when files
come or go only the new ones are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.ingest import (
    lenient_observations,
    parse_exports,
    ingest_rows,
    split_ingest,
)
from stationcast.operators.metrics import (
    approx_quantiles,
    equal_width_histogram,
    error_metrics,
    residual,
    row_count,
)
from stationcast.operators.sampling import assign_split, cap_rows
from stationcast.operators.scoring import linear_baseline
from stationcast.sources.exports import MEASUREMENTS
from stationcast.sources.header_index import header_index
from stationcast.sources.landed_files import LandedFiles
from stationcast.sliced_table import SlicedTable
from stationcast.tables import output_path, read_table

OBSERVATION_KEY = ("file_path", "line_no")
SENTINEL = -9999.0
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_lines")


def parsed_lines(spark: SparkSession, base_dir: str, check_headers: bool = True) -> DataFrame:
    """Every data line of ``base_dir`` parsed, using the stored header index of its line table."""
    return parse_exports(export_lines(spark, base_dir), check_headers, headers=header_index(spark, base_dir))


def ingest_state(spark: SparkSession, base_dir: str) -> tuple[SlicedTable, str]:
    """The written ingest table and its manifest, brought up to date with the line table.

    Only export files that are new or changed since the last time are parsed;
    the rows of files that went away are left out.  A new file whose header
    lacks a required name fails the update, naming the file.
    """
    landed = LandedFiles(spark, base_dir)
    table = SlicedTable(spark, output_path(spark, base_dir, "ingest"))

    def parse(files: DataFrame) -> DataFrame:
        return ingest_rows(parse_exports(landed.lines_of(files))).withColumn("slice", F.col("file_path"))

    return table, table.update(landed.signature, landed.versions, parse, by=("table",))


def ingested_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line as parsed, observations and rejects together."""
    table, state = ingest_state(spark, base_dir)
    return table.read(state).drop("slice")


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed observation table of ``base_dir``."""
    return split_ingest(ingested_lines(spark, base_dir))[0]


def ingest_station_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every export line into the written observation table (rejects written beside it).

    Fields bind by header name per file; a file whose header lacks a
    required name fails the job, naming the file.
    """
    return observations(spark, base_dir)


def quarantine_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line that yields no observation, with the first reason that applies.

    The reject table is written beside the observation table by the same
    single pass as ``ingest_station_exports``.
    """
    return rejected_lines(spark, base_dir)


def rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written reject table of ``base_dir``."""
    return split_ingest(ingested_lines(spark, base_dir))[1]


def observation_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many observations were loaded, repeated lines and correction files included."""
    return row_count(observations(spark, base_dir))


def observation_label_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest observed temperature: the ends of the y = x line."""
    return observations(spark, base_dir).agg(
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature")
    )


def fill_observation_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient conversion: skip lines with unconvertible text, fill missing values with defaults."""
    return lenient_observations(ingested_lines(spark, base_dir))


def ingest_capped_observations(spark: SparkSession, base_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Observations capped at ``n`` uniformly chosen rows as a memory guard."""
    return cap_rows(observations(spark, base_dir), OBSERVATION_KEY, n=n, seed=seed)


def observation_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation's side, ``train`` (0.8) or ``test`` (0.2), from its key and seed 42."""
    return assign_split(observations(spark, base_dir), OBSERVATION_KEY).select(*OBSERVATION_KEY, "side")


def sentinel_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and measurement, readings equal to the -9999 sentinel (only non-zero counts)."""
    obs = observations(spark, base_dir)
    per_station = obs.groupBy("station_code").agg(
        *[F.count(F.when(F.col(m) == F.lit(SENTINEL), 1)).alias(m) for m in MEASUREMENTS]
    )
    stacked = per_station.select(
        "station_code",
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("measurement"), F.col(m).alias("n")) for m in MEASUREMENTS]
            )
        ),
    )
    return stacked.filter(F.col("n") > 0)


REJECT_REASONS = ("bad_time", "missing_value", "bad_number")


def reject_reasons_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected data lines per station and reason, with their share of the station's data lines.

    Shows which stations' loggers lose readings and how, to steer fixes at
    the source.  One partial aggregation per station, then a small unpivot;
    only reasons that occur appear.
    """
    parsed = ingested_lines(spark, base_dir)
    per_station = parsed.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("data_lines"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS],
    )
    stacked = per_station.select(
        "station_code",
        "data_lines",
        F.inline(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("lines")) for r in REJECT_REASONS])),
    )
    return stacked.filter(F.col("lines") > 0).select(
        "station_code", "reason", "lines", (F.col("lines") / F.col("data_lines")).alias("share")
    )


def linear_baseline_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every observation with the fixed linear formula; residual is actual minus predicted."""
    obs = observations(spark, base_dir)
    base = linear_baseline(F.col("precipitation"), F.col("pressure"), F.col("humidity"))
    return obs.select(
        "file_path",
        "line_no",
        "station_code",
        "temperature",
        base.alias("baseline"),
    ).withColumn("residual", residual(F.col("temperature"), F.col("baseline")))


def baseline_error_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall n, MAE, RMSE, bias and R² of the linear formula."""
    return error_metrics(linear_baseline_residuals(spark, base_dir), "temperature", "residual")


def baseline_error_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the linear formula per station."""
    return error_metrics(
        linear_baseline_residuals(spark, base_dir), "temperature", "residual", by=("station_code",), with_r2=False
    )


def baseline_residual_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear-formula residuals in 30 equal-width bins, empty bins kept."""
    return equal_width_histogram(spark, linear_baseline_residuals(spark, base_dir), "residual", bins=30)


def approx_residual_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of the linear-formula residuals."""
    return approx_quantiles(linear_baseline_residuals(spark, base_dir), "residual", DECILES)


# Reference SQL (DuckDB dialect) over the table ``export_lines``: every
# header and data line decoded from ISO-8859-1, split on ';' outside double
# quotes, bound to fields by header name and parsed.  One row per data line
# with the observation columns, ``raw_text`` and ``reason``.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)"
_NUMBER_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _number_sql(field: str) -> str:
    text = f"replace(trim({field}, {_WS}), ',', '.')"
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER_RE}) THEN TRY_CAST({text} AS DOUBLE) END"


def _missing_sql(field: str) -> str:
    return f"({field} IS NULL OR length(trim({field}, {_WS})) = 0)"


PARSED_EXPORT_LINES_SQL = """
WITH decoded AS (
  SELECT file_path, line_no,
         array_to_string(list_transform(range(0, length(h) // 2),
           lambda i: chr(('0x' || substr(h, 2 * i + 1, 2))::INTEGER)), '') AS t
  FROM (SELECT file_path, line_no, hex(raw) AS h FROM export_lines)
),
lines AS (
  SELECT file_path, line_no,
         CASE WHEN suffix(t, chr(13)) THEN left(t, length(t) - 1) ELSE t END AS text
  FROM decoded
),
kept AS (
  SELECT file_path, line_no, text,
         CASE WHEN (length(text) - length(replace(text, '"', ''))) % 2 = 1
              THEN text || '"' ELSE text END AS closed
  FROM lines
  WHERE line_no = 9 OR (line_no >= 10 AND length(trim(text, @WS@)) > 0)
),
pieces AS (
  SELECT file_path, line_no, generate_subscripts(p, 1) AS idx, unnest(p) AS piece
  FROM (SELECT file_path, line_no, string_split(closed, ';') AS p FROM kept)
),
marked AS (
  SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
              PARTITION BY file_path, line_no ORDER BY idx
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts
  FROM pieces
),
numbered AS (
  SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (
              PARTITION BY file_path, line_no ORDER BY idx ROWS UNBOUNDED PRECEDING) AS field_no
  FROM marked
),
joined AS (
  SELECT file_path, line_no, field_no, string_agg(piece, ';' ORDER BY idx) AS f
  FROM numbered GROUP BY file_path, line_no, field_no
),
fields AS (
  SELECT file_path, line_no, field_no,
         CASE WHEN length(f) >= 2 AND prefix(f, '"') AND suffix(f, '"')
              THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END AS f
  FROM joined
),
header AS (
  SELECT file_path, list(trim(f, @WS@) ORDER BY field_no) AS names
  FROM fields WHERE line_no = 9 GROUP BY file_path
),
positions AS (
  SELECT file_path,
         coalesce(list_position(n, 'Data'), 0) AS p_date,
         coalesce(list_position(n, 'Hora UTC'), 0) AS p_time,
         coalesce(list_position(n, 'TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)'), 0) AS p_temp,
         coalesce(list_position(n, 'PRECIPITAÇÃO TOTAL, HORÁRIO (mm)'), 0) AS p_prec,
         coalesce(list_position(n, 'PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)'), 0) AS p_pres,
         coalesce(list_position(n, 'UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)'), 0) AS p_hum
  FROM (SELECT file_path,
               CASE WHEN len(names) > 0 AND names[-1] = '' THEN names[1:len(names) - 1]
                    ELSE names END AS n
        FROM header)
),
bound AS (
  SELECT k.file_path, k.line_no, k.text,
         max(CASE WHEN f.field_no = p.p_date THEN f.f END) AS f_date,
         max(CASE WHEN f.field_no = p.p_time THEN f.f END) AS f_time,
         max(CASE WHEN f.field_no = p.p_temp THEN f.f END) AS f_temp,
         max(CASE WHEN f.field_no = p.p_prec THEN f.f END) AS f_prec,
         max(CASE WHEN f.field_no = p.p_pres THEN f.f END) AS f_pres,
         max(CASE WHEN f.field_no = p.p_hum THEN f.f END) AS f_hum
  FROM kept k
  LEFT JOIN positions p ON p.file_path = k.file_path
  LEFT JOIN fields f ON f.file_path = k.file_path AND f.line_no = k.line_no
  WHERE k.line_no >= 10
  GROUP BY k.file_path, k.line_no, k.text
),
timed AS (
  SELECT *,
    CASE WHEN ((regexp_full_match(d, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND regexp_full_match(tm, '[0-9]{4} UTC'))
            OR (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(tm, '[0-9]{2}:[0-9]{2}')))
          AND CAST(substr(tm, 1, 2) AS INTEGER) < 24
          AND CAST(CASE WHEN contains(tm, ':') THEN substr(tm, 4, 2) ELSE substr(tm, 3, 2) END AS INTEGER) < 60
         THEN CAST(TRY_CAST(substr(d, 1, 4) || '-' || substr(d, 6, 2) || '-' || substr(d, 9, 2) AS DATE) AS TIMESTAMP)
              + to_hours(CAST(substr(tm, 1, 2) AS INTEGER))
              + to_minutes(CAST(CASE WHEN contains(tm, ':') THEN substr(tm, 4, 2) ELSE substr(tm, 3, 2) END AS INTEGER))
    END AS obs_time
  FROM (SELECT *, trim(f_date, @WS@) AS d, trim(f_time, @WS@) AS tm FROM bound)
),
valued AS (
  SELECT file_path, line_no, text AS raw_text, split_part(file_path, '/', 2) AS station_code, obs_time,
         @NUM_TEMP@ AS temperature, @NUM_PREC@ AS precipitation,
         @NUM_PRES@ AS pressure, @NUM_HUM@ AS humidity,
         @MISS_TEMP@ OR @MISS_PREC@ OR @MISS_PRES@ OR @MISS_HUM@ AS any_missing,
         f_temp, f_prec, f_pres, f_hum
  FROM timed
)
SELECT file_path, line_no, station_code, obs_time, temperature, precipitation, pressure, humidity,
       CAST(hour(obs_time) AS INTEGER) AS hour, CAST(month(obs_time) AS INTEGER) AS month, raw_text,
       (NOT @MISS_TEMP@ AND temperature IS NULL) OR (NOT @MISS_PREC@ AND precipitation IS NULL)
         OR (NOT @MISS_PRES@ AND pressure IS NULL) OR (NOT @MISS_HUM@ AND humidity IS NULL) AS any_bad,
       CASE WHEN obs_time IS NULL THEN 'bad_time'
            WHEN any_missing THEN 'missing_value'
            WHEN (NOT @MISS_TEMP@ AND temperature IS NULL) OR (NOT @MISS_PREC@ AND precipitation IS NULL)
              OR (NOT @MISS_PRES@ AND pressure IS NULL) OR (NOT @MISS_HUM@ AND humidity IS NULL)
            THEN 'bad_number' END AS reason
FROM valued
"""
for _tag, _field in (("TEMP", "f_temp"), ("PREC", "f_prec"), ("PRES", "f_pres"), ("HUM", "f_hum")):
    PARSED_EXPORT_LINES_SQL = PARSED_EXPORT_LINES_SQL.replace(f"@NUM_{_tag}@", _number_sql(_field)).replace(
        f"@MISS_{_tag}@", _missing_sql(_field)
    )
PARSED_EXPORT_LINES_SQL = PARSED_EXPORT_LINES_SQL.replace("@WS@", _WS)

INGESTED_OBSERVATIONS_SQL = f"""
SELECT file_path, line_no, station_code, obs_time, temperature, precipitation, pressure, humidity, hour, month
FROM ({PARSED_EXPORT_LINES_SQL}) WHERE reason IS NULL
"""

REJECTED_LINES_SQL = f"""
SELECT file_path, line_no, reason, raw_text FROM ({PARSED_EXPORT_LINES_SQL}) WHERE reason IS NOT NULL
"""

OBSERVATION_COUNT_SQL = f"SELECT count(*) AS n FROM ({INGESTED_OBSERVATIONS_SQL})"

OBSERVATION_LABEL_RANGE_SQL = f"""
SELECT min(temperature) AS min_temperature, max(temperature) AS max_temperature FROM ({INGESTED_OBSERVATIONS_SQL})
"""

LENIENT_OBSERVATIONS_SQL = f"""
SELECT file_path, line_no,
       coalesce(temperature, 0.0) AS temperature, coalesce(precipitation, 0.0) AS precipitation,
       coalesce(pressure, 1013.0) AS pressure, coalesce(humidity, 50.0) AS humidity,
       coalesce(hour, 12) AS hour, coalesce(month, 6) AS month
FROM ({PARSED_EXPORT_LINES_SQL}) WHERE NOT any_bad
"""

SENTINEL_READINGS_SQL = f"""
SELECT station_code, measurement, n FROM (
  SELECT station_code, 'temperature' AS measurement, count(*) FILTER (WHERE temperature = -9999) AS n FROM obs GROUP BY 1
  UNION ALL SELECT station_code, 'precipitation', count(*) FILTER (WHERE precipitation = -9999) FROM obs GROUP BY 1
  UNION ALL SELECT station_code, 'pressure', count(*) FILTER (WHERE pressure = -9999) FROM obs GROUP BY 1
  UNION ALL SELECT station_code, 'humidity', count(*) FILTER (WHERE humidity = -9999) FROM obs GROUP BY 1
) WHERE n > 0
""".replace("FROM obs", f"FROM ({INGESTED_OBSERVATIONS_SQL})")

LINEAR_BASELINE_RESIDUALS_SQL = f"""
SELECT file_path, line_no, station_code, temperature, baseline, temperature - baseline AS residual
FROM (SELECT *, 25.0 + precipitation * 0.1 + (pressure - 1013) * 0.01 + (humidity - 50) * 0.05 AS baseline
      FROM ({INGESTED_OBSERVATIONS_SQL}))
"""

BASELINE_ERROR_METRICS_SQL = f"""
SELECT count(*) AS n, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse, avg(residual) AS bias,
       CASE WHEN var_pop(temperature) * count(*) <> 0
            THEN 1 - sum(residual * residual) / (var_pop(temperature) * count(*)) END AS r2
FROM ({LINEAR_BASELINE_RESIDUALS_SQL})
"""

BASELINE_ERROR_BY_STATION_SQL = f"""
SELECT station_code, count(*) AS n, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       avg(residual) AS bias
FROM ({LINEAR_BASELINE_RESIDUALS_SQL}) GROUP BY station_code
"""


def histogram_sql(values_sql: str, column: str, bins: int = 30) -> str:
    """Reference SQL for an equal-width histogram of ``column`` over ``values_sql``."""
    return f"""
WITH v AS (SELECT {column} AS r FROM ({values_sql}) WHERE {column} IS NOT NULL AND NOT isnan({column})),
b0 AS (SELECT min(r) AS lo, max(r) AS hi FROM v),
b AS (SELECT CASE WHEN lo IS NULL THEN 0.0 WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo IS NULL THEN 1.0 WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
c AS (SELECT least(CAST(floor((r - lo) / (hi - lo) * {bins}) AS INTEGER), {bins - 1}) AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(s.bin AS INTEGER) AS bin, lo + s.bin * (hi - lo) / {bins} AS lower,
       lo + (s.bin + 1) * (hi - lo) / {bins} AS upper, coalesce(c.n, 0) AS n
FROM (SELECT range AS bin FROM range({bins})) s CROSS JOIN b LEFT JOIN c ON c.bin = s.bin
"""


BASELINE_RESIDUAL_HISTOGRAM_SQL = histogram_sql(LINEAR_BASELINE_RESIDUALS_SQL, "residual")

REJECT_REASONS_BY_STATION_SQL = f"""
SELECT station_code, reason, lines, lines / data_lines AS share FROM (
  SELECT split_part(file_path, '/', 2) AS station_code, reason, count(*) AS lines,
         sum(count(*)) OVER (PARTITION BY split_part(file_path, '/', 2)) AS data_lines
  FROM ({PARSED_EXPORT_LINES_SQL}) GROUP BY 1, 2)
WHERE reason IS NOT NULL
"""
