"""Export files read from storage, the wide-table cleaning chain and the generated table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stationcast.operators.cleaning import (
    conform_schema,
    drop_incomplete,
    drop_unconvertible,
    fill_defaults,
    prepare_observations,
    rename_measurements,
    select_model_columns,
    strip_headers,
)
from stationcast.operators.ingest import observations_from, parse_exports
from stationcast.sources.exports import raw_station_table
from stationcast.sources.files import read_export_files, read_station_csv
from stationcast.sources.synthetic import synthetic_observations
from stationcast.tables import table_path


def test_files_round_trip_to_the_line_table(spark, sf0001, tmp_path):
    lines = spark.read.parquet(table_path(sf0001, "export_lines"))
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_path, []).append((r.line_no, bytes(r.raw)))
    for path, rows in by_file.items():
        target = tmp_path / path
        os.makedirs(target.parent, exist_ok=True)
        body = b"\n".join(raw for _, raw in sorted(rows)) + b"\n"
        target.write_bytes(body)
    back = read_export_files(spark, str(tmp_path / "exports"), str(tmp_path))
    got = sorted((r.file_path, r.line_no, bytes(r.raw)) for r in back.collect())
    want = sorted((p, n, raw) for p, rows in by_file.items() for n, raw in rows)
    assert got == want
    assert observations_from(parse_exports(back)).count() == observations_from(parse_exports(lines)).count()
    wide = read_station_csv(spark, str(tmp_path / "exports"), str(tmp_path))
    assert wide.count() == raw_station_table(lines).count()


def test_wide_table_chain_agrees_with_line_ingest(spark, sf001):
    lines = spark.read.parquet(table_path(sf001, "export_lines"))
    prepared = prepare_observations(raw_station_table(lines), keep=("source_file", "line_no"))
    ingested = observations_from(parse_exports(lines)).select(
        F.col("file_path").alias("source_file"), "line_no", "temperature", "precipitation", "pressure",
        "humidity", "hour", "month",
    )
    assert prepared.exceptAll(ingested).count() == 0 and ingested.exceptAll(prepared).count() == 0


def _wide(spark):
    # Made-up rows of a wide station table as a CSV reader would give them.
    cols = [
        " Data ",
        "Hora UTC",
        " TEMPERATURA DO AR - BULBO SECO, HORARIA (°C) ",
        "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)",
        "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)",
        "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)",
        "EXTRA",
    ]
    rows = [
        ("2020/02/29", "2300 UTC", "27,1", "0", "1007,1", "48", None),
        ("2020/02/29", "2200 UTC", "", "0", "1007,1", "48", "x"),
        ("2020/02/30", "2200 UTC", "25,0", "0", "1007,1", "48", "x"),
        ("2020/02/28", "0100 UTC", "25,0", ",8", "n/a", "48", "x"),
    ]
    return spark.createDataFrame(rows, [f"c{i}" for i in range(len(cols))]).toDF(*cols)


def test_prepare_observations_chain(spark):
    out = prepare_observations(_wide(spark)).collect()
    assert [tuple(r) for r in out] == [(27.1, 0.0, 1007.1, 48.0, 23, 2)]
    renamed = rename_measurements(strip_headers(_wide(spark)))
    assert "temperature" in renamed.columns and "Data" in renamed.columns and "EXTRA" in renamed.columns


def test_select_model_columns_requires_all(spark):
    with pytest.raises(ValueError, match="temperature"):
        select_model_columns(spark.createDataFrame([(1.0,)], "pressure double"))


def test_incomplete_defaults_and_unconvertible(spark):
    df = spark.createDataFrame(
        [
            (None, None, None, None, None, None, "a"),
            (20.0, 1.0, float("nan"), 50.0, 3, 4, None),
            (20.0, 1.0, 1000.0, 50.0, 3, 4, None),
        ],
        "temperature double, precipitation double, pressure double, humidity double, hour int, month int, note string",
    )
    assert drop_incomplete(df).count() == 1
    filled = fill_defaults(df).collect()
    assert tuple(filled[0])[:6] == (0.0, 0.0, 1013.0, 50.0, 12, 6)
    assert filled[1].pressure == 1013.0
    text = spark.createDataFrame([("abc", "1"), (None, "2"), ("12.9", "x")], "pressure string, hour string")
    kept, rejected = drop_unconvertible(text, {"pressure": "double", "hour": "int"})
    assert [r.hour for r in kept.collect()] == ["2"] and rejected.count() == 2
    assert conform_schema(spark.createDataFrame([(12.9, 3.0)], "hour double, temperature double")).first().hour == 12


def test_synthetic_observations_shape_and_distribution(spark):
    df = synthetic_observations(spark, n=20000, seed=42)
    s = df.agg(
        F.avg("temperature"), F.stddev("temperature"), F.avg("precipitation"), F.min("precipitation"),
        F.avg("pressure"), F.min("humidity"), F.max("humidity"), F.min("hour"), F.max("hour"),
        F.min("month"), F.max("month"),
    ).first()
    assert abs(s[0] - 25) < 0.2 and abs(s[1] - 5) < 0.2 and abs(s[2] - 2) < 0.1 and s[3] >= 0
    assert abs(s[4] - 1013) < 0.4 and s[5] >= 30 and s[6] < 90
    assert (s[7], s[8], s[9], s[10]) == (0, 23, 1, 12)
    again = synthetic_observations(spark, n=20000, seed=42).repartition(3)
    assert df.exceptAll(again).count() == 0


def test_command_line_runner(tmp_path, sf0001):
    import subprocess
    import sys

    out = tmp_path / "count"
    env = dict(
        os.environ,
        PYTHONPATH=os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")]),
        PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell",
    )
    subprocess.run(
        [sys.executable, "-m", "stationcast", "observation_count", sf0001, str(out),
         "--checkpoint-dir", str(tmp_path / "ckpt")],
        check=True, env=env, timeout=600, capture_output=True,
    )
    assert any(p.suffix == ".parquet" for p in out.iterdir())


def test_stored_once_skips_a_failed_attempt_and_reuses_a_committed_one(spark, tmp_path, sf0001):
    from stationcast.tables import stored_once

    base = str(tmp_path / "tables")
    spark.read.parquet(table_path(sf0001, "stations")).write.parquet(f"{base}/stations.parquet")
    failing = spark.range(4).select(
        F.when(F.col("id") == 2, F.raise_error(F.lit("stopped mid-write"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception, match="stopped mid-write"):
        stored_once(spark, base, "probe", ("stations",), lambda: failing)
    path = stored_once(spark, base, "probe", ("stations",), lambda: spark.range(4))
    assert spark.read.parquet(path).count() == 4
    assert stored_once(spark, base, "probe", ("stations",), lambda: failing) == path
