"""Yearly station files: written, read with options, and ingested again to the same observations."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationcast.operators.cleaning import prepare_observations
from stationcast.operators.ingest import ingest_observations
from stationcast.plans.current import upsert_current_observations
from stationcast.plans.yearly_files import yearly_station_exports
from stationcast.sources.files import read_station_csv, write_export_files

VALUES = ("station_code", "obs_time", "temperature", "precipitation", "pressure", "humidity", "hour", "month")


def test_ingesting_the_yearly_files_gives_the_current_table_again(spark, sf0001):
    lines = yearly_station_exports(spark, sf0001).persist()
    now = upsert_current_observations(spark, sf0001).select(*VALUES)
    assert sorted(ingest_observations(lines).select(*VALUES).collect()) == sorted(now.collect())
    sizes = lines.groupBy("file_path").agg(F.count("*").alias("lines"), F.max("line_no").alias("last")).collect()
    assert all(r.lines == r.last for r in sizes)
    assert {r.file_path: r.lines - 9 for r in sizes} == {
        f"exports/{r.station_code}/{r.station_code}_{r.year}.csv": r["count"]
        for r in now.groupBy("station_code", F.year("obs_time").alias("year")).count().collect()
    }


def test_reader_options_and_time_formats(spark, tmp_path):
    root = str(tmp_path / "files")
    header = "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)|Data|Hora UTC|PRECIPITAÇÃO TOTAL, HORÁRIO (mm)|"
    header += "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)|UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)"
    texts = ["station A1", header, '"21,5"|31/12/2024|23:00|,5|1010|60', "20|01-01-2025|07h30|0|1011|61", "20|32/12/2024|23:00|0|1|1"]
    rows = [("exports/A1/x.csv", i + 1, text) for i, text in enumerate(texts)]
    write_export_files(spark.createDataFrame(rows, "file_path string, line_no int, text string"), root)
    raw = read_station_csv(spark, f"{root}/exports", root, skip_lines=1, sep="|", encoding="ISO-8859-1")
    found = prepare_observations(raw, keep=("line_no",), formats=("dd/MM/yyyy HH:mm", "dd-MM-yyyy HHhmm")).orderBy("line_no")
    assert [tuple(r) for r in found.collect()] == [(3, 21.5, 0.5, 1010.0, 60.0, 23, 12), (4, 20.0, 0.0, 1011.0, 61.0, 7, 1)]
