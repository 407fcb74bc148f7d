"""Jobs over line tables that change: late files, replaced tables, unusable headers (all rows made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from stationcast.plans import current, forest
from stationcast.sources.exports import REQUIRED_HEADERS
from stationcast.operators.ingest import parse_exports
from stationcast.streaming.deliveries import DeliveryIngest

LINES = "file_path string, line_no int, raw binary"
DELIVERIES = "delivery_id long, file_path string, station_code string, received_at timestamp, kind string, declared_rows int"
HEADER = ";".join(REQUIRED_HEADERS) + ";"


def path_of(station: str) -> str:
    return f"exports/{station}/{station}_2022-01.csv"


def export_file(station: str, hours: int = 2, header: str | None = HEADER) -> list[tuple]:
    records = [f"2022/01/{1 + h // 24:02d};{h % 24:02d}00 UTC;{20 + h % 7},5;0;1010,1;{50 + h % 9};" for h in range(hours)]
    numbered = [(10 + i, text) for i, text in enumerate(records)] + ([(9, header)] if header else [])
    return [(path_of(station), n, bytearray(text.encode("latin-1"))) for n, text in numbered]


def delivery(number: int, station: str) -> tuple:
    return number, path_of(station), station, dt.datetime(2022, 2, 1 + number), "regular", 744


def test_a_file_that_lands_after_its_delivery_is_ingested(spark, tmp_path):
    lines = export_file("B001")
    job = DeliveryIngest(spark, lambda: spark.createDataFrame(lines, LINES), str(tmp_path / "tables"))
    job.process_batch(spark.createDataFrame([delivery(1, "B001"), delivery(2, "B002")], DELIVERIES), 0)
    job.process_batch(spark.createDataFrame([delivery(3, "B002")], DELIVERIES), 1)
    assert sorted(r.delivery_id for r in job.unlanded_deliveries().collect()) == [2, 3]
    assert {r.station_code for r in job.current_table().collect()} == {"B001"}
    lines += export_file("B002")
    job.process_batch(spark.createDataFrame([delivery(4, "B001")], DELIVERIES), 2)
    assert sorted(r.station_code for r in job.current_table().collect()) == ["B001", "B001", "B002", "B002"]
    assert job.unlanded_deliveries().count() == 0


def test_every_file_without_a_usable_header_is_listed(spark):
    lines = [row for i in range(25) for row in export_file(f"C{i:03d}", header="Data;Hora UTC;")]
    lines += export_file("D000", header=None) + export_file("B001")
    with pytest.raises(ValueError, match="exports/C000/") as error:
        parse_exports(spark.createDataFrame(lines, LINES))
    table = str(error.value).split("all listed in ")[1].split(": exports/")[0]
    listed = {r.file_path for r in spark.read.parquet(table).collect()}
    assert listed == {path_of(s) for s in ["D000", *(f"C{i:03d}" for i in range(25))]}


def test_current_table_and_forest_follow_a_replaced_line_table(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame([delivery(1, "B001"), delivery(2, "B002")], DELIVERIES).write.parquet(f"{base}/file_deliveries.parquet")
    holdouts = []
    for station, hours in (("B001", 200), ("B002", 300)):
        lines = spark.createDataFrame(export_file(station, hours), LINES)
        lines.write.mode("overwrite").parquet(f"{base}/export_lines.parquet")
        rows = current.upsert_current_observations(spark, base).collect()
        assert len(rows) == hours and {r.station_code for r in rows} == {station}
        run = forest.forest_run(spark, base)
        assert forest.forest_run(spark, base) == run
        holdouts.append({r.file_path for r in forest.forest_holdout_residuals(spark, base).collect()})
    assert holdouts == [{path_of("B001")}, {path_of("B002")}]
