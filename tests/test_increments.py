"""Files that come, go and change: only they are parsed, and the tables equal those made from scratch (rows made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationcast import sliced_table
from stationcast.plans import current, observations
from stationcast.sliced_table import SlicedTable
from stationcast.sources.exports import REQUIRED_HEADERS

LINES = "file_path string, line_no int, raw binary"
DELIVERIES = "delivery_id long, file_path string, station_code string, received_at timestamp, kind string, declared_rows int"


def export_file(path: str, start: int, hours: int = 3) -> list[tuple]:
    records = [f"2022/01/01;{h:02d}00 UTC;{start + h},5;0;1010,1;50;" for h in range(hours)]
    texts = [";".join(REQUIRED_HEADERS), *records, "2022/01/01;9999 UTC;1;0;1;1;"]
    return [(path, 9 + i, bytearray(text.encode("latin-1"))) for i, text in enumerate(texts)]


class Lines:
    """A line table that grows by one Parquet file at a time."""

    def __init__(self, spark, base: str) -> None:
        self.spark, self.base = spark, base

    def add(self, *files: list[tuple], mode: str = "append") -> None:
        rows = [row for lines in files for row in lines]
        self.spark.createDataFrame(rows, LINES).coalesce(1).write.mode(mode).parquet(f"{self.base}/export_lines.parquet")

    def deliver(self, **arrivals: int) -> None:
        rows = [(i, f"exports/S/{name}.csv", "S", dt.datetime(2022, 2, day), "regular", 3) for i, (name, day) in enumerate(arrivals.items())]
        self.spark.createDataFrame(rows, DELIVERIES).write.mode("overwrite").parquet(f"{self.base}/file_deliveries.parquet")


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()))


def parsed_in_last_update(spark, base: str) -> set[str]:
    """The files in the newest batch of the ingest table."""
    table, state = observations.ingest_state(spark, base)
    manifest = spark.read.schema(sliced_table.MANIFEST).parquet(state).filter("live")
    batches = {r.batch: {x.slice for x in manifest.filter(F.col("batch") == r.batch).collect()} for r in manifest.select("batch").distinct().collect()}
    newest = max(batches, key=lambda b: max(spark.read.parquet(f"{table.root}/batch={b}").select(F.max("_metadata.file_modification_time")).first()))
    return batches[newest]


def test_only_changed_files_are_parsed_and_merged(spark, tmp_path):
    base, fresh = str(tmp_path / "kept"), str(tmp_path / "fresh")
    lines = Lines(spark, base)
    first, other = export_file("exports/S/first.csv", 10), export_file("exports/S/other.csv", 20)
    lines.add(first)
    lines.deliver(first=1)
    assert [r[4] for r in rows_of(observations.observations(spark, base))] == [10.5, 11.5, 12.5]
    assert current.upsert_current_observations(spark, base).count() == 3

    lines.add(other)
    lines.deliver(first=1, other=2)
    assert parsed_in_last_update(spark, base) == {"exports/S/other.csv"}
    assert [r[2] for r in rows_of(current.upsert_current_observations(spark, base))] == [20.5, 21.5, 22.5]
    assert observations.rejected_lines(spark, base).count() == 2

    # The other order of arrival makes the first file the authoritative one, without parsing anything.
    lines.deliver(first=3, other=2)
    assert [r[2] for r in rows_of(current.upsert_current_observations(spark, base))] == [10.5, 11.5, 12.5]

    changed = export_file("exports/S/first.csv", 30, hours=2)
    for table, mode in ((lines, "overwrite"), (Lines(spark, fresh), "append")):
        table.add(changed, export_file("exports/S/third.csv", 5, hours=4), mode=mode)
        table.deliver(first=3, other=2)
    for job in (observations.observations, observations.rejected_lines, current.upsert_current_observations):
        assert rows_of(job(spark, base)) == rows_of(job(spark, fresh))
    assert {r[8] for r in rows_of(current.upsert_current_observations(spark, base))} == {"exports/S/first.csv", "exports/S/third.csv"}


def test_slices_leave_return_and_are_gathered(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sliced_table, "MOST_BATCHES", 2)
    table, built = SlicedTable(spark, str(tmp_path)), []

    def update(tag: str, **versions: str) -> list[tuple]:
        def build(slices):
            built.append({r.slice for r in slices.collect()})
            return slices.select("slice", F.col("version").alias("value"))

        wanted = spark.createDataFrame(list(versions.items()), "slice string, version string")
        return rows_of(table.read(table.update(tag, lambda: wanted, build)))

    assert update("1", a="x", b="x") == [("a", "x"), ("b", "x")]
    assert update("2", a="x", b="y") == [("a", "x"), ("b", "y")]
    assert update("3", a="x", b="y", c="x") == [("a", "x"), ("b", "y"), ("c", "x")]
    assert update("4", c="x") == [("c", "x")]
    assert update("1") == [("a", "x"), ("b", "x")]
    assert update("5") == []
    assert update("6", b="y") == [("b", "y")]
    assert built == [{"a", "b"}, {"b"}, {"c"}, {"b"}]
