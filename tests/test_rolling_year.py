"""The twelve-month table against a replay of every monthly run."""

from __future__ import annotations

import datetime as dt
import re

from stationcast.plans.observations import observations
from stationcast.plans.rolling_year import rolling_year_ingest
from stationcast.sliced_table import SlicedTable
from stationcast.tables import committed_folders, output_path


def test_changes_equal_a_replay_of_all_runs(spark, sf001):
    rows = observations(spark, sf001)
    counts = {r.file_path: r["count"] for r in rows.groupBy("file_path").count().collect()}
    landed = {r.file_path for r in spark.read.parquet(f"{sf001}/export_lines.parquet").select("file_path").distinct().collect()}
    first, latest = {}, dt.datetime.min
    for r in spark.read.parquet(f"{sf001}/file_deliveries.parquet").collect():
        first[r.file_path] = min(first.get(r.file_path, r.received_at), r.received_at)
        latest = max(latest, r.received_at)
    held, wanted, run = set(), [], min(first.values()).year * 12
    while True:
        at = dt.datetime(run // 12, run % 12 + 1, 1)
        now = set()
        for path in landed & set(first):
            year, month = map(int, re.search(r"(\d{4})-(\d{2})", path).groups())
            if first[path] < at and 1 <= run - (year * 12 + month - 1) <= 12:
                now.add(path)
        wanted += [(at, p, "added", counts.get(p, 0)) for p in now - held] + [(at, p, "removed", counts.get(p, 0)) for p in held - now]
        held, run = now, run + 1
        if at > latest:
            break
    found = [tuple(r) for r in rolling_year_ingest(spark, sf001).collect()]
    assert sorted(found) == sorted(wanted) and len(found) > len(held) > 0
    table = SlicedTable(spark, output_path(spark, sf001, "rolling-year"))
    kept = table.read(committed_folders(spark, f"{table.root}/manifest/tag=*/*")[-1])
    assert {r.file_path: r["count"] for r in kept.groupBy("file_path").count().collect()} == {p: counts[p] for p in held if p in counts}
