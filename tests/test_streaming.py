"""The request-count and baseline-scoring streams on small arrival files built here."""

from __future__ import annotations

import datetime as dt

from stationcast.streaming.requests import (
    STATE_PARTITIONS,
    read_request_counts,
    start_baseline_scoring,
    start_request_counts,
)

SCHEMA = (
    "request_id long, requested_at timestamp_ntz, received_at timestamp_ntz, station_code string, "
    "channel string, precipitation double, pressure double, humidity double, hour double, month double"
)


def _batches():
    t = dt.datetime(2025, 3, 1, 10, 15)
    day = dt.timedelta(days=1)
    first = [
        (1, t, t, "A000", "ui", 5.0, 1013.0, 60.0, 12.0, 6.0),
        (2, t, t, " a000 ", "api", 0.0, 1000.0, 50.0, 1.0, 1.0),
        (3, t, t, None, "api", None, 1000.0, 50.0, 1.0, 1.0),
    ]
    second = [
        (2, t, t, " a000 ", "api", 0.0, 1000.0, 50.0, 1.0, 1.0),
        (4, t + 4 * day, t + 4 * day, "B001", "ui", 1.0, 1010.0, 70.0, 3.0, 3.0),
    ]
    third = [
        (5, t + dt.timedelta(minutes=30), t + 4 * day + dt.timedelta(hours=1), "A000", "batch", 2.675, 1013.0, 50.0, 3.0, 3.0),
        (6, t + 5 * day, t + 5 * day, "B001", "ui", 1.0, 1010.0, 70.0, 3.0, 3.0),
    ]
    return [first, second, third]


def _run(spark, tmp_path, start):
    landing = tmp_path / "landing"
    for i, rows in enumerate(_batches()):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        part = next((tmp_path / f"stage{i}").glob("part-*.parquet"))
        landing.mkdir(exist_ok=True)
        part.rename(landing / f"arrival-{i}.parquet")
        source = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(landing))
        query = start(source)
        query.awaitTermination()
        assert query.exception() is None


def test_request_counts_stream_counts_late_rows_once(spark, tmp_path):
    table, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    _run(spark, tmp_path, lambda src: start_request_counts(spark, src, table, ckpt))
    got = {(r.station_code, r.window_start): r.requests for r in read_request_counts(spark, table).collect()}
    t = dt.datetime(2025, 3, 1, 10, 0)
    assert got == {
        ("A000", t): 3,
        (None, t): 1,
        ("B001", t + dt.timedelta(days=4)): 1,
        ("B001", t + dt.timedelta(days=5)): 1,
    }


def test_baseline_scoring_stream_serves_each_request_once(spark, tmp_path):
    out, ckpt = str(tmp_path / "served"), str(tmp_path / "ckpt")
    _run(spark, tmp_path, lambda src: start_baseline_scoring(src, out, ckpt))
    got = sorted((r.request_id, r.served) for r in spark.read.parquet(out).collect())
    assert [rid for rid, _ in got] == [1, 2, 3, 4, 5, 6]
    served = dict(got)
    expected_5 = round(25.0 + 2.675 * 0.1 + (1013.0 - 1013.0) * 0.01 + (50.0 - 50.0) * 0.05, 2)
    assert served[1] == 26.0 and served[3] is None and served[5] == expected_5


def test_state_has_few_partitions_whatever_the_session_shuffles_with(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "60")
    session.createDataFrame(_batches()[0], SCHEMA).write.parquet(str(tmp_path / "landing"))
    source = session.readStream.schema(SCHEMA).parquet(str(tmp_path / "landing"))
    query = start_request_counts(session, source, str(tmp_path / "counts"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert session.conf.get("spark.sql.shuffle.partitions") == "60"
    used = [op.numShufflePartitions for progress in query.recentProgress for op in progress.stateOperators]
    assert used and set(used) == {STATE_PARTITIONS}
