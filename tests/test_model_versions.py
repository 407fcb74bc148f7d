"""Versions of the forest: kept, unmoved by later files, tested on unseen years, and chosen by folds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stationcast.plans import model_versions
from stationcast.plans.current import upsert_current_observations
from stationcast.sources.exports import REQUIRED_HEADERS

LINES = "file_path string, line_no int, raw binary"
DELIVERIES = "delivery_id long, file_path string, station_code string, received_at timestamp_ntz, kind string, declared_rows int"
REQUESTS = (
    "request_id long, requested_at timestamp_ntz, received_at timestamp_ntz, station_code string, channel string, "
    "precipitation double, pressure double, humidity double, hour double, month double"
)


def month_file(name: str, warmth: float) -> list[tuple]:
    """A made-up month in which only the hour matters."""
    records = [f"2024/03/{d:02d};{h:02d}00 UTC;{warmth + h};0;1010;50;" for d in range(1, 11) for h in range(24)]
    return [(f"exports/S/{name}.csv", 9 + i, bytearray(t.encode("latin-1"))) for i, t in enumerate([";".join(REQUIRED_HEADERS), *records])]


@pytest.fixture
def service(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame(month_file("a", 0), LINES).write.parquet(f"{base}/export_lines.parquet")
    days = [dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1), dt.datetime(2025, 4, 9)]
    rows = [(i, day, day, "S", "ui", 1.0, 1013.0, 50.0 if i < 9 else None, 23.0, 3.0) for i, day in enumerate(days)]
    rows += [(9, days[0], days[0], "S", "ui", 1.0, 1013.0, None, 1.0, 3.0), (10, days[2], days[2], "S", "ui", None, 1.0, 1.0, 1.0, 1.0)]
    spark.createDataFrame([*rows, rows[0]], REQUESTS).write.parquet(f"{base}/condition_requests.parquet")

    def deliver(*arrivals: tuple[str, dt.datetime]) -> None:
        found = [(i, f"exports/S/{name}.csv", "S", day, "regular", 240) for i, (name, day) in enumerate(arrivals)]
        spark.createDataFrame(found, DELIVERIES).write.mode("overwrite").parquet(f"{base}/file_deliveries.parquet")

    deliver(("a", dt.datetime(2025, 1, 15)))
    return base, deliver


def answers(spark, base: str) -> dict:
    return {r.request_id: (r.model_at, r.scorer, r.prediction) for r in model_versions.serve_requests_by_model_version(spark, base).collect()}


def test_requests_meet_the_model_of_their_day(spark, service, monkeypatch):
    base, deliver = service
    first = answers(spark, base)
    february = dt.datetime(2025, 2, 1)
    assert first[0] == (None, "linear_baseline", 25.1) and first[9] == (None, "rain_baseline", 25.1)
    assert first[10] == (february, "none", None)
    assert first[1][:2] == first[2][:2] == (february, "forest") and first[1][2] == first[2][2] > 15

    # A warmer file that arrives in March changes answers from April on only, and the February forest is not fitted again.
    spark.createDataFrame(month_file("b", 100), LINES).write.mode("append").parquet(f"{base}/export_lines.parquet")
    deliver(("a", dt.datetime(2025, 1, 15)), ("b", dt.datetime(2025, 3, 5)), ("a", dt.datetime(2025, 3, 6)))
    later = answers(spark, base)
    assert later.pop(2)[0] == later.pop(10)[0] == dt.datetime(2025, 4, 1)
    assert later == {i: first[i] for i in later}

    def refit(*_):
        raise AssertionError("a saved version was fitted again")

    monkeypatch.setattr(model_versions.rf, "fit_forest", refit)
    assert {i: a for i, a in answers(spark, base).items() if i in later} == later


def test_versions_share_the_training_rows_and_the_pass_over_the_requests(spark, service, monkeypatch):
    base, deliver = service
    spark.createDataFrame(month_file("b", 100), LINES).write.mode("append").parquet(f"{base}/export_lines.parquet")
    deliver(("a", dt.datetime(2025, 1, 15)), ("b", dt.datetime(2025, 3, 5)))
    fit, score = model_versions.rf.fit_forest, model_versions.scored_requests
    trained, forests, passes = [], [], []

    def fitted(rows):
        trained.append(rows)
        forests.append(fit(rows))
        return forests[-1]

    def scored(model, requests, **kept):
        passes.append(model is not None)
        return score(model, requests, **kept)

    monkeypatch.setattr(model_versions.rf, "fit_forest", fitted)
    monkeypatch.setattr(model_versions, "scored_requests", scored)
    found = answers(spark, base)
    assert len(forests) == 2 and sum(passes) == 1
    assert all("features" in rows.columns for rows in trained)

    # Every request has the answer that the forest of its own version gives by itself.
    requests = model_versions.dedupe_requests(spark, base)
    alone = [{r.request_id: (r.scorer, r.prediction) for r in score(forest, requests).collect()} for forest in forests]
    of_version = dict(zip((dt.datetime(2025, 2, 1), dt.datetime(2025, 4, 1)), alone))
    assert {at for at, *_ in found.values()} == {None, *of_version}
    assert all(tuple(answer) == of_version[at][i] for i, (at, *answer) in found.items() if at)
    assert alone[0][2] != alone[1][2]

    # More versions than one pass can answer take another pass.
    monkeypatch.setattr(model_versions, "VERSIONS_AT_ONCE", 1)
    assert answers(spark, base) == found and sum(passes) == 3 and len(forests) == 2


def test_a_year_is_tested_on_earlier_years_only(spark, sf0001):
    rows = upsert_current_observations(spark, sf0001)
    years = {r.year: r["count"] for r in rows.groupBy(F.year("obs_time").alias("year")).count().collect()}
    tested = model_versions.backtest_forest_by_year(spark, sf0001).orderBy("year").collect()
    assert [r.year for r in tested] == sorted(years)[1:]
    for r in tested:
        assert r.n == years[r.year] and r.n_train == sum(n for year, n in years.items() if year < r.year)
        assert r.rmse >= r.mae >= abs(r.bias)


def test_size_is_chosen_over_all_rows(spark, sf0001):
    rows = upsert_current_observations(spark, sf0001)
    n, spread = rows.agg(F.count("*"), F.stddev_pop("temperature")).first()
    sizes = model_versions.tune_forest_size(spark, sf0001).collect()
    assert [(r.trees, r.depth, r.n) for r in sizes] == [(10, 5, n), (10, 10, n), (20, 5, n), (20, 10, n)]
    assert [r.chosen for r in sizes] == [r.rmse == min(x.rmse for x in sizes) for r in sizes]
    assert all(0 < r.rmse < spread and math.isfinite(r.rmse) for r in sizes)
