"""Forecasts, ranges and filled gaps: against brute force on made-up rows and by their laws on the tables."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from stationcast.operators.neighbours import nearest_readings
from stationcast.plans import complete_record, forecast, forest_trust
from stationcast.plans.current import missing_station_hours, upsert_current_observations
from stationcast.plans.observations import observation_split, observations

STATIONS = "station_code string, latitude double, longitude double"


def great_circle(a: tuple[float, float], b: tuple[float, float]) -> float:
    (p, x), (q, y) = [(math.radians(lat), math.radians(lon)) for lat, lon in (a, b)]
    return 2 * math.asin(math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2))


def test_gaps_take_the_nearest_station_that_reported(spark):
    draw = random.Random(3)
    places = {f"S{i}": (draw.uniform(-60, 60), draw.uniform(-180, 180)) for i in range(9)}
    places["S8"] = places["S4"]  # equally far from everywhere
    listed = [(code, *place) for code, place in places.items()] + [("S7", 0.0, 0.0), ("S5", 1.0, None)]
    usable = {code: place for code, place in places.items() if code not in ("S5", "S7")}
    hours = [dt.datetime(2024, 1, 31, 12) + dt.timedelta(hours=h) for h in range(30)]
    read = {(code, hour): draw.uniform(-5, 30) for code in [*places, "unlisted"] for hour in hours if draw.random() < 0.3}
    gaps = [(code, hour) for code in [*places, "unlisted"] for hour in hours if (code, hour) not in read]

    def mean(code, month):
        found = [t for (c, hour), t in read.items() if c == code and hour.month == month]
        return sum(found) / len(found) if found else None

    wanted = {}
    for code, hour in gaps:
        others = sorted((great_circle(usable[code], usable[c]), c) for c, h in read if h == hour and c in usable) if code in usable else []
        own = mean(code, hour.month)
        if others and own is not None:
            # Equal places differ by rounding only.
            near = min(c for d, c in others if d - others[0][0] < 1e-12)
            wanted[code, hour] = (near, read[near, hour] - mean(near, hour.month) + own)
    found = nearest_readings(
        spark.createDataFrame(gaps, "station_code string, obs_time timestamp_ntz"),
        spark.createDataFrame([(*key, t) for key, t in read.items()], "station_code string, obs_time timestamp_ntz, temperature double"),
        spark.createDataFrame(listed, STATIONS),
    ).collect()
    assert {(r.station_code, r.obs_time): r.neighbour for r in found} == {key: near for key, (near, _) in wanted.items()}
    assert all(math.isclose(r.temperature, wanted[r.station_code, r.obs_time][1], abs_tol=1e-9) for r in found)


def test_the_complete_record_keeps_readings_and_names_its_sources(spark, sf001):
    record = complete_record.complete_temperature_record(spark, sf001).persist()
    readings = upsert_current_observations(spark, sf001).select("station_code", "obs_time", "temperature")
    gaps = missing_station_hours(spark, sf001)
    assert record.count() == record.select("station_code", "obs_time").distinct().count() == readings.count() + gaps.count()
    kept = record.filter("source = 'reading'").select("station_code", "obs_time", "temperature")
    assert kept.exceptAll(readings).isEmpty() and readings.exceptAll(kept).isEmpty()
    assert record.filter("(source = 'none') != (temperature IS NULL) OR (source = 'neighbour') != (neighbour IS NOT NULL)").isEmpty()
    low, high = observations(spark, sf001).agg(F.min("temperature"), F.max("temperature")).first()
    assert record.filter("source = 'forest'").filter(~F.col("temperature").between(low, high)).isEmpty()
    assert {r.source for r in record.select("source").distinct().collect()} >= {"reading", "forest", "neighbour"}
    record.unpersist()


def test_forecasts_meet_the_reading_a_day_later(spark, sf001):
    read = {(r.station_code, r.obs_time): r.temperature for r in upsert_current_observations(spark, sf001).collect()}
    day = dt.timedelta(hours=24)
    times = sorted(hour + day for code, hour in read if (code, hour + day) in read)
    cut = next(t for i, t in enumerate(times, 1) if i * 10 >= len(times) * 8 and (i == len(times) or times[i] != t))
    found = forecast.forecast_next_day_temperature(spark, sf001).collect()
    assert {(r.station_code, r.obs_time): (r.day_before, r.temperature) for r in found} == {
        (code, hour + day): (t, read.get((code, hour + day))) for (code, hour), t in read.items() if hour + day > cut
    }
    known = [r for r in found if r.temperature is not None]
    mean = sum(r.temperature for r in known) / len(known)
    errors = sum((r.temperature - r.prediction) ** 2 for r in known)
    assert errors < 0.6 * sum((r.temperature - mean) ** 2 for r in known)


def test_ranges_hold_nine_of_ten_temperatures(spark, sf001):
    ranges = forest_trust.forest_temperature_ranges(spark, sf001).persist()
    assert ranges.count() == observation_split(spark, sf001).filter("side = 'test'").count()
    held, width, lowest = ranges.agg(
        F.avg(F.col("temperature").between(F.col("lower"), F.col("upper")).cast("int")), F.avg(F.col("upper") - F.col("lower")),
        F.min(F.col("upper") - F.col("lower")),
    ).first()
    low, high = ranges.agg(F.percentile("temperature", [0.05, 0.95])).first()[0]
    assert 0.85 <= held <= 0.95 and 0 <= lowest and width < high - low
    ranges.unpersist()


def test_noise_gives_no_skill(spark, sf001):
    check = forest_trust.synthetic_forest_check(spark, sf001).first()
    assert check.n_train + check.n_holdout == spark.read.parquet(f"{sf001}/demo_observations.parquet").count()
    assert -0.3 < check.r2 < 0.1
