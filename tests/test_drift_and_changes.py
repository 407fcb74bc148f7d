"""Distances of distributions and the audit of corrections on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from stationcast.operators import drift
from stationcast.plans.current import current_observation_changes
from test_increments import Lines, export_file

NAN = float("nan")


def largest_gap(a: list[float], b: list[float]) -> float:
    def share(values, x):
        return sum(v <= x for v in values) / len(values)

    return max(abs(share(a, x) - share(b, x)) for x in [*a, *b])


@pytest.mark.parametrize("ranges", [2, 7, 256])
def test_distances_equal_brute_force(spark, monkeypatch, ranges):
    monkeypatch.setattr(drift, "RANGES", ranges)
    draw = random.Random(ranges)
    common = [draw.choice([0.0, -0.0, 1.0, 2.5, 7.0, 7.5, -9999.0, draw.uniform(0, 9)]) for _ in range(200)]
    groups = {g: [draw.choice([-0.0, 1.0, 7.0, 140.0, draw.uniform(-3, 12)]) for _ in range(draw.randint(1, 40))] for g in range(8)}
    rows = [(g, "f", v) for g, values in groups.items() for v in [*values, NAN, None]] + [(0, "unknown", 1.0)]
    asked = spark.createDataFrame(rows, "group int, feature string, value double")
    known = spark.createDataFrame([("f", v) for v in [*common, None, NAN]] + [("unasked", 1.0)], "feature string, value double")
    found = {(r.group, r.feature): (r.n, r.distance) for r in drift.distribution_distances(asked, known).collect()}
    assert found.pop((0, "unknown")) == (1, None)
    assert {g: n for (g, _), (n, _) in found.items()} == {g: len(values) for g, values in groups.items()}
    for g, values in groups.items():
        assert math.isclose(found[g, "f"][1], largest_gap(values, common), abs_tol=1e-12)


def test_one_late_correction_changes_its_hours_once(spark, tmp_path):
    lines = Lines(spark, str(tmp_path))
    # The correction repeats three hours with new temperatures; the resent copy of it has the same values.
    lines.add(export_file("exports/S/first.csv", 10, hours=5), export_file("exports/S/late.csv", 20), export_file("exports/S/same.csv", 20))
    lines.deliver(first=1, late=5, same=9)
    hours = [dt.datetime(2022, 1, 1, h) for h in range(3)]
    assert [tuple(r) for r in current_observation_changes(spark, str(tmp_path)).collect()] == [
        (dt.datetime(2022, 2, 6), "S", 2022, 1, 3, hours)
    ]
