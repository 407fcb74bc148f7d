"""Jobs whose result is approximate, random or model-dependent, checked by their laws
and against brute-force answers computed here."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from stationcast.plans import current, forest, observations, requests
from stationcast.tables import TABLES, table_path


def _duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base_dir, t)}')")
    return con


def _rank_ok(sorted_values, value, q):
    """``value`` has a rank within 0.01 * n + 1 of ceil(q * n) among ``sorted_values``."""
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return forest.train_temperature_forest(spark, sf001).collect()


def test_forest_holdout_is_the_test_side(spark, sf001, trained):
    split = observations.observation_split(spark, sf001)
    test_keys = {(r.file_path, r.line_no) for r in split.filter(F.col("side") == "test").collect()}
    assert {(r.file_path, r.line_no) for r in trained} == test_keys
    n = split.count()
    assert n == observations.observation_count(spark, sf001).first().n
    assert abs(split.filter(F.col("side") == "train").count() / n - 0.8) < 0.01


def test_forest_predictions_and_accuracy(spark, sf001, trained):
    train = observations.observation_split(spark, sf001).filter(F.col("side") == "train")
    obs = observations.observations(spark, sf001)
    t = obs.join(train, ["file_path", "line_no"]).agg(F.min("temperature"), F.max("temperature")).first()
    assert all(t[0] <= r.prediction <= t[1] for r in trained)
    metrics = {r.scorer: r for r in forest.forest_error_metrics(spark, sf001).collect()}
    assert metrics["forest"].n == metrics["linear_baseline"].n == len(trained)
    assert metrics["forest"].rmse < metrics["linear_baseline"].rmse
    assert metrics["forest"].r2 >= 0.6


def test_forest_tree_laws(spark, sf001, trained):
    trees = forest.forest_tree_summary(spark, sf001).collect()
    assert sorted(r.tree for r in trees) == list(range(10))
    for r in trees:
        assert r.depth <= 5 and r.nodes == 2 * r.leaves - 1 and r.leaves <= 2**r.depth


def test_forest_importances(spark, sf001, trained):
    imp = forest.forest_feature_importances(spark, sf001).orderBy("feature_index").collect()
    assert [r.feature for r in imp] == ["precipitation", "pressure", "humidity", "hour", "month"]
    assert all(r.importance >= 0 for r in imp)
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9


def test_forest_residuals_histogram_and_roundtrip(spark, sf001, trained):
    res = forest.forest_holdout_residuals(spark, sf001).collect()
    assert len(res) == len(trained)
    assert all(r.residual == r.temperature - r.prediction for r in res)
    hist = forest.forest_residual_histogram(spark, sf001).orderBy("bin").collect()
    assert len(hist) == 30 and sum(h.n for h in hist) == len(res)
    assert hist[0].lower == min(r.residual for r in res) and hist[-1].upper == max(r.residual for r in res)
    rt = forest.model_roundtrip_scoring(spark, sf001).collect()
    assert len(rt) == len(trained) and all(r.prediction == r.reloaded for r in rt)
    by_station = forest.forest_error_by_station(spark, sf001).collect()
    assert sum(r.n for r in by_station) == len(trained)
    assert all(r.rmse >= r.mae - 1e-12 and r.mae >= abs(r.bias) - 1e-12 for r in by_station)


def test_scored_requests_rules(spark, sf001, trained):
    scored = {r.request_id: r for r in forest.score_condition_requests(spark, sf001).collect()}
    con = _duck(sf001)
    rows = con.execute(
        "SELECT request_id, any_value(precipitation), bool_and(precipitation IS NOT NULL AND NOT isnan(precipitation)"
        " AND pressure IS NOT NULL AND NOT isnan(pressure) AND humidity IS NOT NULL AND NOT isnan(humidity)"
        " AND hour IS NOT NULL AND NOT isnan(hour) AND month IS NOT NULL AND NOT isnan(month))"
        " FROM condition_requests GROUP BY request_id"
    ).fetchall()
    assert len(scored) == len(rows)
    for rid, precip, complete in rows:
        r = scored[rid]
        if complete:
            assert r.scorer == "forest" and r.prediction == round(r.prediction, 2)
        elif precip is not None and not math.isnan(precip):
            assert r.scorer == "rain_baseline" and r.prediction == round(25.0 + precip * 0.1, 2)
        else:
            assert r.scorer == "none" and r.prediction is None


def test_capped_observations(spark, sf001):
    capped = observations.ingest_capped_observations(spark, sf001, n=1000)
    rows = capped.collect()
    assert len(rows) == 1000
    full = {tuple(r) for r in observations.observations(spark, sf001).collect()}
    assert {tuple(r) for r in rows} <= full
    again = observations.ingest_capped_observations(spark, sf001, n=1000).collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in again}
    assert observations.ingest_capped_observations(spark, sf001).count() == min(10_000, len(full))


def test_residual_quantiles_ranks(spark, sf001):
    values = sorted(r.residual for r in observations.linear_baseline_residuals(spark, sf001).collect())
    got = observations.approx_residual_quantiles(spark, sf001).orderBy("q").collect()
    assert [round(r.q, 1) for r in got] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    assert all(_rank_ok(values, r.residual, r.q) for r in got)
    assert all(a.residual <= b.residual for a, b in zip(got, got[1:]))


def test_temperature_quantiles_by_station(spark, sf001):
    cur = current.current(spark, sf001).select("station_code", "temperature").collect()
    per = {}
    for r in cur:
        per.setdefault(r.station_code, []).append(r.temperature)
    got = current.approx_temperature_quantiles_by_station(spark, sf001).collect()
    assert {r.station_code for r in got} == set(per)
    for r in got:
        v = sorted(per[r.station_code])
        assert _rank_ok(v, r.p05, 0.05) and _rank_ok(v, r.p50, 0.5) and _rank_ok(v, r.p95, 0.95)
        assert v[0] <= r.p05 <= r.p50 <= r.p95 <= v[-1]


def test_request_lag_quantiles(spark, sf001):
    con = _duck(sf001)
    exact = con.execute(
        "SELECT channel, list(lag ORDER BY lag) FROM (SELECT channel, (epoch_us(received_at) - epoch_us(requested_at))"
        " / 1e6 AS lag FROM (SELECT DISTINCT * FROM condition_requests)) GROUP BY channel"
    ).fetchall()
    exact = {c: v for c, v in exact}
    got = requests.approx_request_lag_quantiles(spark, sf001).collect()
    assert {r.channel for r in got} == set(exact)
    for r in got:
        v = exact[r.channel]
        assert r.n == len(v)
        assert _rank_ok(v, r.p50_seconds, 0.5) and _rank_ok(v, r.p99_seconds, 0.99)


def test_distinct_conditions_within_tolerance(spark, sf001):
    con = _duck(sf001)
    exact = dict(
        con.execute(
            "SELECT nullif(upper(trim(station_code)), ''), count(DISTINCT ["
            "coalesce(CASE WHEN precipitation = 0 THEN 0.0 ELSE precipitation END::VARCHAR, 'null'),"
            "coalesce(CASE WHEN pressure = 0 THEN 0.0 ELSE pressure END::VARCHAR, 'null'),"
            "coalesce(CASE WHEN humidity = 0 THEN 0.0 ELSE humidity END::VARCHAR, 'null'),"
            "coalesce(CASE WHEN hour = 0 THEN 0.0 ELSE hour END::VARCHAR, 'null'),"
            "coalesce(CASE WHEN month = 0 THEN 0.0 ELSE month END::VARCHAR, 'null')])"
            " FROM condition_requests GROUP BY 1"
        ).fetchall()
    )
    got = {r.station_code: r.conditions for r in requests.approx_distinct_request_conditions(spark, sf001).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= (2 if n < 40 else 0.05 * n)


def test_forest_error_by_hour_month(spark, sf001, trained):
    rows = forest.forest_error_by_hour_month(spark, sf001).collect()
    assert sum(r.n for r in rows) == len(trained)
    assert all(0 <= r.hour <= 23 and 1 <= r.month <= 12 for r in rows)
    assert all(r.rmse >= r.mae - 1e-12 and r.mae >= abs(r.bias) - 1e-12 for r in rows)


def test_request_scorer_mix_by_day(spark, sf001, trained):
    mix = forest.request_scorer_mix_by_day(spark, sf001).collect()
    scored = forest.score_condition_requests(spark, sf001).groupBy("scorer").count().collect()
    totals = {r.scorer: r["count"] for r in scored}
    for scorer, n in totals.items():
        assert sum(r.requests for r in mix if r.scorer == scorer) == n
    by_day = {}
    for r in mix:
        by_day[r.day] = by_day.get(r.day, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in by_day.values())
