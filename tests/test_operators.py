"""Operators on small tables built here: ingest, merge, sampling, histogram, requests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stationcast.operators.ingest import lenient_observations, observations_from, parse_exports, rejects_from
from stationcast.operators.merge import CurrentTable, pick_current
from stationcast.operators.metrics import equal_width_histogram
from stationcast.operators.requests import condition_tuple, fill_request_defaults, normalise_station_code
from stationcast.operators.sampling import assign_split, cap_rows, train_test_split
from stationcast.operators.scoring import served_linear_baseline, served_rain_baseline

PRE = [
    "REGIAO:;N",
    "UF:;NR",
    "ESTACAO:;TEST STATION",
    "CODIGO:;B001",
    "LATITUDE:;-8,05",
    "LONGITUDE:;-34,95",
    "ALTITUDE:;10,5",
    "DATA DE FUNDACAO:;01/02/03",
]
HEADER_A = (
    " Data  ;Hora UTC; PRECIPITAÇÃO TOTAL, HORÁRIO (mm)  ;PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB);"
    " TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)  ;UMIDADE REL. MAX. NA HORA ANT. (AUT) (%);VENTO (m/s);"
)
HEADER_B = (
    "Data;Hora UTC;TEMPERATURA DO AR - BULBO SECO, HORARIA (°C);UMIDADE REL. MAX. NA HORA ANT. (AUT) (%);"
    "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB);PRECIPITAÇÃO TOTAL, HORÁRIO (mm);OBSERVAÇÃO;"
)


def _file(path, header, data, crlf=False):
    rows = []
    for i, text in enumerate(PRE + [header] + data, start=1):
        line = text + ("\r" if crlf else "")
        rows.append((path, i, bytearray(line.encode("latin-1"))))
    return rows


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, raw binary")


# Made-up export files: two layouts, CRLF endings, quoted notes, faults of every kind.
FILE_A = _file(
    "exports/B001/B001_2020-02.csv",
    HEADER_A,
    [
        "2020/02/29;2300 UTC;0;1007,1;25,8;48;1,0;",
        "2020/02/29;2200 UTC;,8;1.013,2;25,0;50;1,0;",
        "",
        "2020/02/30;0000 UTC;0;1007,1;25,8;48;1,0;",
        "2020/02/28;0100 UTC;0;1007,1;;48;1,0;",
        "2020/02/28;0200 UTC;0;1007",
        "2020/02/28;0300 UTC;-9999;1007,1;-9999;48;1,0;",
    ],
    crlf=True,
)
FILE_B = _file(
    "exports/B001/B001_2020-03.csv",
    HEADER_B,
    [
        '2020-03-01;00:00;24,5;88;1005,8;0;"nota; com ponto e vírgula";',
        "2020-03-01;01:00;24,7;87;n/a;0;;",
        '2020-03-01;02:00;21,2;98;1005,8;0;"cortado; no meio',
    ],
)


def test_ingest_binds_by_header_and_sorts_lines(spark):
    parsed = parse_exports(_lines(spark, FILE_A + FILE_B))
    obs = {(r.file_path[-11:], r.line_no): r for r in observations_from(parsed).collect()}
    rej = {(r.file_path[-11:], r.line_no): r.reason for r in rejects_from(parsed).collect()}
    assert set(obs) == {("2020-02.csv", 10), ("2020-02.csv", 16), ("2020-03.csv", 10), ("2020-03.csv", 12)}
    a = obs[("2020-02.csv", 10)]
    assert (a.temperature, a.precipitation, a.pressure, a.humidity, a.hour, a.month) == (25.8, 0.0, 1007.1, 48.0, 23, 2)
    assert a.obs_time == dt.datetime(2020, 2, 29, 23, 0) and a.station_code == "B001"
    s = obs[("2020-02.csv", 16)]
    assert (s.temperature, s.precipitation) == (-9999.0, -9999.0)
    b = obs[("2020-03.csv", 10)]
    assert (b.temperature, b.humidity, b.pressure, b.precipitation) == (24.5, 88.0, 1005.8, 0.0)
    assert rej == {
        ("2020-02.csv", 11): "bad_number",
        ("2020-02.csv", 13): "bad_time",
        ("2020-02.csv", 14): "missing_value",
        ("2020-02.csv", 15): "missing_value",
        ("2020-03.csv", 11): "bad_number",
    }


def test_ingest_fails_naming_a_file_with_a_bad_header(spark):
    bad = _file("exports/B002/B002_2020-01.csv", "Data;Hora UTC;X;", ["2020/01/01;0000 UTC;1;"])
    with pytest.raises(ValueError, match="B002_2020-01.csv"):
        parse_exports(_lines(spark, FILE_A + bad))


def test_lenient_conversion_fills_and_skips(spark):
    parsed = parse_exports(_lines(spark, FILE_A))
    rows = {r.line_no: r for r in lenient_observations(parsed).collect()}
    assert 11 not in rows
    assert (rows[13].hour, rows[13].month) == (12, 6)
    assert rows[14].temperature == 0.0
    assert (rows[15].temperature, rows[15].humidity, rows[15].pressure) == (0.0, 50.0, 1007.0)


def _cand(spark, rows):
    schema = (
        "station_code string, obs_time timestamp_ntz, temperature double, precipitation double, "
        "pressure double, humidity double, hour int, month int, file_path string, line_no int, "
        "first_received timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def test_pick_current_ranking(spark):
    t = dt.datetime(2020, 1, 1, 0, 0)
    early, late = dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1)
    rows = [
        ("A", t, 1.0, 0.0, 1000.0, 50.0, 0, 1, "f/a.csv", 10, early),
        ("A", t, 2.0, 0.0, 1000.0, 50.0, 0, 1, "f/a_r1.csv", 12, late),
        ("A", t, 3.0, 0.0, 1000.0, 50.0, 0, 1, "f/a_r1.csv", 11, late),
        ("A", t, 4.0, 0.0, 1000.0, 50.0, 0, 1, "f/z.csv", 10, None),
        ("B", t, 5.0, 0.0, 1000.0, 50.0, 0, 1, "f/b.csv", 10, None),
        ("B", t, 6.0, 0.0, 1000.0, 50.0, 0, 1, "f/c.csv", 10, None),
    ]
    got = {r.station_code: r.temperature for r in pick_current(_cand(spark, rows)).collect()}
    assert got == {"A": 3.0, "B": 6.0}


def test_current_table_merges_batches_like_one_run(spark, tmp_path):
    t = dt.datetime(2020, 1, 1, 0, 0)
    rows = [
        ("A", t, 1.0, 0.0, 1000.0, 50.0, 0, 1, "f/a.csv", 10, dt.datetime(2020, 2, 1)),
        ("A", t, 2.0, 0.0, 1000.0, 50.0, 0, 1, "f/a_r1.csv", 10, dt.datetime(2020, 3, 1)),
        ("A", t + dt.timedelta(hours=1), 7.0, 0.0, 1000.0, 50.0, 1, 1, "f/a.csv", 11, dt.datetime(2020, 2, 1)),
    ]
    one = CurrentTable(spark, str(tmp_path / "one"))
    one.merge(_cand(spark, rows))
    two = CurrentTable(spark, str(tmp_path / "two"))
    two.append(_cand(spark, rows[1:2]))
    two.append(_cand(spark, rows[0:1] + rows[2:]))
    two.append(_cand(spark, rows))
    a = sorted(tuple(r) for r in one.read().collect())
    b = sorted(tuple(r) for r in two.read().collect())
    assert a == b and len(a) == 2
    two.compact()
    assert sorted(tuple(r) for r in two.read().collect()) == a


def test_cap_rows_exact_count_and_layout_independent(spark):
    df = spark.range(0, 105).select(F.col("id").cast("int").alias("k"), F.lit("x").alias("v"))
    assert cap_rows(df.limit(99), ["k"], n=100).count() == 99
    assert cap_rows(df.limit(100), ["k"], n=100).count() == 100
    kept = {r.k for r in cap_rows(df, ["k"], n=100).collect()}
    again = {r.k for r in cap_rows(df.repartition(7).orderBy(F.rand(3)), ["k"], n=100).collect()}
    assert len(kept) == 100 and kept == again


def test_split_is_layout_independent_and_weighted(spark):
    df = spark.range(0, 20000).select(F.concat(F.lit("f"), (F.col("id") % 13).cast("string")).alias("p"),
                                      F.col("id").cast("int").alias("n"))
    a = assign_split(df, ["p", "n"])
    b = assign_split(df.repartition(5), ["p", "n"])
    assert a.exceptAll(b).count() == 0
    share = a.filter(F.col("side") == "train").count() / 20000
    assert abs(share - 0.8) < 0.01
    other = assign_split(df, ["p", "n"], seed=7)
    assert a.join(other, ["p", "n"]).filter(a.side != other.side).count() > 0


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.0, 1.0, 2.5, 30.0, None, float("nan")]], "r double")
    rows = {r.bin: r for r in equal_width_histogram(spark, df, "r").collect()}
    assert len(rows) == 30 and rows[0].n == 2 and rows[1].n == 1 and rows[2].n == 1 and rows[29].n == 1
    assert sum(r.n for r in rows.values()) == 5 and rows[0].lower == 0.0 and rows[29].upper == 30.0
    same = spark.createDataFrame([(2.0,), (2.0,)], "r double")
    rows = {r.bin: r for r in equal_width_histogram(spark, same, "r").collect()}
    assert rows[0].lower == 1.5 and rows[29].upper == 2.5 and rows[15].n == 2
    empty = spark.createDataFrame([], "r double")
    rows = {r.bin: r for r in equal_width_histogram(spark, empty, "r").collect()}
    assert rows[0].lower == 0.0 and rows[29].upper == 1.0 and sum(r.n for r in rows.values()) == 0


def test_request_defaults_and_served_values(spark):
    rows = [
        (1, None, None, None, None, None),
        (2, float("nan"), 1013.0, 60.0, 12.9, 6.0),
        (3, 5.0, 1013.0, 60.0, 12.0, 6.0),
        (4, -1.0, -9999.0, 140.0, 24.0, 13.0),
    ]
    df = spark.createDataFrame(
        rows, "request_id long, precipitation double, pressure double, humidity double, hour double, month double"
    )
    filled = {r.request_id: tuple(r)[1:] for r in fill_request_defaults(df).collect()}
    assert filled[1] == (0.0, 1013.0, 50.0, 12, 6)
    assert filled[2] == (0.0, 1013.0, 60.0, 12, 6)
    assert filled[4] == (-1.0, -9999.0, 140.0, 24, 13)
    served = {
        r.request_id: (r.lin, r.rain)
        for r in df.select(
            "request_id",
            served_linear_baseline(F.col("precipitation"), F.col("pressure"), F.col("humidity")).alias("lin"),
            served_rain_baseline(F.col("precipitation")).alias("rain"),
        ).collect()
    }
    assert served[3] == (26.0, 25.5) and served[1] == (None, None) and served[2] == (None, None)


def test_condition_tuple_null_nan_and_zero(spark):
    rows = [
        (None, 1.0, 1.0, 1.0, 1.0),
        (1.0, None, 1.0, 1.0, 1.0),
        (float("nan"), 1.0, 1.0, 1.0, 1.0),
        (float("nan"), 1.0, 1.0, 1.0, 1.0),
        (-0.0, 1.0, 1.0, 1.0, 1.0),
        (0.0, 1.0, 1.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "precipitation double, pressure double, humidity double, hour double, month double")
    n = df.agg(F.approx_count_distinct(condition_tuple(df), 0.01)).first()[0]
    assert n == 4


def test_station_code_normalisation(spark):
    df = spark.createDataFrame([(" a000 ",), ("A000",), ("",), (None,), ("  ",)], "c string")
    got = [r[0] for r in df.select(normalise_station_code(F.col("c"))).collect()]
    assert got == ["A000", "A000", None, None, None]


def test_truncation_toward_zero(spark):
    from stationcast.operators.scoring import truncate_toward_zero

    values = [12.9, -0.5, -12.9, 24.0, float("nan"), float("inf"), None, 1e20]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(truncate_toward_zero(F.col("v"))).collect()]
    assert got[:4] == [12.0, 0.0, -12.0, 24.0]
    assert math.isnan(got[4]) and got[5] == float("inf") and got[6] is None and got[7] == 1e20


def test_train_test_split_partitions_the_input(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("int").alias("k"))
    train, test = train_test_split(df, ["k"])
    a, b = {r.k for r in train.collect()}, {r.k for r in test.collect()}
    assert not (a & b) and (a | b) == set(range(5000))


def test_join_dimension_salted_path_equals_plain_join(spark):
    from stationcast.operators.joins import join_dimension

    # One hot key carries most fact rows; a key without a dimension row tests the outer side.
    fact = spark.createDataFrame(
        [("A", i) for i in range(500)] + [("B", 1), ("C", 2), (None, 3)], "code string, n int"
    )
    dim = spark.createDataFrame([("A", "x"), ("B", "y")], "code string, state string")
    for how in ("left", "inner", "left_semi", "left_anti"):
        plain = fact.join(dim, "code", how)
        salted = join_dimension(fact, dim, "code", how, max_rows=1, salts=8)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
        broadcast = join_dimension(fact, dim, "code", how)
        assert sorted(map(tuple, broadcast.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_parse_without_broadcast_matches(spark):
    from stationcast.sources.exports import file_headers, parsed_data_lines

    lines = _lines(spark, FILE_A + FILE_B)
    headers = file_headers(lines)
    a = parsed_data_lines(lines, headers, broadcast_headers=True)
    b = parsed_data_lines(lines, headers, broadcast_headers=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() == 9


def test_stations_by_code_keeps_one_row_per_code(spark):
    from stationcast.operators.stations import stations_by_code

    # Made-up station rows, one code registered twice.
    rows = [(2, "A000", "X", "NR"), (1, "A000", "Y", "PE"), (3, "B001", "Z", "PE")]
    df = spark.createDataFrame(rows, "station_id long, station_code string, name string, state string")
    got = {r.station_code: (r.station_id, r.state) for r in stations_by_code(df).collect()}
    assert got == {"A000": (1, "PE"), "B001": (3, "PE")}


def test_quality_report_counts(spark):
    from stationcast.operators.requests import quality_report

    inf = float("inf")
    rows = [
        (1, None, 1013.0, 50.0, 12.5, 6.0),
        (2, float("nan"), 899.0, 100.0, 24.0, 13.0),
        (3, 50.0, 1050.0, -0.1, inf, 0.0),
        (4, -1.0, 1000.0, 50.0, 23.0, 1.0),
    ]
    df = spark.createDataFrame(
        rows, "request_id long, precipitation double, pressure double, humidity double, hour double, month double"
    )
    got = {r.feature: tuple(r)[1:] for r in quality_report(df).collect()}
    assert got["precipitation"] == (1, 1, 1, None)
    assert got["pressure"] == (0, 0, 1, None)
    assert got["humidity"] == (0, 0, 1, None)
    assert got["hour"] == (0, 0, 2, 1)
    assert got["month"] == (0, 0, 2, 0)
