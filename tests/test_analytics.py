"""Approximate, iterative and model queries against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalflow import jobs
from pedalflow.operators.fleet import peak_bikes_out_by_day
from pedalflow.operators.history import station_dimension_history
from pedalflow.operators.ride_time import predict_trip_duration
from pedalflow.storage import read_input

from helpers import duck, spark_rows


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_bikes_within_five_percent(spark, sf01):
    got = {r["month_start"]: r for r in jobs.approx_distinct_bikes_by_month(spark, sf01).collect()}
    exact = duck(sf01).sql("""SELECT CAST(date_trunc('month', starttime) AS DATE), count(*), count(DISTINCT bikeid)
                              FROM trip_history WHERE starttime IS NOT NULL AND bikeid IS NOT NULL GROUP BY 1""").fetchall()
    assert len(exact) == len(got)
    for m, n, k in exact:
        assert got[m]["trips"] == n
        assert abs(got[m]["distinct_bikes"] - k) <= 0.05 * k


def test_duration_quantiles_within_rank_error(spark, sf01):
    got = {r["start_hour"]: r for r in jobs.approx_duration_quantiles_by_hour(spark, sf01).collect()}
    con = duck(sf01)
    vals = con.sql("""SELECT hour(starttime), list(d ORDER BY d) FROM (
        SELECT starttime, coalesce(tripduration, CASE WHEN stoptime > starttime
               THEN date_diff('second', starttime, stoptime) END) AS d FROM trip_history) t
        WHERE starttime IS NOT NULL AND d IS NOT NULL GROUP BY 1""").fetchall()
    for h, ds in vals:
        n = len(ds)
        assert got[h]["timed"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[h][col]
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_station_networks_match_union_find(spark, data_root):
    d = f"{data_root}/odd"
    got = {r["station_id"]: (r["component"], r["component_size"]) for r in jobs.station_networks(spark, d).collect()}
    t = read_input(spark, d, "trip_history").select("start_station_id", "end_station_id").collect()
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in t:
        for x in (a, b):
            if x is not None:
                parent.setdefault(x, x)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps: dict[int, list[int]] = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    expected = {x: (min(m), len(m)) for m in comps.values() for x in m}
    assert got == expected


def test_flow_rank_matches_power_iteration(spark, sf01):
    got = {r["station_id"]: r["rank"] for r in jobs.station_flow_rank(spark, sf01).collect()}
    edges = duck(sf01).sql("""SELECT start_station_id, end_station_id, count(*) FROM trip_history
                              WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
        r = 0.15 / n + 0.85 * (r @ p + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[s] - r[idx[s]]) for s in nodes) < 1e-9


def test_heavy_hitters_are_exact_pairs_above_support(spark, sf01):
    rows = jobs.heavy_hitter_pairs(spark, sf01).collect()
    t = read_input(spark, sf01, "trip_history").where(F.col("start_station_id").isNotNull()
                                                      & F.col("end_station_id").isNotNull())
    n = t.count()
    counts = {(r[0], r[1]): r[2] for r in t.groupBy("start_station_id", "end_station_id").count().collect()}
    assert {(r[0], r[1]) for r in rows} == {p for p, c in counts.items() if c >= 0.005 * n}
    assert all(r[2] == counts[(r[0], r[1])] for r in rows)


def test_forecast_beats_same_weekday_baseline(spark, sf01):
    fc = jobs.forecast_station_demand(spark, sf01)
    con = duck(sf01)
    con.register("fc", fc.toPandas())
    mae = con.sql("""
      WITH dd AS (SELECT CAST(starttime AS DATE) dt, start_station_id sid, count(*) n FROM trip_history
                  WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2),
      top AS (SELECT sid FROM dd WHERE dt BETWEEN '2025-01-01' AND '2025-11-30' GROUP BY sid
              ORDER BY sum(n) DESC, sid LIMIT 50),
      grid AS (SELECT sid, CAST(d AS DATE) dt FROM top, range(DATE '2025-12-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)),
      truth AS (SELECT g.sid, g.dt, coalesce(n, 0) y FROM grid g LEFT JOIN dd USING (sid, dt)),
      base AS (SELECT g.sid, g.dt, (SELECT coalesce(sum(n), 0) / 4.0 FROM dd WHERE dd.sid = g.sid
               AND dd.dt >= DATE '2025-11-03' AND dd.dt < DATE '2025-12-01' AND dayofweek(dd.dt) = dayofweek(g.dt)) b
               FROM grid g)
      SELECT avg(abs(fc.forecast - y)), avg(abs(b - y)), count(*) FROM truth
      JOIN base USING (sid, dt) JOIN fc ON fc.station_id = truth.sid AND fc.trip_date = truth.dt""").fetchall()[0]
    assert mae[2] == 50 * 31
    assert mae[0] <= mae[1]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_duration_predictions_beat_the_median(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    con.register("p", jobs.predict_trip_duration(spark, data_dir).toPandas())
    rides, distinct, least, labelled, error, plain = con.sql("""
      WITH r AS (SELECT DISTINCT ON (ride_id) *, date_diff('second', starttime, stoptime) AS s FROM metered_trips),
      m AS (SELECT median(s) AS m FROM r WHERE starttime < '2025-12-01' AND s BETWEEN 60 AND 86400),
      t AS (SELECT ride_id, s FROM r WHERE starttime >= '2025-12-01' AND starttime < '2026-01-01'
            AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL)
      SELECT count(*), count(DISTINCT p.ride_id), min(predicted_sec), count(*) FILTER (WHERE s BETWEEN 60 AND 86400),
             avg(abs(ln(predicted_sec) - ln(s))) FILTER (WHERE s BETWEEN 60 AND 86400),
             avg(abs(ln(m) - ln(s))) FILTER (WHERE s BETWEEN 60 AND 86400)
      FROM t FULL JOIN p USING (ride_id), m""").fetchall()[0]
    assert rides == distinct and least > 0 and labelled > 20
    assert error <= 0.7 * plain


def test_ride_time_without_training_rides(spark, data_root):
    rides = spark.read.parquet(f"{data_root}/sf0.001/metered_trips.parquet").where("starttime >= '2025-12-01'")
    assert {r["predicted_sec"] for r in predict_trip_duration(rides).collect()} == {1.0}


def test_peak_of_rides_that_last_for_days(spark):
    at = lambda day, hour, minute=0: dt.datetime(2025, 1, day, hour, minute)
    rides = [("a", at(1, 8), at(4, 8)), ("a", at(1, 8), at(4, 8)), ("b", at(1, 8), at(1, 9)), ("c", at(1, 9), at(1, 10)),
             ("d", at(3, 12), at(3, 13)), ("e", at(3, 13), at(3, 13)), ("f", at(5, 0), None), ("g", None, at(5, 1)),
             ("h", at(4, 8), at(4, 9)), ("i", at(6, 2), at(6, 1))]
    found = peak_bikes_out_by_day(spark.createDataFrame(rides, "source string, starttime timestamp_ntz, stoptime timestamp_ntz"))
    # On the 4th one ride is out from midnight on; it ends in the instant in which the next one starts.
    assert spark_rows(found) == [(dt.date(2025, 1, 1), 3, 2, at(1, 8)), (dt.date(2025, 1, 3), 1, 2, at(3, 12)),
                                 (dt.date(2025, 1, 4), 1, 1, at(4, 0))]


def test_values_that_come_back_are_a_new_version(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    rows = [(at(1), 1, "A", 1.0, None), (at(2), 1, "A", 1.0, None), (at(3), 1, "A ", 1.0, None), (at(5), 1, "A", 1.0, None),
            (at(5), 1, "A", 1.0, None), (at(4), 2, None, 0.0, 1.0)]
    found = station_dimension_history(spark.createDataFrame(rows, "built_at timestamp_ntz, station_id int, station_name string, lat double, lon double"))
    assert spark_rows(found) == [(1, "A", 1.0, None, at(1), at(3)), (1, "A", 1.0, None, at(5), None),
                                 (1, "A ", 1.0, None, at(3), at(5)), (2, None, 0.0, 1.0, at(4), None)]
