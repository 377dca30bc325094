"""Raw-record reports on small made-up records with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pedalflow.operators import gold, quality
from pedalflow.sources.raw import conform_raw_records

LANDED = dt.datetime(2025, 3, 10, 6)


@pytest.fixture(scope="module")
def raw(spark):
    sources = spark.createDataFrame([
        (1, "a.csv", None, ["starttime", "stoptime", "start station id", "end station id"], LANDED),
        (2, "b.zip", "m.csv", ["ended_at", "started_at", "start_station_id"], LANDED),
        (3, "empty.csv", None, ["started_at"], LANDED),
    ], "source_id long, path string, member string, header array<string>, landed_at timestamp_ntz")
    records = spark.createDataFrame([
        (1, 2, ["2025-03-01 10:00:00", "9/1/2014 00:00:25", "72", "79.0"]),
        (1, 3, [" ", "NULL", "72.0", "JC013"]),
        (1, 4, ["2024-12-31 23:59:59.9", "NULL", "5329.03", "5329.08"]),
        (1, 5, ["2025-02-30 10:00:00", "", "inf", ""]),
        (2, 2, ["2025-03-05T08:10:00Z", "2025-03-05T08:00:00Z", "5329.03"]),
        (2, 3, ["\\N", "2025-13-01", "-72.5"]),
    ], "source_id long, line_no long, fields array<string>")
    return sources, records, conform_raw_records(sources, records)


def test_bad_timestamps(raw):
    assert {tuple(r) for r in quality.bad_timestamp_report(raw[2]).collect()} == {
        (1, "starttime", 1, 1), (1, "stoptime", 3, 2), (2, "starttime", 1, 1), (2, "stoptime", 1, 1)}


def test_year_coverage(raw):
    assert {tuple(r) for r in quality.source_year_coverage(raw[2], 2025).collect()} == {(1, 4, 1), (2, 2, 1)}
    assert {tuple(r) for r in quality.source_year_coverage(raw[2], 2024).collect()} == {(1, 4, 1), (2, 2, 0)}


def test_merged_station_ids(raw):
    assert [(r[0], list(r[1]), r[2]) for r in quality.station_id_merges(raw[2]).collect()] == [(5329, [5329.03, 5329.08], 3)]


def test_freshness(raw):
    start = dt.datetime
    assert {tuple(r) for r in quality.source_freshness(raw[0], raw[2]).collect()} == {
        ("a.csv", 4, start(2024, 12, 31, 23, 59, 59), start(2025, 3, 1, 10), LANDED, 9),
        ("b.zip::m.csv", 2, start(2025, 3, 5, 8), start(2025, 3, 5, 8), LANDED, 5),
        ("empty.csv", 0, None, None, LANDED, None)}


def test_key_problems(spark):
    dim = spark.createDataFrame([(1, "A", 0.0, 0.0), (1, "B", 0.0, 0.0)], "station_id int, station_name string, lat double, lon double")
    day = dt.date(2025, 1, 1)
    fact = spark.createDataFrame([(day, 1, 1, 0, None), (day, 2, 1, 0, None)],
                                 "trip_date date, station_id int, trips_started long, trips_ended long, avg_trip_duration_sec long")
    assert gold.key_problems(dim, fact).count() == 2
    assert gold.key_problems(dim.limit(1), fact.where("station_id = 1")).count() == 0
