"""Loading with options, on small made-up sources."""

from __future__ import annotations

import datetime as dt

import pytest

from pedalflow import jobs

HEADERS = {"trip duration": "tripduration", "user type": "usertype"}


@pytest.fixture()
def raw(spark):
    header = ["Trip Duration", "starttime", "start station id", "end station id", " User Type"]
    sources = spark.createDataFrame([(1, "a.csv", None, header), (2, "b.csv", None, header)],
                                    "source_id long, path string, member string, header array<string>")
    records = spark.createDataFrame([
        (1, 2, ["60", "9/1/2014 00:00:25", "5329.03", "JC013", "member"]),
        (1, 3, ["90", "2014-09-02 10:00:00", "72.0", "-4", ""]),
        (2, 2, ["abc", "2014-09-02 10:00:00", "72", "79", "casual"]),
    ], "source_id long, line_no long, fields array<string>")
    return sources, records


LATER, EARLY = dt.datetime(2014, 9, 2, 10), dt.datetime(2014, 9, 1, 0, 0, 25)


def test_given_sources_keep_text_ids(spark, data_root):
    rows = jobs.load_with_options(spark, f"{data_root}/sf0.01")
    assert rows.where("start_station_id rlike '[A-Z]' or start_station_id like '%.%'").count() > 0
    assert dict(rows.dtypes)["end_station_id"] == "string"
