"""Loads that find nothing new, damaged archives, and times around a clock change."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from pedalflow.functions.durations import seconds_between
from pedalflow.functions.numbers import truncated
from pedalflow.operators.graph import station_networks
from pedalflow.storage import Warehouse, read_input


@pytest.fixture()
def raw(spark, data_root):
    d = f"{data_root}/sf0.001"
    return read_input(spark, d, "raw_sources"), read_input(spark, d, "raw_records"), read_input(spark, d, "load_history")


def test_unreadable_commit_log_is_an_error(spark, tmp_path):
    log = tmp_path / "warehouse" / "_commits" / "1"
    log.mkdir(parents=True)
    (log / "part.json.gz").write_text("not compressed: made up for this test")
    with pytest.raises(Exception, match="(?i)gzip|incorrect header|FAILED_READ_FILE"):
        Warehouse(spark, str(tmp_path / "warehouse")).exists("trips")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_no_clock_change_in_durations(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("select timestamp_ntz'2025-03-09 02:30:00' a, timestamp_ntz'2025-03-09 03:10:00.9' b")
        assert row.select(seconds_between(F.col("a"), F.col("b")), seconds_between(F.col("b"), F.col("a"))).first()[:] == (2400, -2400)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_integer_beyond_bigint_is_null(spark):
    row = spark.sql("select 9223372036854775808D a, -9223372036854775808D b, 12.9D c, double('nan') d")
    assert row.select(*map(truncated, map(F.col, "abcd"))).first()[:] == (None, -2**63, 12, None)


def test_long_chain_of_stations_is_one_network(spark):
    ids = sorted(range(1, 301), key=lambda i: i * 7919 % 301)
    trips = spark.createDataFrame(list(zip(ids, ids[1:])), "start_station_id int, end_station_id int")
    found = station_networks(trips).collect()
    assert len(found) == 300 and {(r["component"], r["component_size"]) for r in found} == {(1, 300)}
