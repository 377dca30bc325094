"""Results do not depend on the session time zone: every timestamp is wall-clock."""

from __future__ import annotations

import pytest

from pedalflow import jobs

from helpers import spark_rows

QUERIES = ["year_slice", "daily_station_trips", "daily_station_flows", "trips_rollup", "duration_by_hour",
           "member_duration_compare", "normalize_trips", "dormant_stations", "weekday_hour_profile",
           "stream_hourly_activity_watermarked", "predict_trip_duration", "run_daily"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_two_zones(spark, data_root, name):
    d = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = spark_rows(getattr(jobs, name)(spark, d))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = spark_rows(getattr(jobs, name)(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == ny
