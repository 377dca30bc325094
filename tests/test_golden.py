"""The end-to-end case: three small drop files through ingest and the gold build.

The files are made up for the test: a legacy CSV, a modern CSV inside a ZIP
and a CSV whose second record breaks the birth-year rule.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from pedalflow.plans.gold import build_gold
from pedalflow.schema import DIM_STATION_SCHEMA

LEGACY = """tripduration,starttime,stoptime,start station id,start station name,start station latitude,start station longitude,end station id,end station name,end station latitude,end station longitude,bikeid,usertype,birth year,gender
600,2019-06-01 08:00:00.1230,2019-06-01 08:10:00.4560,72,Alder St,40.70,-74.00,79.0,Birch Ave,40.72,-73.98,101,Subscriber,1983.0,1
601,2019-06-01 23:55:00,2019-06-02 00:05:01,72,Alder Street,40.71,-74.01,72,Alder St,40.70,-74.00,102, day pass ,\\N,0
300,2019-06-02 09:00:00,2019-06-02 09:05:00,79,Birch Ave,40.72,-73.98,NULL,NULL,NULL,NULL,103,corporate-plan,1990,2
120,6/3/2019 10:00:00,6/3/2019 10:02:00,79,Birch Ave,40.72,-73.98,82,"Cedar Pl, North",40.73,-73.97,104,Customer,,0
"""

MODERN = """ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual
R1,classic_bike,2025-01-01 00:00:00.000,2025-01-01 00:07:30.900,Dock A,5329.03,Dock B,5329.08,40.75,-73.99,40.76,-73.95,member
R2,electric_bike,2025-03-09T02:30:00Z,2025-03-09T03:10:00Z,Ferry,JC013,Dock A,5329.03,40.71,-74.03,40.75,-73.99,casual
R3,electric_bike,2026-01-01 00:00:00,2025-12-31 23:59:00,Dock A,5329.03,,,40.75,-73.99,,,MEMBER
"""

REJECTED = """ TripDuration ,Start Time,Start Station ID,Birth Year,weather
100,2019-06-01 12:00:00,72,1980,sun
200,2019-06-01 13:00:00,72,1899,rain
"""


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, body in members.items():
            z.writestr(name, body)
    return buf.getvalue()


def _drop(spark, files: dict[str, bytes]):
    when = dt.datetime(2025, 6, 1)
    return spark.createDataFrame([(p, b, when) for p, b in files.items()],
                                 "path string, body binary, modified_at timestamp_ntz")


def test_upsert_case(spark):
    from pedalflow.operators.gold import upsert_stations
    from pedalflow.schema import TRIPS_SCHEMA
    old = spark.createDataFrame([(1, "Old", 40.5, -74.5), (2, "Kept", 40.2, -74.2)], DIM_STATION_SCHEMA)
    trip = {c: None for c in TRIPS_SCHEMA.names}
    a = dict(trip, source="s", start_station_id=1, start_station_latitude=40.1)
    b = dict(trip, source="s", start_station_id=3, start_station_name="New")
    trips = spark.createDataFrame([tuple(r[c] for c in TRIPS_SCHEMA.names) for r in (a, b)], TRIPS_SCHEMA)
    got = {tuple(r) for r in upsert_stations(old, trips).collect()}
    assert got == {(1, "Old", 40.1, -74.5), (2, "Kept", 40.2, -74.2), (3, "New", None, None)}
    again = {tuple(r) for r in upsert_stations(spark.createDataFrame(list(got), DIM_STATION_SCHEMA), trips).collect()}
    assert again == got


def test_name_order_binary_or_collated(spark):
    from pedalflow.operators.gold import station_attributes
    from pedalflow.schema import TRIPS_SCHEMA
    base = {c: None for c in TRIPS_SCHEMA.names}
    rows = [dict(base, source="s", start_station_id=1, start_station_name=n) for n in ("Zebra St", "avenue A")]
    trips = spark.createDataFrame([tuple(r[c] for c in TRIPS_SCHEMA.names) for r in rows], TRIPS_SCHEMA)
    assert station_attributes(trips).first()["station_name"] == "avenue A"
    assert station_attributes(trips, "UNICODE").first()["station_name"] == "Zebra St"
