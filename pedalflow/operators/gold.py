"""The gold layer: station dimension, year slice and the daily station fact.

All operators take the staged trips DataFrame (``source`` plus the 17
canonical columns). The fact is computed in one scan: both ends of every
trip are tagged with a role by ``inline`` and a single partial/final
aggregation on (trip_date, station_id) produces departures, arrivals and
duration sums together. That equals the left join of departures and
arrivals, because station-days without departures are filtered out after
the aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.durations import derived_duration, mean_seconds, rounded_mean
from pedalflow.functions.wallclock import ntz

FACT_COLUMNS = ["trip_date", "station_id", "trips_started", "trips_ended", "avg_trip_duration_sec"]


def station_observations(trips: DataFrame) -> DataFrame:
    """Both ends of every trip as (role, station_id, station_name, lat, lon); nothing dropped."""
    ends = F.array(
        F.struct(F.lit("start").alias("role"), F.col("start_station_id").alias("station_id"),
                 F.col("start_station_name").alias("station_name"),
                 F.col("start_station_latitude").alias("lat"), F.col("start_station_longitude").alias("lon")),
        F.struct(F.lit("end").alias("role"), F.col("end_station_id").alias("station_id"),
                 F.col("end_station_name").alias("station_name"),
                 F.col("end_station_latitude").alias("lat"), F.col("end_station_longitude").alias("lon")),
    )
    return trips.select(F.inline(ends))


def station_attributes(trips: DataFrame, collation: str | None = None) -> DataFrame:
    """Per station id, the greatest non-NULL name, latitude and longitude, chosen separately.

    Names compare in binary code-point order unless ``collation`` names a
    Spark collation (for example ``UNICODE`` for locale-style order); NaN is
    above every number.
    """
    name = F.col("station_name")
    if collation is not None:
        name = F.collate(name, collation)
    best = F.max(name)
    if collation is not None:
        best = best.cast("string")
    return (station_observations(trips).where(F.col("station_id").isNotNull())
            .groupBy("station_id")
            .agg(best.alias("station_name"), F.max("lat").alias("lat"), F.max("lon").alias("lon")))


def upsert_stations(dimension: DataFrame, trips: DataFrame, collation: str | None = None) -> DataFrame:
    """Insert new stations and overwrite attributes with non-NULL new values; delete nothing."""
    old = dimension.select("station_id", "station_name", "lat", "lon").alias("o")
    new = station_attributes(trips, collation).alias("n")
    return (old.join(new, F.col("o.station_id") == F.col("n.station_id"), "full")
            .select(F.coalesce("n.station_id", "o.station_id").cast("int").alias("station_id"),
                    F.coalesce("n.station_name", "o.station_name").alias("station_name"),
                    F.coalesce("n.lat", "o.lat").cast("double").alias("lat"),
                    F.coalesce("n.lon", "o.lon").cast("double").alias("lon")))


def year_slice(trips: DataFrame, year: int = 2025) -> DataFrame:
    """Trips whose start lies in the calendar year, wall-clock; a range the Parquet scan can skip on."""
    lo = dt.datetime(year, 1, 1)
    hi = dt.datetime(year + 1, 1, 1)
    start = F.col("starttime")
    return trips.where((start >= ntz(lo)) & (start < ntz(hi)))


def trip_day(ts: str = "starttime"):
    """The calendar date of a zoneless timestamp (independent of the session time zone)."""
    return F.to_date(F.col(ts))


def daily_departures(trips: DataFrame) -> DataFrame:
    """Trips started per start station and day, with their rounded mean duration."""
    return (trips.where(F.col("starttime").isNotNull() & F.col("start_station_id").isNotNull())
            .groupBy(trip_day().alias("trip_date"), F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips_started"),
                 mean_seconds(F.col("tripduration")).alias("avg_trip_duration_sec")))


def daily_arrivals(trips: DataFrame) -> DataFrame:
    """Trips ending per end station, bucketed by the day the trip started."""
    return (trips.where(F.col("starttime").isNotNull() & F.col("end_station_id").isNotNull())
            .groupBy(trip_day().alias("trip_date"), F.col("end_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips_ended")))


def _role_totals(trips: DataFrame, start_day, end_day, duration) -> DataFrame:
    """One aggregation over both trip ends: per (trip_date, station_id) departures,
    arrivals and the sum and count of departure durations."""
    ends = F.array(
        F.struct(start_day.alias("trip_date"), F.col("start_station_id").alias("station_id"),
                 F.lit(1).alias("s"), F.lit(0).alias("e"), duration.alias("d")),
        F.struct(end_day.alias("trip_date"), F.col("end_station_id").alias("station_id"),
                 F.lit(0).alias("s"), F.lit(1).alias("e"), F.lit(None).cast("bigint").alias("d")),
    )
    return (trips.select(F.inline(ends))
            .where(F.col("trip_date").isNotNull() & F.col("station_id").isNotNull())
            .groupBy("trip_date", "station_id")
            .agg(F.sum("s").cast("bigint").alias("trips_started"),
                 F.sum("e").cast("bigint").alias("trips_ended"),
                 F.sum("d").alias("dur_sum"), F.count("d").alias("dur_n")))


def daily_station_trips(trips: DataFrame) -> DataFrame:
    """The daily station fact: departures, arrivals (on the start day) and mean duration
    per station and day with at least one departure."""
    # Both roles are dated by the start, so trips without one are dropped at the scan.
    dated = trips.where(F.col("starttime").isNotNull())
    t = _role_totals(dated, trip_day("starttime"), trip_day("starttime"), F.col("tripduration"))
    return (t.where(F.col("trips_started") > 0)
            .select("trip_date", F.col("station_id").cast("int"), "trips_started", "trips_ended",
                    rounded_mean(F.col("dur_sum"), F.col("dur_n")).alias("avg_trip_duration_sec")))


def daily_station_flows(trips: DataFrame) -> DataFrame:
    """Option form of the fact: arrivals on their stop day, arrival-only days kept,
    durations derived from start and stop where missing."""
    dur = derived_duration(F.col("tripduration"), F.col("starttime"), F.col("stoptime"))
    t = _role_totals(trips, trip_day("starttime"), trip_day("stoptime"), dur)
    return t.select("trip_date", F.col("station_id").cast("int"), "trips_started", "trips_ended",
                    rounded_mean(F.col("dur_sum"), F.col("dur_n")).alias("avg_trip_duration_sec"))


def derive_trip_duration(trips: DataFrame) -> DataFrame:
    """source, starttime, stoptime and the duration, derived from the times where missing."""
    return trips.select("source", "starttime", "stoptime",
                        derived_duration(F.col("tripduration"), F.col("starttime"),
                                         F.col("stoptime")).alias("tripduration"))


def station_name_history(trips: DataFrame) -> DataFrame:
    """Every distinct name seen for a station id, with its first and last trip start."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("station_name")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("station_name")),
    )
    return (trips.select("starttime", F.inline(ends))
            .where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
            .groupBy("station_id", "station_name")
            .agg(F.min("starttime").alias("first_start"), F.max("starttime").alias("last_start"),
                 F.count(F.lit(1)).alias("trip_ends")))


def stations_missing_from_snapshot(trips: DataFrame, dimension: DataFrame) -> DataFrame:
    """Station ids used by trips that the dimension lacks, with use counts and time span."""
    ends = F.array(F.col("start_station_id"), F.col("end_station_id"))
    used = (trips.select("starttime", F.explode(ends).alias("station_id"))
            .where(F.col("station_id").isNotNull())
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("trip_ends"), F.min("starttime").alias("first_start"),
                 F.max("starttime").alias("last_start")))
    return (used.join(dimension.select("station_id"), "station_id", "left_anti")
            .select(F.col("station_id").cast("int"), "trip_ends", "first_start", "last_start"))


def key_problems(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Primary- and foreign-key problems of a built dimension and fact; empty when correct."""
    def problems(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        nulls = (df.where(F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull())
                 .select(F.lit(table).alias("table_name"), F.lit("null_key").alias("problem"),
                         key_text.alias("key_text")))
        dups = (df.where(F.least(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNotNull())
                .groupBy(*keys).count().where(F.col("count") > 1)
                .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("problem"),
                        key_text.alias("key_text")))
        return nulls.unionByName(dups)

    missing = (fact.select("station_id").where(F.col("station_id").isNotNull()).distinct()
               .join(dimension.select("station_id"), "station_id", "left_anti")
               .select(F.lit("fact_daily_station_trips").alias("table_name"),
                       F.lit("missing_station").alias("problem"),
                       F.col("station_id").cast("string").alias("key_text")))
    return (problems(dimension, "dim_station", ["station_id"])
            .unionByName(problems(fact, "fact_daily_station_trips", ["trip_date", "station_id"]))
            .unionByName(missing))


# Reference SQL (DuckDB dialect) stating what each gold query returns, over
# views named after the input tables; the tests compare the queries with it.

ROUNDED_MEAN_SQL = ("CAST(CASE WHEN count({d}) > 0 THEN sign(sum({d})) * ((2 * abs(sum({d})) + count({d})) "
                 "// (2 * count({d}))) END AS BIGINT)")

DERIVED_DURATION_SQL = ("coalesce(tripduration, CASE WHEN stoptime > starttime "
                        "THEN date_diff('second', starttime, stoptime) END)")

STATION_OBSERVATIONS_SQL = """
SELECT 'start' AS role, start_station_id AS station_id, start_station_name AS station_name,
       start_station_latitude AS lat, start_station_longitude AS lon FROM trip_history
UNION ALL
SELECT 'end', end_station_id, end_station_name, end_station_latitude, end_station_longitude FROM trip_history
"""

STATION_ATTRIBUTES_SQL = f"""
SELECT station_id, max(station_name) AS station_name, max(lat) AS lat, max(lon) AS lon
FROM ({STATION_OBSERVATIONS_SQL}) o
WHERE station_id IS NOT NULL
GROUP BY station_id
"""

UPSERT_STATIONS_SQL = f"""
SELECT coalesce(n.station_id, o.station_id) AS station_id,
       coalesce(n.station_name, o.station_name) AS station_name,
       coalesce(n.lat, o.lat) AS lat, coalesce(n.lon, o.lon) AS lon
FROM station_snapshot o FULL OUTER JOIN ({STATION_ATTRIBUTES_SQL}) n ON o.station_id = n.station_id
"""

YEAR_SLICE_SQL = """
SELECT * FROM trip_history
WHERE starttime >= TIMESTAMP '2025-01-01 00:00:00' AND starttime < TIMESTAMP '2026-01-01 00:00:00'
"""

DAILY_DEPARTURES_SQL = f"""
SELECT CAST(starttime AS DATE) AS trip_date, start_station_id AS station_id, count(*) AS trips_started,
       {ROUNDED_MEAN_SQL.format(d='tripduration')} AS avg_trip_duration_sec
FROM trip_history
WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL
GROUP BY 1, 2
"""

DAILY_ARRIVALS_SQL = """
SELECT CAST(starttime AS DATE) AS trip_date, end_station_id AS station_id, count(*) AS trips_ended
FROM trip_history
WHERE starttime IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY 1, 2
"""

DAILY_STATION_TRIPS_SQL = f"""
SELECT s.trip_date, s.station_id, s.trips_started, coalesce(e.trips_ended, 0) AS trips_ended,
       s.avg_trip_duration_sec
FROM ({DAILY_DEPARTURES_SQL}) s
LEFT JOIN ({DAILY_ARRIVALS_SQL}) e ON e.trip_date = s.trip_date AND e.station_id = s.station_id
"""

DAILY_STATION_FLOWS_SQL = f"""
WITH d AS (SELECT *, {DERIVED_DURATION_SQL} AS dur FROM trip_history),
s AS (SELECT CAST(starttime AS DATE) AS trip_date, start_station_id AS station_id, count(*) AS trips_started,
             {ROUNDED_MEAN_SQL.format(d='dur')} AS avg_trip_duration_sec
      FROM d WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2),
e AS (SELECT CAST(stoptime AS DATE) AS trip_date, end_station_id AS station_id, count(*) AS trips_ended
      FROM d WHERE stoptime IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.trip_date, e.trip_date) AS trip_date, coalesce(s.station_id, e.station_id) AS station_id,
       coalesce(s.trips_started, 0) AS trips_started, coalesce(e.trips_ended, 0) AS trips_ended,
       s.avg_trip_duration_sec
FROM s FULL OUTER JOIN e ON s.trip_date = e.trip_date AND s.station_id = e.station_id
"""

DERIVE_TRIP_DURATION_SQL = f"""
SELECT source, starttime, stoptime, {DERIVED_DURATION_SQL} AS tripduration FROM trip_history
"""

STATION_NAME_HISTORY_SQL = """
WITH o AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, starttime FROM trip_history
  UNION ALL
  SELECT end_station_id, end_station_name, starttime FROM trip_history)
SELECT station_id, station_name, min(starttime) AS first_start, max(starttime) AS last_start, count(*) AS trip_ends
FROM o WHERE station_id IS NOT NULL AND station_name IS NOT NULL
GROUP BY 1, 2
"""

STATIONS_MISSING_FROM_SNAPSHOT_SQL = """
WITH o AS (
  SELECT start_station_id AS station_id, starttime FROM trip_history
  UNION ALL
  SELECT end_station_id, starttime FROM trip_history)
SELECT station_id, count(*) AS trip_ends, min(starttime) AS first_start, max(starttime) AS last_start
FROM o WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM station_snapshot)
GROUP BY 1
"""
