"""Dashboard tables and trip analyses over staged trips.

Each report aggregates first (partial aggregation before the shuffle) and
applies windows only to the small aggregated result, keyed by station or
month, so no window ever sorts raw trips of a hot key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.durations import derived_duration, mean_seconds, seconds_between
from pedalflow.functions.geo import EARTH_RADIUS_KM, haversine
from pedalflow.operators.gold import (ROUNDED_MEAN_SQL, DAILY_DEPARTURES_SQL, DAILY_STATION_FLOWS_SQL,
                                      DERIVED_DURATION_SQL, UPSERT_STATIONS_SQL, YEAR_SLICE_SQL,
                                      daily_departures, daily_station_flows, trip_day, year_slice)


def _month_start(ts: str = "starttime"):
    return F.trunc(F.to_date(F.col(ts)), "MM")


def _dur():
    return derived_duration(F.col("tripduration"), F.col("starttime"), F.col("stoptime"))


def station_pair_popularity(trips: DataFrame, dimension: DataFrame, year: int = 2025, k: int = 10) -> DataFrame:
    """The k most frequent directed station pairs of the year, with station names.

    The ordered limit runs as a per-partition top-k followed by a merge of k
    rows per partition; only the k winners meet the dimension.
    """
    pairs = (year_slice(trips, year)
             .where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
             .groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trips")))
    top = pairs.orderBy(F.desc("trips"), "start_station_id", "end_station_id").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("trips"), "start_station_id", "end_station_id")).cast("int"))
    names = dimension.select("station_id", "station_name")
    s = names.select(F.col("station_id").alias("start_station_id"), F.col("station_name").alias("start_station_name"))
    e = names.select(F.col("station_id").alias("end_station_id"), F.col("station_name").alias("end_station_name"))
    return (ranked.join(s, "start_station_id", "left").join(e, "end_station_id", "left")
            .select("rank", F.col("start_station_id").cast("int"), "start_station_name",
                    F.col("end_station_id").cast("int"), "end_station_name", "trips"))


def duration_by_hour(trips: DataFrame, year: int = 2025) -> DataFrame:
    """Trips and rounded mean (derived) duration by start hour, for one year."""
    return (year_slice(trips, year)
            .groupBy(F.hour("starttime").alias("start_hour"))
            .agg(F.count(F.lit(1)).alias("trips"), mean_seconds(_dur()).alias("avg_trip_duration_sec")))


def usage_by_user_type(trips: DataFrame, year: int = 2025) -> DataFrame:
    """Trips and share of trips per rider type in one year; unknown riders are one group."""
    per = year_slice(trips, year).groupBy("usertype").agg(F.count(F.lit(1)).alias("trips"))
    # The aggregated table holds one row per rider type, so the total is a tiny window.
    return per.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def monthly_trip_volume(trips: DataFrame, year: int = 2025) -> DataFrame:
    """Trips per month of one year, counted from trips."""
    return (year_slice(trips, year).groupBy(F.month("starttime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips")))


def _departures(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("starttime").isNotNull() & F.col("start_station_id").isNotNull())


def top_stations_by_month(trips: DataFrame, top: int = 10) -> DataFrame:
    """Start stations ranked by departures within each month, the top ten with ties."""
    per = (_departures(trips).groupBy(_month_start().alias("month_start"),
                                      F.col("start_station_id").alias("station_id"))
           .agg(F.count(F.lit(1)).alias("departures")))
    w = Window.partitionBy("month_start").orderBy(F.desc("departures"))
    return (per.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)
            .select("month_start", F.col("station_id").cast("int"), "departures", "rank"))


def rolling_departures_7d(trips: DataFrame) -> DataFrame:
    """Departures over each station's departure day and the six calendar days before it."""
    d = daily_departures(trips)
    w = Window.partitionBy("station_id").orderBy(F.unix_date("trip_date")).rangeBetween(-6, 0)
    return d.select("trip_date", F.col("station_id").cast("int"), "trips_started",
                    F.sum("trips_started").over(w).cast("bigint").alias("trips_7d"))


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Daily net outflow per station (arrivals on their stop day) and its month-to-date total."""
    f = daily_station_flows(trips).withColumn("net_out", F.col("trips_started") - F.col("trips_ended"))
    w = (Window.partitionBy("station_id", F.trunc("trip_date", "MM")).orderBy("trip_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return f.select("trip_date", "station_id", "net_out",
                    F.sum("net_out").over(w).cast("bigint").alias("month_net_out"))


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips by rider type, weekday (1 Monday to 7 Sunday) and start hour."""
    return (trips.where(F.col("starttime").isNotNull())
            .groupBy("usertype", (F.weekday("starttime") + 1).alias("weekday"),
                     F.hour("starttime").alias("start_hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def trip_distance_by_type(trips: DataFrame) -> DataFrame:
    """Great-circle trip distance per vehicle type and month, skipping placeholder coordinates."""
    coords = ["start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"]
    cond = F.col("starttime").isNotNull()
    for c in coords:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != 0)
    km = haversine(*[F.col(c) for c in coords], EARTH_RADIUS_KM)
    return (trips.where(cond)
            .groupBy("rideable_type", _month_start().alias("month_start"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(km).alias("avg_km"), F.sum(km).alias("total_km")))


def implausible_trips(trips: DataFrame) -> DataFrame:
    """Trips with impossible times, durations over a day or (0, 0) coordinates, with reasons."""
    start, stop = F.col("starttime"), F.col("stoptime")
    span = F.coalesce(F.col("tripduration"), seconds_between(start, stop))
    zero = ((F.col("start_station_latitude") == 0) & (F.col("start_station_longitude") == 0)) | \
           ((F.col("end_station_latitude") == 0) & (F.col("end_station_longitude") == 0))
    reasons = F.array_compact(F.array(
        F.when(F.coalesce(stop <= start, F.lit(False)), F.lit("stop_not_after_start")),
        F.when(F.coalesce(span > 86400, F.lit(False)), F.lit("over_one_day")),
        F.when(F.coalesce(zero, F.lit(False)), F.lit("zero_coordinates")),
    ))
    return (trips.select("source", "starttime", "stoptime", "start_station_id", "end_station_id",
                         "tripduration", F.array_sort(reasons).alias("reasons"))
            .where(F.size("reasons") > 0))


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Share of trips returning to their start station, per station and month."""
    rt = F.coalesce(F.col("end_station_id") == F.col("start_station_id"), F.lit(False))
    return (_departures(trips)
            .groupBy(F.col("start_station_id").alias("station_id"), _month_start().alias("month_start"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(rt).alias("round_trips"))
            .select(F.col("station_id").cast("int"), "month_start", "trips", "round_trips",
                    (F.col("round_trips") / F.col("trips")).alias("share")))


def bike_daily_usage(trips: DataFrame) -> DataFrame:
    """Per bike and day: trips and seconds ridden."""
    return (trips.where(F.col("bikeid").isNotNull() & F.col("starttime").isNotNull())
            .groupBy("bikeid", trip_day().alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum("tripduration"), F.lit(0)).cast("bigint").alias("ride_seconds")))


def age_band_usage(trips: DataFrame) -> DataFrame:
    """Trips by year, rider type and rider age band."""
    age = F.year("starttime") - F.col("birth_year")
    band = (F.when(age < 25, "under 25").when(age < 35, "25-34").when(age < 45, "35-44")
            .when(age < 55, "45-54").when(age < 65, "55-64").otherwise("65 and over"))
    return (trips.where(F.col("birth_year").isNotNull() & F.col("starttime").isNotNull())
            .groupBy(F.year("starttime").alias("year"), "usertype", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("trips")))


def overnight_trips_by_month(trips: DataFrame) -> DataFrame:
    """Per month, trips that end on a later calendar day than they start."""
    over = F.to_date("stoptime") > F.to_date("starttime")
    return (trips.where(F.col("starttime").isNotNull() & F.col("stoptime").isNotNull())
            .groupBy(_month_start().alias("month_start"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(over).alias("overnight"))
            .withColumn("share", F.col("overnight") / F.col("trips")))


def pair_flows_monthly(trips: DataFrame) -> DataFrame:
    """Monthly origin-destination matrix with the rounded mean derived duration."""
    return (trips.where(F.col("starttime").isNotNull() & F.col("start_station_id").isNotNull()
                        & F.col("end_station_id").isNotNull())
            .groupBy(_month_start().alias("month_start"), "start_station_id", "end_station_id")
            .agg(F.count(F.lit(1)).alias("trips"), mean_seconds(_dur()).alias("avg_trip_duration_sec")))


def trips_rollup(trips: DataFrame) -> DataFrame:
    """Trips by year, month and day with month, year and grand subtotals (ROLLUP)."""
    g = (trips.where(F.col("starttime").isNotNull())
         .rollup(F.year("starttime").alias("year"), F.month("starttime").alias("month"),
                 F.dayofmonth("starttime").alias("day"))
         .agg(F.count(F.lit(1)).alias("trips"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month")
             .when(F.col("_gid") == 3, "year").otherwise("all"))
    return g.select(level.alias("level"), "year", "month", "day", "trips")


def yoy_monthly_growth(trips: DataFrame) -> DataFrame:
    """Monthly trips against the same month one year earlier."""
    m = (trips.where(F.col("starttime").isNotNull())
         .groupBy(F.year("starttime").alias("year"), F.month("starttime").alias("month"))
         .agg(F.count(F.lit(1)).alias("trips")))
    prev = m.select((F.col("year") + 1).alias("year"), "month", F.col("trips").alias("prev_year_trips"))
    return (m.join(prev, ["year", "month"], "left")
            .withColumn("growth", F.col("trips") / F.col("prev_year_trips") - 1))


def peak_hour_by_station(trips: DataFrame) -> DataFrame:
    """Each station's busiest departure hour (lowest on ties) and its share of departures."""
    per = (_departures(trips).groupBy(F.col("start_station_id").alias("station_id"),
                                      F.hour("starttime").alias("hour"))
           .agg(F.count(F.lit(1)).alias("n")))
    agg = per.groupBy("station_id").agg(
        F.max(F.struct(F.col("n").alias("n"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("n").alias("total"))
    return agg.select(F.col("station_id").cast("int"), (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
                      F.col("best.n").alias("peak_trips"), (F.col("best.n") / F.col("total")).alias("share"))


def member_duration_compare(trips: DataFrame) -> DataFrame:
    """Per month and rider type: trips, timed trips and the lower median derived duration."""
    return (trips.where(F.col("starttime").isNotNull())
            .withColumn("_d", _dur())
            .groupBy(_month_start().alias("month_start"), "usertype")
            .agg(F.count(F.lit(1)).alias("trips"), F.count("_d").alias("timed"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _d)").cast("bigint").alias("median_sec")))


def dormant_stations(trips: DataFrame, dimension: DataFrame, days: int = 30) -> DataFrame:
    """Dimension stations with no departure in the last ``days`` days of data."""
    last = (trips.where(F.col("starttime").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.max("starttime").alias("last_departure")))
    # One row per start station (plus the NULL group): the overall latest start is a tiny window.
    last = last.withColumn("_t", F.max("last_departure").over(Window.partitionBy()))
    cutoff = F.timestamp_add("DAY", F.lit(-days), F.col("_t"))
    recent = last.where(F.col("station_id").isNotNull() & (F.col("last_departure") > cutoff))
    known = last.where(F.col("station_id").isNotNull()).select("station_id", "last_departure")
    return (dimension.select("station_id", "station_name")
            .join(recent.select("station_id"), "station_id", "left_anti")
            .join(known, "station_id", "left")
            .select(F.col("station_id").cast("int"), "station_name", "last_departure"))


# Reference SQL (DuckDB dialect) stating what each report returns, over views
# named after the input tables; the tests compare the reports with it.

_MONTH = "CAST(date_trunc('month', starttime) AS DATE)"

STATION_PAIR_POPULARITY_SQL = f"""
WITH p AS (SELECT start_station_id, end_station_id, count(*) AS trips FROM ({YEAR_SLICE_SQL}) y
           WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank, *
      FROM p),
d AS ({UPSERT_STATIONS_SQL})
SELECT r.rank, r.start_station_id, s.station_name AS start_station_name, r.end_station_id,
       e.station_name AS end_station_name, r.trips
FROM r LEFT JOIN d s ON s.station_id = r.start_station_id LEFT JOIN d e ON e.station_id = r.end_station_id
WHERE r.rank <= 10
"""

DURATION_BY_HOUR_SQL = f"""
SELECT CAST(hour(starttime) AS INTEGER) AS start_hour, count(*) AS trips,
       {ROUNDED_MEAN_SQL.format(d='dur')} AS avg_trip_duration_sec
FROM (SELECT *, {DERIVED_DURATION_SQL} AS dur FROM ({YEAR_SLICE_SQL}) y) t
GROUP BY 1
"""

USAGE_BY_USER_TYPE_SQL = f"""
SELECT usertype, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM ({YEAR_SLICE_SQL}) y GROUP BY 1
"""

MONTHLY_TRIP_VOLUME_SQL = f"""
SELECT CAST(month(starttime) AS INTEGER) AS month, count(*) AS trips FROM ({YEAR_SLICE_SQL}) y GROUP BY 1
"""

TOP_STATIONS_BY_MONTH_SQL = f"""
SELECT * FROM (
  SELECT month_start, station_id, departures,
         CAST(rank() OVER (PARTITION BY month_start ORDER BY departures DESC) AS INTEGER) AS rank
  FROM (SELECT {_MONTH} AS month_start, start_station_id AS station_id, count(*) AS departures
        FROM trip_history WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2) m) r
WHERE rank <= 10
"""

ROLLING_DEPARTURES_7D_SQL = f"""
SELECT trip_date, station_id, trips_started,
       CAST(sum(trips_started) OVER (PARTITION BY station_id ORDER BY trip_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM ({DAILY_DEPARTURES_SQL}) d
"""

STATION_NET_FLOW_SQL = f"""
SELECT trip_date, station_id, trips_started - trips_ended AS net_out,
       CAST(sum(trips_started - trips_ended) OVER (PARTITION BY station_id, date_trunc('month', trip_date)
            ORDER BY trip_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS month_net_out
FROM ({DAILY_STATION_FLOWS_SQL}) f
"""

WEEKDAY_HOUR_PROFILE_SQL = """
SELECT usertype, CAST(isodow(starttime) AS INTEGER) AS weekday, CAST(hour(starttime) AS INTEGER) AS start_hour,
       count(*) AS trips
FROM trip_history WHERE starttime IS NOT NULL GROUP BY 1, 2, 3
"""

_HAVERSINE_KM = ("2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(end_station_latitude - start_station_latitude) / 2), 2)"
                 " + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))"
                 " * pow(sin(radians(end_station_longitude - start_station_longitude) / 2), 2))))")

TRIP_DISTANCE_BY_TYPE_SQL = f"""
SELECT rideable_type, {_MONTH} AS month_start, count(*) AS trips, avg({_HAVERSINE_KM}) AS avg_km,
       sum({_HAVERSINE_KM}) AS total_km
FROM trip_history
WHERE starttime IS NOT NULL
  AND start_station_latitude IS NOT NULL AND start_station_latitude <> 0
  AND start_station_longitude IS NOT NULL AND start_station_longitude <> 0
  AND end_station_latitude IS NOT NULL AND end_station_latitude <> 0
  AND end_station_longitude IS NOT NULL AND end_station_longitude <> 0
GROUP BY 1, 2
"""

IMPLAUSIBLE_TRIPS_SQL = """
SELECT * FROM (
  SELECT source, starttime, stoptime, start_station_id, end_station_id, tripduration,
         list_sort(list_filter([
           CASE WHEN stoptime <= starttime THEN 'stop_not_after_start' END,
           CASE WHEN coalesce(tripduration, date_diff('second', starttime, stoptime)) > 86400 THEN 'over_one_day' END,
           CASE WHEN (start_station_latitude = 0 AND start_station_longitude = 0)
                  OR (end_station_latitude = 0 AND end_station_longitude = 0) THEN 'zero_coordinates' END],
           lambda x: x IS NOT NULL)) AS reasons
  FROM trip_history) t
WHERE len(reasons) > 0
"""

ROUND_TRIP_SHARE_SQL = f"""
SELECT start_station_id AS station_id, {_MONTH} AS month_start, count(*) AS trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share
FROM trip_history WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2
"""

BIKE_DAILY_USAGE_SQL = """
SELECT bikeid, CAST(starttime AS DATE) AS trip_date, count(*) AS trips,
       CAST(coalesce(sum(tripduration), 0) AS BIGINT) AS ride_seconds
FROM trip_history WHERE bikeid IS NOT NULL AND starttime IS NOT NULL GROUP BY 1, 2
"""

AGE_BAND_USAGE_SQL = """
SELECT CAST(year(starttime) AS INTEGER) AS year, usertype,
       CASE WHEN a < 25 THEN 'under 25' WHEN a < 35 THEN '25-34' WHEN a < 45 THEN '35-44'
            WHEN a < 55 THEN '45-54' WHEN a < 65 THEN '55-64' ELSE '65 and over' END AS band,
       count(*) AS trips
FROM (SELECT *, year(starttime) - birth_year AS a FROM trip_history
      WHERE birth_year IS NOT NULL AND starttime IS NOT NULL) t
GROUP BY 1, 2, 3
"""

OVERNIGHT_TRIPS_BY_MONTH_SQL = f"""
SELECT {_MONTH} AS month_start, count(*) AS trips,
       count(*) FILTER (WHERE CAST(stoptime AS DATE) > CAST(starttime AS DATE)) AS overnight,
       count(*) FILTER (WHERE CAST(stoptime AS DATE) > CAST(starttime AS DATE)) / count(*) AS share
FROM trip_history WHERE starttime IS NOT NULL AND stoptime IS NOT NULL GROUP BY 1
"""

PAIR_FLOWS_MONTHLY_SQL = f"""
SELECT {_MONTH} AS month_start, start_station_id, end_station_id, count(*) AS trips,
       {ROUNDED_MEAN_SQL.format(d='dur')} AS avg_trip_duration_sec
FROM (SELECT *, {DERIVED_DURATION_SQL} AS dur FROM trip_history) t
WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY 1, 2, 3
"""

TRIPS_ROLLUP_SQL = """
SELECT CASE grouping(y, m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(d AS INTEGER) AS day, count(*) AS trips
FROM (SELECT year(starttime) AS y, month(starttime) AS m, day(starttime) AS d FROM trip_history
      WHERE starttime IS NOT NULL) t
GROUP BY ROLLUP (y, m, d)
"""

YOY_MONTHLY_GROWTH_SQL = """
WITH m AS (SELECT CAST(year(starttime) AS INTEGER) AS year, CAST(month(starttime) AS INTEGER) AS month,
                  count(*) AS trips FROM trip_history WHERE starttime IS NOT NULL GROUP BY 1, 2)
SELECT a.year, a.month, a.trips, b.trips AS prev_year_trips, a.trips / b.trips - 1 AS growth
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""

PEAK_HOUR_BY_STATION_SQL = """
WITH h AS (SELECT start_station_id AS station_id, CAST(hour(starttime) AS INTEGER) AS hour, count(*) AS n
           FROM trip_history WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n DESC, hour) AS rn,
             sum(n) OVER (PARTITION BY station_id) AS total FROM h)
SELECT station_id, hour AS peak_hour, n AS peak_trips, n / total AS share FROM r WHERE rn = 1
"""

MEMBER_DURATION_COMPARE_SQL = f"""
SELECT {_MONTH} AS month_start, usertype, count(*) AS trips, count(dur) AS timed,
       CAST(quantile_disc(dur, 0.5) AS BIGINT) AS median_sec
FROM (SELECT *, {DERIVED_DURATION_SQL} AS dur FROM trip_history) t
WHERE starttime IS NOT NULL GROUP BY 1, 2
"""

DORMANT_STATIONS_SQL = f"""
WITH t AS (SELECT max(starttime) AS t FROM trip_history),
last AS (SELECT start_station_id AS station_id, max(starttime) AS last_departure FROM trip_history
         WHERE start_station_id IS NOT NULL AND starttime IS NOT NULL GROUP BY 1)
SELECT d.station_id, d.station_name, l.last_departure
FROM ({UPSERT_STATIONS_SQL}) d LEFT JOIN last l ON l.station_id = d.station_id
WHERE l.last_departure IS NULL OR l.last_departure <= (SELECT t FROM t) - INTERVAL 30 DAY
"""
