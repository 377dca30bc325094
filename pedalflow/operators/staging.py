"""Staged trips by source: what the daily fact counts of them, and trips that several sources hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.gold import trip_day
from pedalflow.operators.quality import expand_copies
from pedalflow.schema import STAGED_COLUMNS, TRIP_COLUMNS


def fact_coverage_by_source(trips: DataFrame) -> DataFrame:
    """Per source, how many trip ends the daily station fact counts and why it misses the others.

    The fact has a row for a day and station only if a trip starts there on that
    day; an arrival elsewhere is missed. Trips are counted per source, day and
    both stations' ends before they meet the days with departures, so a busy
    station is a few rows per source.
    """
    day, dated = trip_day(), F.col("starttime").isNotNull()
    ends = (trips.groupBy("source", day.alias("trip_date"), F.col("end_station_id").alias("station_id"))
            .agg(F.count("*").alias("trips"), F.count_if(dated & F.col("start_station_id").isNotNull()).alias("departures_counted"),
                 F.count_if(dated & F.col("start_station_id").isNull()).alias("no_start_station")))
    departures = (trips.where(dated & F.col("start_station_id").isNotNull())
                  .select(day.alias("_date"), F.col("start_station_id").alias("_station")).distinct())
    met = ends.join(departures, (F.col("trip_date") == F.col("_date")) & (F.col("station_id") == F.col("_station")), "left")
    n, dated, ended, found = F.col("trips"), F.col("trip_date").isNotNull(), F.col("station_id").isNotNull(), F.col("_date").isNotNull()
    total = lambda which: F.sum(F.when(which, n).otherwise(0))
    return met.groupBy("source").agg(
        F.sum(n).alias("trips"), total(~dated).alias("no_start_time"), F.sum("departures_counted").alias("departures_counted"),
        F.sum("no_start_station").alias("no_start_station"), total(found).alias("arrivals_counted"),
        total(dated & ended & ~found).alias("no_departure_that_day"), total(dated & ~ended).alias("no_end_station"))


def merge_overlapping_sources(trips: DataFrame) -> DataFrame:
    """Keep every trip under one source only.

    Rows equal in all columns but the source are one trip. It stays under the
    source that holds it most often (on a tie, the least label), as often as
    there, so lines repeated inside a file stay repeated. Applied to its own
    result the job changes nothing.
    """
    copies = trips.groupBy(*STAGED_COLUMNS).agg(F.count("*").alias("copies"))
    best = F.min(F.struct((-F.col("copies")).alias("fewer"), "source")).alias("best")
    kept = copies.groupBy(*TRIP_COLUMNS).agg(best).select(F.col("best.source").alias("source"), *TRIP_COLUMNS,
                                                          (-F.col("best.fewer")).alias("copies"))
    return expand_copies(kept, "copies", STAGED_COLUMNS)


# Reference SQL (DuckDB dialect).
FACT_COVERAGE_BY_SOURCE_SQL = """
WITH d AS (SELECT DISTINCT CAST(starttime AS DATE) AS day, start_station_id AS station FROM trip_history
           WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL),
t AS (SELECT source, starttime IS NOT NULL AS dated, start_station_id AS s, end_station_id AS e, d.day IS NOT NULL AS found
      FROM trip_history LEFT JOIN d ON d.day = CAST(starttime AS DATE) AND d.station = end_station_id)
SELECT source, count(*) AS trips, count(*) FILTER (WHERE NOT dated) AS no_start_time,
       count(*) FILTER (WHERE dated AND s IS NOT NULL) AS departures_counted,
       count(*) FILTER (WHERE dated AND s IS NULL) AS no_start_station,
       count(*) FILTER (WHERE dated AND found) AS arrivals_counted,
       count(*) FILTER (WHERE dated AND e IS NOT NULL AND NOT found) AS no_departure_that_day,
       count(*) FILTER (WHERE dated AND e IS NULL) AS no_end_station
FROM t GROUP BY source
"""

_TRIP = ", ".join(TRIP_COLUMNS)
MERGE_OVERLAPPING_SOURCES_SQL = f"""
WITH c AS (SELECT source, {_TRIP}, count(*) AS n FROM overlapping_trips GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY {_TRIP} ORDER BY n DESC, source) AS place FROM c)
SELECT source, {_TRIP} FROM k, range(n) r WHERE place = 1
"""
