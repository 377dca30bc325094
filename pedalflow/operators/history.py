"""The station dimension over time, from the copies that gold builds left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ATTRIBUTES = ["station_name", "lat", "lon"]


def station_dimension_history(builds: DataFrame) -> DataFrame:
    """Dated versions of every station's attributes.

    A version is an unbroken run of builds with the same name and coordinates,
    compared exactly, NULL equal to NULL. It holds from its first build until
    the station's next version begins; the last one has no end. A build that
    lacks the station changes nothing, and values that come back are a new
    version. Repeated rows of a build count once.
    """
    builds = builds.dropDuplicates(["station_id", "built_at"])
    in_order = Window.partitionBy("station_id").orderBy("built_at")
    now = F.struct(*_ATTRIBUTES)
    first = builds.withColumn("_before", F.lag(now).over(in_order)).withColumn("_n", F.row_number().over(in_order))
    same = F.lit(True)
    for c in _ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    return (first.where((F.col("_n") == 1) | ~same)
            .select("station_id", *_ATTRIBUTES, F.col("built_at").alias("valid_from"),
                    F.lead("built_at").over(in_order).alias("valid_to")))


def trips_with_published_stations(trips: DataFrame, builds: DataFrame) -> DataFrame:
    """Every trip with the names and coordinates of its stations as published when it started.

    The versions of a station do not overlap, so that each end of a trip finds
    one at most and repeated trips stay. They are few next to the builds, and
    Spark broadcasts them while they are small.
    """
    versions = station_dimension_history(builds)
    for end in ("start", "end"):
        found = versions.select(F.col("station_id").alias(f"_{end}_id"), F.col("station_name").alias(f"{end}_name"),
                                F.col("lat").alias(f"{end}_lat"), F.col("lon").alias(f"{end}_lon"),
                                F.col("valid_from").alias(f"_{end}_from"), F.col("valid_to").alias(f"_{end}_to"))
        held = (F.col("starttime") >= F.col(f"_{end}_from")) & (
            F.col(f"_{end}_to").isNull() | (F.col("starttime") < F.col(f"_{end}_to")))
        trips = trips.join(found, (F.col(f"{end}_station_id") == F.col(f"_{end}_id")) & held, "left")
    return trips.select("source", "starttime", "start_station_id", "end_station_id",
                        *[f"{end}_{c}" for end in ("start", "end") for c in ("name", "lat", "lon")])


# Reference SQL (DuckDB dialect).
STATION_DIMENSION_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT station_id, station_name, lat, lon, built_at FROM station_builds),
c AS (SELECT *, row_number() OVER w = 1 OR station_name IS DISTINCT FROM lag(station_name) OVER w
             OR lat IS DISTINCT FROM lag(lat) OVER w OR lon IS DISTINCT FROM lag(lon) OVER w AS changed
      FROM b WINDOW w AS (PARTITION BY station_id ORDER BY built_at))
SELECT station_id, station_name, lat, lon, built_at AS valid_from,
       lead(built_at) OVER (PARTITION BY station_id ORDER BY built_at) AS valid_to
FROM c WHERE changed
"""

TRIPS_WITH_PUBLISHED_STATIONS_SQL = """
WITH t AS (SELECT row_number() OVER () AS n, source, starttime, start_station_id, end_station_id FROM trip_history),
b AS (SELECT DISTINCT * FROM station_builds)
SELECT t.source, t.starttime, t.start_station_id, t.end_station_id, s.station_name AS start_name, s.lat AS start_lat,
       s.lon AS start_lon, e.station_name AS end_name, e.lat AS end_lat, e.lon AS end_lon
FROM t ASOF LEFT JOIN b s ON t.start_station_id = s.station_id AND t.starttime >= s.built_at
       ASOF LEFT JOIN b e ON t.end_station_id = e.station_id AND t.starttime >= e.built_at
"""
