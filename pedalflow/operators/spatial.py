"""Nearby station pairs without comparing every pair.

Stations are placed on the unit sphere and binned into a 3-D grid whose
cell edge is the chord length of the search radius. Two stations within
the radius lie in the same or adjacent cells, so each station is matched
only against the 27 cells around it through an equi-join on the cell key;
the exact haversine distance then filters the candidates.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.geo import EARTH_RADIUS_M, chord_for, haversine, unit_vector


def nearby_stations(dimension: DataFrame, radius_m: float = 250.0) -> DataFrame:
    """Pairs of stations (a < b) within ``radius_m`` metres of each other."""
    pts = dimension.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                          & ~((F.col("lat") == 0) & (F.col("lon") == 0))
                          & ~F.isnan("lat") & ~F.isnan("lon") & F.col("station_id").isNotNull())
    cell = chord_for(radius_m, EARTH_RADIUS_M) * 1.001
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    pts = pts.select("station_id", "lat", "lon",
                     *[F.floor(c / cell).cast("bigint").alias(n) for c, n in ((x, "cx"), (y, "cy"), (z, "cz"))])
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a, b, c in itertools.product((-1, 0, 1), repeat=3)])
    probes = (pts.select(F.col("station_id").alias("station_b"), F.col("lat").alias("lat_b"),
                         F.col("lon").alias("lon_b"), "cx", "cy", "cz", F.explode(offsets).alias("o"))
              .select("station_b", "lat_b", "lon_b", (F.col("cx") + F.col("o.dx")).alias("cx"),
                      (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cz") + F.col("o.dz")).alias("cz")))
    a = pts.select(F.col("station_id").alias("station_a"), F.col("lat").alias("lat_a"),
                   F.col("lon").alias("lon_a"), "cx", "cy", "cz")
    cand = a.join(probes, ["cx", "cy", "cz"]).where(F.col("station_a") < F.col("station_b"))
    meters = haversine(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"), EARTH_RADIUS_M)
    return (cand.select(F.col("station_a").cast("int"), F.col("station_b").cast("int"), meters.alias("meters"))
            .where(F.col("meters") <= radius_m))


def _nearby_sql() -> str:
    from pedalflow.operators.gold import UPSERT_STATIONS_SQL
    return f"""
WITH s AS (SELECT * FROM ({UPSERT_STATIONS_SQL}) d
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
SELECT a.station_id AS station_a, b.station_id AS station_b, m AS meters
FROM (SELECT a.station_id AS ia, b.station_id AS ib,
             2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS m
      FROM s a JOIN s b ON a.station_id < b.station_id) p
JOIN s a ON a.station_id = p.ia JOIN s b ON b.station_id = p.ib
WHERE m <= 250
"""


# Reference SQL (DuckDB dialect): every pair compared by brute force.
NEARBY_STATIONS_SQL = _nearby_sql()
