"""Per-bike trip sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.storage import checkpoint_root


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the next start differs from the previous end.

    Trips are ordered per bike within daily buckets, so a bike with a huge
    share of all trips is still sorted by many tasks. The first trip of a
    bucket is paired with the last trip of the bike's previous non-empty
    bucket, found on the per-(bike, day) table of last trips.
    """
    keys = ["bikeid", "starttime", "stoptime", "start_station_id", "end_station_id"]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    checkpoint_root(trips.sparkSession)
    # The distinct trips feed two branches below; they are written once.
    t = (trips.where(cond).select(*keys).distinct()
         .withColumn("bucket", F.to_date("starttime"))).checkpoint()
    order = ["starttime", "stoptime", "start_station_id", "end_station_id"]
    w = Window.partitionBy("bikeid", "bucket").orderBy(*order)
    prev = F.lag(F.struct(F.col("stoptime").alias("left_at"), F.col("end_station_id").alias("from_station_id"))).over(w)
    t = t.withColumn("prev", prev)
    last = (t.groupBy("bikeid", "bucket")
            .agg(F.max(F.struct(*[F.col(c) for c in order])).alias("last")))
    wb = Window.partitionBy("bikeid").orderBy("bucket")
    last = last.select("bikeid", "bucket", F.lag("last").over(wb).alias("pl"))
    t = t.join(last, ["bikeid", "bucket"], "left")
    from_bucket = F.struct(F.col("pl.stoptime").alias("left_at"), F.col("pl.end_station_id").alias("from_station_id"))
    t = t.withColumn("p", F.when(F.col("prev").isNotNull(), F.col("prev"))
                     .when(F.col("pl").isNotNull(), from_bucket))
    return (t.where(F.col("p").isNotNull() & (F.col("p.from_station_id") != F.col("start_station_id")))
            .select("bikeid", F.col("p.from_station_id").cast("int").alias("from_station_id"),
                    F.col("start_station_id").cast("int").alias("to_station_id"),
                    F.col("p.left_at").alias("left_at"), F.col("starttime").alias("picked_at")))


# Reference SQL (DuckDB dialect): the same pairs from one window per bike.
BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id FROM trip_history
           WHERE bikeid IS NOT NULL AND starttime IS NOT NULL AND stoptime IS NOT NULL
             AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
s AS (SELECT *, lag(end_station_id) OVER w AS from_station_id, lag(stoptime) OVER w AS left_at FROM t
      WINDOW w AS (PARTITION BY bikeid ORDER BY starttime, stoptime, start_station_id, end_station_id))
SELECT bikeid, from_station_id, start_station_id AS to_station_id, left_at, starttime AS picked_at
FROM s WHERE from_station_id IS NOT NULL AND from_station_id <> start_station_id
"""
