"""Service quality of stations, from polled answers of a public status feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BODY = ("data struct<stations: array<struct<station_id: string, num_bikes_available: long, num_docks_available: long, "
         "last_reported: long>>>, broken string")
_DAY = 86_400


def station_outages(polls: DataFrame, longest: int = 3600) -> DataFrame:
    """Per station and day, the seconds observed and those without bikes or without free docks.

    A report holds from its own time until the station's next one, for
    ``longest`` seconds at most, and is split at midnight UTC. Answers that are
    not complete JSON and entries that lack a value are passed over. Of reports
    of a station for the same time the one polled last counts, so an answer
    served again changes nothing.
    """
    answer = F.from_json("body", _BODY, {"columnNameOfCorruptRecord": "broken"})
    listed = (polls.select("polled_at", "poll_id", answer.alias("answer")).where("answer.broken is null")
              .select("polled_at", "poll_id", F.posexplode("answer.data.stations").alias("place", "entry"))
              .select("polled_at", "poll_id", "place", "entry.*").dropna())
    reports = listed.groupBy("station_id", "last_reported").agg(
        F.max_by(F.struct("num_bikes_available", "num_docks_available"), F.struct("polled_at", "poll_id", "place")).alias("last"))
    start = F.col("last_reported")
    after = F.lead(start).over(Window.partitionBy("station_id").orderBy(start))
    held = reports.withColumn("until", F.least(F.coalesce(after, start + longest), start + longest))
    day = F.floor(start / _DAY)
    days = held.withColumn("day", F.explode(F.sequence(day, F.floor((F.col("until") - 1) / _DAY))))
    seconds = F.least("until", (F.col("day") + 1) * _DAY) - F.greatest(start, F.col("day") * _DAY)
    empty, full = F.col("last.num_bikes_available") == 0, F.col("last.num_docks_available") == 0
    return (days.withColumn("seconds", seconds).groupBy("station_id", F.date_from_unix_date(F.col("day").cast("int")).alias("status_date"))
            .agg(F.sum("seconds").alias("observed_sec"), F.sum(F.when(empty, F.col("seconds")).otherwise(0)).alias("empty_sec"),
                 F.sum(F.when(full, F.col("seconds")).otherwise(0)).alias("full_sec")))


# Reference SQL (DuckDB dialect).
STATION_OUTAGES_SQL = """
WITH p AS (SELECT poll_id, polled_at, CAST(json_extract(body, '$.data.stations') AS JSON[]) AS s
           FROM (SELECT * FROM station_polls WHERE json_valid(body)) v WHERE json_type(body, '$.data.stations') = 'ARRAY'),
e AS (SELECT poll_id, polled_at, generate_subscripts(s, 1) AS place, unnest(s) AS e FROM p),
r AS (SELECT polled_at, poll_id, place, e->>'station_id' AS station_id, CAST(e->>'last_reported' AS BIGINT) AS t,
             CAST(e->>'num_bikes_available' AS BIGINT) AS bikes, CAST(e->>'num_docks_available' AS BIGINT) AS docks FROM e),
u AS (SELECT station_id, t, bikes, docks FROM r
      WHERE station_id IS NOT NULL AND t IS NOT NULL AND bikes IS NOT NULL AND docks IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_id, t ORDER BY polled_at DESC, poll_id DESC, place DESC) = 1),
h AS (SELECT *, least(coalesce(lead(t) OVER (PARTITION BY station_id ORDER BY t), t + 3600), t + 3600) AS until FROM u),
d AS (SELECT *, unnest(range(t // 86400, (until - 1) // 86400 + 1)) AS day FROM h),
s AS (SELECT *, least(until, (day + 1) * 86400) - greatest(t, day * 86400) AS sec FROM d)
SELECT station_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS status_date, CAST(sum(sec) AS BIGINT) AS observed_sec,
       CAST(coalesce(sum(sec) FILTER (WHERE bikes = 0), 0) AS BIGINT) AS empty_sec,
       CAST(coalesce(sum(sec) FILTER (WHERE docks = 0), 0) AS BIGINT) AS full_sec
FROM s GROUP BY station_id, day
"""
