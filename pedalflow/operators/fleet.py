"""How many bikes are out of their docks at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.storage import checkpoint_root


def peak_bikes_out_by_day(trips: DataFrame) -> DataFrame:
    """Per day on which rides start, the most bikes out at one instant, and the first such instant.

    A ride is out from its start until just before its stop, for days if it
    lasts that long. Rows equal in all columns are one ride, so appending a
    source again changes nothing. Each start adds one and each stop takes one
    away; summed per instant, then per hour, these changes give the bikes out
    when an hour begins, and every hour is then followed on its own. Only the
    hourly table, which is bounded by the calendar, is summed in one task.
    """
    checkpoint_root(trips.sparkSession)
    rides = trips.where(F.col("stoptime") > F.col("starttime")).distinct()

    def change(at, by: int, started: int):
        return F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(started).alias("started"))

    start = F.col("starttime")
    midnight = start.cast("date").cast("timestamp_ntz")  # bikes may be out since earlier days
    moves = rides.select(F.inline(F.array(change(start, 1, 1), change(F.col("stoptime"), -1, 0), change(midnight, 0, 0))))
    # One row per instant, written once for the two branches below.
    moves = (moves.groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
             .withColumns({"ride_date": F.to_date("at"), "hour": F.hour("at")})).checkpoint()
    earlier = Window.orderBy("ride_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (moves.groupBy("ride_date", "hour").agg(F.sum("change").alias("change"))
             .select("ride_date", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("ride_date", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    out = moves.join(hours, ["ride_date", "hour"]).withColumn("out", F.col("before") + F.sum("change").over(within))
    return (out.groupBy("ride_date")
            .agg(F.sum("started").alias("rides_started"), F.min(F.struct((-F.col("out")).alias("less"), "at")).alias("peak"))
            .where(F.col("rides_started") > 0)
            .select("ride_date", "rides_started", (-F.col("peak.less")).alias("peak_out"), F.col("peak.at").alias("peak_at")))


# Reference SQL (DuckDB dialect): at the first instant of a peak a ride starts or the day begins, so counting the rides
# out at those instants is enough.
PEAK_BIKES_OUT_BY_DAY_SQL = """
WITH r AS (SELECT starttime AS a, stoptime AS b FROM (SELECT DISTINCT * FROM trip_history) WHERE stoptime > starttime),
i AS (SELECT a AS t FROM r UNION SELECT CAST(CAST(a AS DATE) AS TIMESTAMP) FROM r),
n AS (SELECT t, count(r.a) AS n FROM i LEFT JOIN r ON r.a <= t AND t < r.b GROUP BY t),
d AS (SELECT CAST(t AS DATE) AS ride_date, max(n) AS peak_out, arg_max(t, (n, -epoch_us(t))) AS peak_at FROM n GROUP BY 1)
SELECT d.ride_date, s.rides_started, d.peak_out, d.peak_at
FROM d JOIN (SELECT CAST(a AS DATE) AS ride_date, count(*) AS rides_started FROM r GROUP BY 1) s USING (ride_date)
"""
