"""Approximate and heavy-hitter summaries, all mergeable partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.durations import derived_duration


def approx_distinct_bikes_by_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog++ distinct bikes per month (relative standard error ``rsd``)."""
    return (trips.where(F.col("starttime").isNotNull() & F.col("bikeid").isNotNull())
            .groupBy(F.trunc(F.to_date("starttime"), "MM").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("bikeid", rsd).alias("distinct_bikes")))


def approx_duration_quantiles_by_hour(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of derived durations per start hour.

    ``percentile_approx`` keeps a mergeable summary per hour whose rank
    error is at most 1/accuracy of the group size.
    """
    d = derived_duration(F.col("tripduration"), F.col("starttime"), F.col("stoptime"))
    q = F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy)
    return (trips.withColumn("_d", d).where(F.col("starttime").isNotNull() & F.col("_d").isNotNull())
            .groupBy(F.hour("starttime").alias("start_hour"))
            .agg(F.count(F.lit(1)).alias("timed"), q.alias("_q"))
            .select("start_hour", "timed", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99")))


def heavy_hitter_pairs(trips: DataFrame, support: float = 0.005) -> DataFrame:
    """Directed station pairs carrying at least ``support`` of all trips with both stations.

    Trips are read once; partial aggregation reduces them to one row per
    station pair (bounded by the square of the station count) before the
    shuffle, so counts are exact and the estimate error is zero. The total
    is one row, summed over the same shuffled pair counts.
    """
    pairs = (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
             .groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trips_estimate")))
    total = pairs.agg(F.sum("trips_estimate").alias("_n"))
    return (pairs.crossJoin(total).where(F.col("trips_estimate") >= F.lit(support) * F.col("_n"))
            .select(F.col("start_station_id").cast("int"), F.col("end_station_id").cast("int"), "trips_estimate"))


# Reference SQL (DuckDB dialect): exact pair counts above the support threshold.
HEAVY_HITTER_PAIRS_SQL = """
WITH p AS (SELECT start_station_id, end_station_id, count(*) AS trips_estimate FROM trip_history
           WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM p WHERE trips_estimate >= 0.005 * (SELECT sum(trips_estimate) FROM p)
"""
