"""Demand forecasting from staged trips.

The model is an aggregation: it learns per-station statistics with partial
aggregates and predicts from those small tables.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.gold import daily_departures
from pedalflow.storage import checkpoint_root


def _poisson_median(lam):
    """Median of a Poisson distribution with mean ``lam`` (exact below 1, a tight bound above)."""
    return (F.when(lam < math.log(2), F.lit(0.0)).when(lam < 1, F.lit(1.0))
            .otherwise(F.floor(lam + F.lit(1 / 3) - F.lit(0.02) / lam).cast("double")))


def forecast_station_demand(trips: DataFrame, horizon_start: dt.date = dt.date(2025, 12, 1),
                            horizon_days: int = 31, stations: int = 50, window_days: int = 28) -> DataFrame:
    """Daily departures forecast for the busiest stations over a held-out period.

    The rate of each station is its mean daily departures over the last
    ``window_days`` before the horizon, scaled by the seasonal change from
    the preceding month to the horizon month: the median, over earlier
    years, of the ratio of their departures. Because absolute error is
    minimized by the median, the forecast is the median of a Poisson count
    with that rate. Only departures before the horizon are used.
    """
    checkpoint_root(trips.sparkSession)
    # One row per station and day, used three times below: written once to
    # the checkpoint folder so trips are scanned once.
    daily = daily_departures(trips).where(F.col("trip_date") < F.lit(horizon_start)).checkpoint()
    year_start = dt.date(horizon_start.year, 1, 1)
    top = (daily.where(F.col("trip_date") >= F.lit(year_start))
           .groupBy("station_id").agg(F.sum("trips_started").alias("total"))
           .orderBy(F.desc("total"), "station_id").limit(stations))
    lo = horizon_start - dt.timedelta(days=window_days)
    recent = (daily.where(F.col("trip_date") >= F.lit(lo))
              .groupBy("station_id").agg((F.sum("trips_started") / window_days).alias("rate")))
    m = horizon_start.month
    prev_m = 12 if m == 1 else m - 1
    monthly = (daily.groupBy(F.year("trip_date").alias("y"), F.month("trip_date").alias("m"))
               .agg(F.sum("trips_started").alias("n")))
    # One ratio per earlier year: a handful of rows, reduced to one number.
    this = monthly.where(F.col("m") == m).select("y", F.col("n").alias("now"))
    before = monthly.where(F.col("m") == prev_m).select((F.col("y") + (1 if m == 1 else 0)).alias("y"),
                                                        F.col("n").alias("before"))
    ratios = this.join(before, "y").select((F.col("now") / F.col("before")).alias("ratio"))
    season = ratios.agg(F.percentile("ratio", 0.5)).first()[0]
    season = 1.0 if season is None else float(season)
    days = F.sequence(F.lit(horizon_start), F.lit(horizon_start + dt.timedelta(days=horizon_days - 1)))
    out = (top.select("station_id").join(recent, "station_id", "left")
           .withColumn("lam", F.coalesce("rate", F.lit(0.0)) * F.lit(season))
           .select("station_id", F.explode(days).alias("trip_date"), "lam"))
    return out.select(F.col("station_id").cast("int"), "trip_date", _poisson_median(F.col("lam")).alias("forecast"))
