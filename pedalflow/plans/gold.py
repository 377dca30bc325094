"""Building and maintaining the gold layer.

``build_gold`` writes the upserted station dimension, the year slice and
the daily station fact into fresh folders, checks primary and foreign keys,
and publishes all three in one commit record, so they change together or
not at all. ``fact_changes`` writes only the dates that new trips touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.wallclock import ntz
from pedalflow.operators.gold import daily_station_trips, key_problems, trip_day, upsert_stations, year_slice
from pedalflow.schema import DIM_STATION_SCHEMA, FACT_SCHEMA, STAGED_COLUMNS
from pedalflow.storage import Warehouse, read_written

DIM = "dim_station"
SLICE = "trips_year_slice"
FACT = "fact_daily_station_trips"


class KeyCheckFailed(RuntimeError):
    """The built dimension or fact breaks a key; nothing was published."""


def write_fact_version(wh: Warehouse, fact: DataFrame) -> str:
    """Write a whole fact table, partitioned by month, into a fresh folder."""
    return wh.write_snapshot(FACT, fact.withColumn("trip_month", F.trunc("trip_date", "MM"))
                             .repartition("trip_month"), ["trip_month"])


def read_fact(wh: Warehouse) -> DataFrame:
    return wh.read(FACT, FACT_SCHEMA)


def build_gold(wh: Warehouse, staged: DataFrame, station_snapshot: DataFrame | None, year: int = 2025) -> DataFrame:
    """Upsert the dimension, rebuild the slice and the fact, check keys, publish together.

    The dimension starts from ``station_snapshot``, the dimension before
    this run; when it is None, from the warehouse's current dimension.
    Returns the published fact.
    """
    spark = staged.sparkSession
    current_dim = station_snapshot if station_snapshot is not None else wh.read(DIM, DIM_STATION_SCHEMA)
    dim_path = wh.write_snapshot(DIM, upsert_stations(current_dim, staged))
    slice_path = wh.write_snapshot(SLICE, year_slice(staged.select(*STAGED_COLUMNS), year)
                                   .withColumn("start_month", F.trunc(F.to_date("starttime"), "MM")),
                                   ["start_month"])
    fact_path = write_fact_version(wh, daily_station_trips(staged))
    dim, fact = spark.read.parquet(dim_path), read_written(spark, FACT_SCHEMA, fact_path)
    problems = key_problems(dim, fact).limit(5).collect()
    if problems:
        raise KeyCheckFailed(f"gold build not published: {[tuple(p) for p in problems]}")
    wh.publish((DIM, "snapshot", dim_path), (SLICE, "snapshot", slice_path), (FACT, "snapshot", fact_path))
    return read_fact(wh)


def fact_changes(wh: Warehouse, staged_before: DataFrame, new_trips: DataFrame) -> list[tuple[str, str, str]]:
    """Write the fact's rows for the dates that new trips touch; returns the entries that publish them.

    Affected dates are the start dates of new trips with a start or an end
    station, since either changes the fact on that date. Their rows are
    recomputed from all trips of those dates and replace the earlier ones;
    no row of another date is written. Publish the entries together with the
    new trips, so that a stop leaves both or neither.
    """
    touched = (new_trips.where(F.col("starttime").isNotNull()
                               & (F.col("start_station_id").isNotNull() | F.col("end_station_id").isNotNull()))
               .select(trip_day().alias("trip_date")).distinct())
    # Bounded by the calendar days the new trips cover.
    days = [r["trip_date"] for r in touched.collect()]
    if not days:
        return []
    # The range lets the scan skip row groups and files; the day list is exact.
    affected = (staged_before.select(*STAGED_COLUMNS).unionByName(new_trips.select(*STAGED_COLUMNS))
                .where((F.col("starttime") >= ntz(min(days))) & (F.col("starttime") < ntz(max(days) + dt.timedelta(days=1))))
                .where(F.array_contains(F.lit(days), trip_day())))
    keys = wh.spark.createDataFrame([(d,) for d in days], "trip_date date").coalesce(1)
    return wh.write_replacement(FACT, daily_station_trips(affected), keys)
