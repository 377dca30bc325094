"""Properties: idempotent cleanup, and results independent of input order and partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from pedalflow.operators import gold as G
from pedalflow.operators import quality as Q
from pedalflow.operators import reports as R
from pedalflow.storage import read_input

from helpers import spark_rows


def test_undo_repeated_appends_is_idempotent(spark, data_root):
    t = read_input(spark, f"{data_root}/odd", "trip_history")
    once = Q.undo_repeated_appends(t)
    assert spark_rows(Q.undo_repeated_appends(once)) == spark_rows(once)


def test_order_and_partitioning_do_not_matter(spark, data_root):
    t = read_input(spark, f"{data_root}/sf0.001", "trip_history")
    shuffled = t.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    for op in (G.daily_station_trips, G.station_attributes, R.top_stations_by_month, R.peak_hour_by_station,
               R.member_duration_compare, Q.repeated_rows_report):
        assert spark_rows(op(t)) == spark_rows(op(shuffled)), op.__name__


def test_fact_counts_every_dated_departure(spark, data_root):
    t = read_input(spark, f"{data_root}/odd", "trip_history")
    fact = G.daily_station_trips(t)
    total = fact.agg(F.sum("trips_started")).first()[0]
    assert total == t.where(F.col("starttime").isNotNull() & F.col("start_station_id").isNotNull()).count()


def test_expand_copies_in_chunks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 250)], "k string, n bigint")
    out = Q.expand_copies(df, "n", ["k"], chunk=3)
    got = {r[0]: r[1] for r in out.groupBy("k").count().collect()}
    assert got == {"a": 7, "b": 1, "c": 250}
