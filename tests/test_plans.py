"""Loading and gold-build jobs: statuses, reruns, merges and atomic publishing."""

from __future__ import annotations

import pytest

from pedalflow.operators.gold import daily_station_trips
from pedalflow.plans import gold as PG
from pedalflow.storage import read_input

from helpers import spark_rows


@pytest.fixture()
def raw(spark, data_root):
    d = f"{data_root}/sf0.001"
    return d, read_input(spark, d, "raw_sources"), read_input(spark, d, "raw_records")


def test_build_gold_twice_is_stable_and_keys_hold(spark, warehouse, data_root):
    d = f"{data_root}/odd"
    history = read_input(spark, d, "trip_history")
    snapshot = read_input(spark, d, "station_snapshot")
    one = spark_rows(PG.build_gold(warehouse, history, snapshot))
    two = spark_rows(PG.build_gold(warehouse, history, snapshot))
    assert one == two
    from pedalflow.operators.gold import key_problems
    from pedalflow.schema import DIM_STATION_SCHEMA
    dim = warehouse.read(PG.DIM, DIM_STATION_SCHEMA)
    assert key_problems(dim, PG.read_fact(warehouse)).count() == 0


def test_failed_key_check_publishes_nothing(spark, warehouse, data_root):
    d = f"{data_root}/sf0.001"
    history = read_input(spark, d, "trip_history")
    snapshot = read_input(spark, d, "station_snapshot")
    duplicated = snapshot.unionByName(snapshot.limit(1))
    with pytest.raises(PG.KeyCheckFailed):
        PG.build_gold(warehouse, history, duplicated)
    assert not warehouse.exists(PG.FACT) and not warehouse.exists(PG.DIM)
