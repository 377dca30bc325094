"""Predicting how long a ride takes, by a regression fitted from sums that Spark aggregates.

The logarithm of a ride's duration is a linear function of its distance, start
hour, weekday, rider type and vehicle. All but the distance are categories of a
few values, so the sums that least squares needs are aggregated per combination
of categories: at most a few ten thousand rows, however many rides there are.
Predictions are plain column expressions.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.durations import seconds_between
from pedalflow.functions.geo import EARTH_RADIUS_KM, haversine
from pedalflow.functions.wallclock import ntz

#: Durations in seconds from which the model learns; others are errors or forgotten bikes.
SHORTEST, LONGEST = 60, 86_400

#: Kilometres added before taking logarithms, about the way from a dock into the street.
NEAR = 0.2

RIDER_TYPES = ["Subscriber", "Customer"]
VEHICLES = ["classic_bike", "electric_bike", "docked_bike"]

#: Weight of the prior that a category makes no difference, in rides.
PRIOR = 1.0

#: Sizes of the categories that a ride belongs to; the last value of rider and vehicle is "other".
CATEGORIES = {"hour": 24, "weekday": 7, "rider": len(RIDER_TYPES) + 1, "vehicle": len(VEHICLES) + 1, "way": 3}
_DISTANCE = ["log_km", "km"]


def _number_of(value: Column, known: list[str]) -> Column:
    return F.coalesce(F.array_position(F.array(*map(F.lit, known)), value), F.lit(0)).cast("int")


def with_features(rides: DataFrame) -> DataFrame:
    """Add the features of rides: one small number per category, and the distance in two forms.

    ``way`` is 0 between two docks, 1 for a ride back to its dock and 2 where a
    coordinate is missing or a placeholder; only the first has a distance.
    """
    ends = ["start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"]
    placed = F.lit(True)
    for c in ends:
        placed = placed & F.coalesce(F.col(c) != 0, F.lit(False))
    km = haversine(*map(F.col, ends), EARTH_RADIUS_KM)
    rides = rides.withColumn("_km", F.when(placed, km))
    back = F.coalesce(F.col("start_station_id") == F.col("end_station_id"), F.lit(False)) & (F.col("_km") < NEAR)
    way = F.when(F.col("_km").isNull(), 2).when(back, 1).otherwise(0)
    return (rides.withColumns({
        "hour": F.hour("starttime"), "weekday": F.weekday("starttime"), "rider": _number_of(F.col("usertype"), RIDER_TYPES),
        "vehicle": _number_of(F.col("rideable_type"), VEHICLES), "way": way})
        .withColumn("km", F.when(F.col("way") == 0, F.col("_km")).otherwise(0.0))
        .withColumn("log_km", F.when(F.col("way") == 0, F.log(F.col("_km") + NEAR)).otherwise(0.0)).drop("_km"))


def fit(rides: DataFrame) -> dict[str, list[float]]:
    """Weights of every category and of the distance, by least squares on the logarithm of ``seconds``.

    Returns one list per category, and ``distance`` with the weights of both
    forms. Without rides all weights are zero.
    """
    numbers = [F.lit(1.0), *map(F.col, _DISTANCE), F.log("seconds")]
    products = [F.sum(a * b).alias(f"p{i}_{j}") for i, a in enumerate(numbers) for j, b in enumerate(numbers) if i <= j]
    cells = rides.groupBy(*CATEGORIES).agg(*products).collect()
    starts = np.cumsum([0, *CATEGORIES.values()])
    width = starts[-1] + len(_DISTANCE)
    squares, targets = PRIOR * np.eye(width), np.zeros(width)
    for cell in cells:
        ones = [int(s) + cell[c] for s, c in zip(starts, CATEGORIES)]
        squares[np.ix_(ones, ones)] += cell["p0_0"]
        targets[ones] += cell["p0_3"]
        for k in range(len(_DISTANCE)):
            at = starts[-1] + k
            squares[ones, at] += cell[f"p0_{k + 1}"]
            squares[at, ones] += cell[f"p0_{k + 1}"]
            targets[at] += cell[f"p{k + 1}_3"]
            for other in range(len(_DISTANCE)):
                squares[at, starts[-1] + other] += cell[f"p{min(k, other) + 1}_{max(k, other) + 1}"]
    weights = np.linalg.solve(squares, targets)
    return {c: weights[s:s + n].tolist() for s, (c, n) in zip(starts, CATEGORIES.items())} | {"distance": weights[starts[-1]:].tolist()}


def predicted_seconds(weights: dict[str, list[float]]) -> Column:
    """The model's duration for the features of a row."""
    total = F.lit(0.0)
    for c in CATEGORIES:
        total = total + F.get(F.array(*map(F.lit, weights[c])), F.col(c))
    for c, w in zip(_DISTANCE, weights["distance"]):
        total = total + F.col(c) * w
    return F.exp(total)


def predict_trip_duration(rides: DataFrame, test_start: dt.datetime = dt.datetime(2025, 12, 1),
                          test_end: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Predicted duration of every ride between two known stations that starts in the test period.

    Learns from the rides that start before it. Rows with the same ride_id are
    copies and count once. The stop time of a ride to be predicted is not used.
    """
    rides = with_features(rides.where(F.col("starttime").isNotNull()).dropDuplicates(["ride_id"]))
    seconds = seconds_between(F.col("starttime"), F.col("stoptime"))
    known = rides.where(F.col("starttime") < ntz(test_start)).withColumn("seconds", seconds)
    weights = fit(known.where(F.col("seconds").between(SHORTEST, LONGEST)))
    wanted = (F.col("starttime") >= ntz(test_start)) & (F.col("starttime") < ntz(test_end))
    return (rides.where(wanted & F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
            .select("ride_id", predicted_seconds(weights).alias("predicted_sec")))
