"""Value cases of the cleaning rules, on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalflow.functions.durations import rounded_mean
from pedalflow.functions.numbers import with_integer
from pedalflow.functions.text import null_tokens, user_type
from pedalflow.functions.timestamps import with_timestamp


def _one(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in fn(df).orderBy("i").select("out").collect()]


def test_null_tokens(spark):
    vals = ["", "NULL", "null", "\\N", "N/A", "na", " na ", "\tNULL　", "NA", "n/a", "Null", "None", None, " x y "]
    out = _one(spark, vals, lambda df: df.withColumn("out", null_tokens(F.col("v"))))
    assert out == [None] * 8 + ["NA", "n/a", "Null", "None", None, "x y"]


def test_number_rule(spark):
    vals = ["123.0", "5329.03", "-1.9", "1e3", "1_000", "JC013", "12d", "0x1p3", "nan", "inf", "3000000000",
            "-0.5", "1__0", ".5", "5.", "Infinity", "１２", "NULL"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v string")
    rows = with_integer(df, "v", "out", "fatal").orderBy("i").select("out", "fatal").collect()
    assert [tuple(r) for r in rows] == [
        (123, False), (5329, False), (-1, False), (1000, False), (1000, False), (None, False), (None, False),
        (None, False), (None, False), (None, True), (None, True), (0, False), (None, False), (0, False),
        (5, False), (None, True), (None, False), (None, False)]


@pytest.mark.parametrize("us", [False, True])
def test_timestamps(spark, us):
    at8 = dt.datetime(2025, 1, 5, 8, 0)
    cases = {
        "2025-01-05 08:00:00.987": at8, "2025-01-05T08:00:00Z": at8, "2025-01-05T08:00:00-05:00": at8,
        "20250105T080000": at8, "2025-01-05": dt.datetime(2025, 1, 5), "2025": None, "2025-01": None,
        "2025-1-5 8:0:0": None, "2025-02-30": None, "2025-01-05 08:00:60": None, "2025-01-05 24:00:00": None,
        "2025-01-05 08": at8, "2025-01-05 0800": at8, "2025-01-05 08:00:00 +05:30": at8, "NULL": None,
        "9/1/2014 00:00:25": dt.datetime(2014, 9, 1, 0, 0, 25) if us else None,
        "12/31/2019 9:05": dt.datetime(2019, 12, 31, 9, 5) if us else None,
        "2/30/2019 9:05": None,
    }
    out = _one(spark, list(cases), lambda df: with_timestamp(df, "v", "out", us))
    assert out == list(cases.values())


def test_user_types(spark):
    cases = {"MEMBER": "Subscriber", "Annual Member": "Subscriber", "casual": "Customer", "one day": "Customer",
             "day-pass": "Day-Pass", "3day pass": "3Day Pass", "n/a": "N/A", "N/A": None,
             "CORPORATE-plan": "Corporate-Plan", "day  pass": "Day  Pass", " Subscriber ": "Subscriber"}
    out = _one(spark, list(cases), lambda df: df.withColumn("out", user_type(F.col("v"))))
    assert out == list(cases.values())


def test_rounded_mean_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1201, 2), (600, 1), (5, 2), (-5, 2), (0, 0), (7, 2), (10**15 + 1, 2)], "s long, n long")
    out = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"))).collect()]
    assert out == [601, 600, 3, -3, None, 4, 5 * 10**14 + 1]
