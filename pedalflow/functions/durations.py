"""Trip durations: derivation from start and stop, and the rounded mean."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, stop: Column) -> Column:
    """Whole seconds from start to stop, wall-clock, as a bigint.

    Computed from the fields of both times, so no session time zone or
    daylight-saving shift applies.
    """
    def of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)

    return (F.date_diff(stop, start).cast("bigint") * 86400 + of_day(stop) - of_day(start)).cast("bigint")


def derived_duration(duration: Column, start: Column, stop: Column) -> Column:
    """Keep an existing duration (even 0); else stop minus start when strictly positive."""
    return F.coalesce(duration, F.when(stop > start, seconds_between(start, stop)))


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer floor division of bigint columns (b > 0)."""
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("bigint")


def rounded_mean(total: Column, n: Column) -> Column:
    """total / n rounded to the nearest integer, halves away from zero, exactly.

    ``total`` is the sum of the values and ``n`` their count; NULL when ``n``
    is 0. Integer arithmetic avoids the error of a floating-point mean.
    """
    total = total.cast("bigint")
    n = n.cast("bigint")
    magnitude = floor_div(F.abs(total) * 2 + n, n * 2)
    return F.when(n > 0, F.signum(total).cast("bigint") * magnitude)


def mean_seconds(values: Column) -> Column:
    """Aggregate: the rounded mean of the non-NULL values, NULL when there are none."""
    return rounded_mean(F.sum(values), F.count(values))
