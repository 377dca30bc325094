"""Zoneless timestamp literals.

A Python datetime passed to ``F.lit`` becomes an instant in the session
time zone, and casting it to ``timestamp_ntz`` shifts the wall-clock value
whenever the Python process and the session use different zones. Parsing
the text form instead keeps the wall-clock value in every session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal holding exactly the given wall-clock value."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
