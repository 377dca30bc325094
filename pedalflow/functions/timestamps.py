"""Zoneless timestamp parsing: the loader's ISO rule and the optional US-date rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.staging import with_stages
from pedalflow.functions.text import strip

# Date, then optionally one separator character, a time and an offset. The
# time is HH, HH:MM or HH:MM:SS with colons used throughout or not at all,
# seconds optionally with a fraction; the offset is +HH, +HHMM or +HH:MM.
_DATE = r"(\d{4}-\d{2}-\d{2}|\d{8})"
_TIME = r"(\d{2}(?::\d{2}(?::\d{2}(?:[.,]\d+)?)?)?|\d{2}(?:\d{2}(?:\d{2}(?:[.,]\d+)?)?)?)"
_OFFSET = r"( ?[+-]\d{2}(?::?\d{2})?)"
ISO_PATTERN = "^" + _DATE + r"(?:[\s\S]" + _TIME + _OFFSET + "?)?$"

_SEP = "\u0001"

# Month/day/year with a 24-hour time, as some legacy files were written.
US_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?$"


def iso_prepared(raw: Column) -> Column:
    """The text the ISO rule looks at: trimmed, 'T' turned into a space, 'Z' deleted."""
    return F.translate(strip(raw), "TZ", " ")


def _digits(c: Column, start: int, n: int) -> Column:
    part = F.substring(c, start, n)
    return F.when(F.length(part) == n, part.try_cast("int"))


def with_timestamps(df: DataFrame, specs: list[tuple[str, str]], us_dates: bool = False) -> DataFrame:
    """Add timestamp_ntz columns parsed from raw texts: ``specs`` holds (raw, out).

    ISO rule: a date YYYY-MM-DD or YYYYMMDD, optionally a separator, a time
    and an offset; fractions and offsets are dropped, never applied. With
    ``us_dates``, M/D/YYYY H:MM[:SS] texts are read as US dates as well.
    All columns share four projections.
    """
    s1, s2, s3, s4 = {}, {}, {}, {}
    temps = []
    final = {}
    for raw, out in specs:
        p = f"_{out}"

        def c(n: str, p=p) -> Column:
            return F.col(f"{p}_{n}")

        # One regular-expression pass rewrites a matching text into its three
        # parts joined by U+0001; a text that does not match stays unchanged
        # and, holding no U+0001 after the guard below, is rejected.
        s1[f"{p}_s"] = iso_prepared(F.col(raw))
        parts = F.when(~c("s").contains(_SEP), F.regexp_replace(c("s"), ISO_PATTERN, f"$1{_SEP}$2{_SEP}$3"))
        s2[f"{p}_parts"] = F.split(parts, _SEP, -1)
        s2[f"{p}_ok"] = F.size(F.split(parts, _SEP, -1)) == 3
        s3[f"{p}_date"] = F.translate(F.try_element_at(c("parts"), F.lit(1)), "-", "")
        whole_seconds = F.substring_index(F.substring_index(F.try_element_at(c("parts"), F.lit(2)), ".", 1), ",", 1)
        s3[f"{p}_time"] = F.translate(whole_seconds, ":", "")
        s3[f"{p}_off"] = F.translate(F.try_element_at(c("parts"), F.lit(3)), " :+-", "")
        s4[f"{p}_y"] = _digits(c("date"), 1, 4)
        s4[f"{p}_mo"] = _digits(c("date"), 5, 2)
        s4[f"{p}_d"] = _digits(c("date"), 7, 2)
        s4[f"{p}_h"] = F.coalesce(_digits(c("time"), 1, 2), F.lit(0))
        s4[f"{p}_mi"] = F.coalesce(_digits(c("time"), 3, 2), F.lit(0))
        s4[f"{p}_sec"] = F.coalesce(_digits(c("time"), 5, 2), F.lit(0))
        s4[f"{p}_om"] = (F.coalesce(_digits(c("off"), 1, 2), F.lit(0)) * 60
                         + F.coalesce(_digits(c("off"), 3, 2), F.lit(0)))
        valid = (c("ok") & (c("y") >= 1) & (c("h") <= 23) & (c("mi") <= 59) & (c("sec") <= 59)
                 & (c("om") < 1440))
        iso = F.when(valid, F.try_make_timestamp_ntz(c("y"), c("mo"), c("d"), c("h"), c("mi"), c("sec")))
        temps += [f"{p}_{n}" for n in ("s", "parts", "ok", "date", "time", "off", "y", "mo", "d", "h", "mi",
                                        "sec", "om")]
        if us_dates:
            s1[f"{p}_u"] = strip(F.col(raw))
            s2[f"{p}_uok"] = c("u").rlike(US_PATTERN)
            for i in range(1, 7):
                s2[f"{p}_u{i}"] = F.regexp_extract(f"{p}_u", US_PATTERN, i)
            u = [c(f"u{i}").try_cast("int") for i in range(1, 6)]
            usec = F.coalesce(F.when(c("u6") != "", c("u6").try_cast("int")), F.lit(0))
            uvalid = (u[2] >= 1) & (u[3] <= 23) & (u[4] <= 59) & (usec <= 59)
            us = F.when(uvalid, F.try_make_timestamp_ntz(u[2], u[0], u[1], u[3], u[4], usec))
            iso = F.when(c("uok"), us).otherwise(iso)
            temps += [f"{p}_u", f"{p}_uok"] + [f"{p}_u{i}" for i in range(1, 7)]
        final[out] = iso
    df = with_stages(df, s1, s2, s3, s4)
    return df.withColumns(final).drop(*temps)


def with_timestamp(df: DataFrame, raw: str, out: str, us_dates: bool = False) -> DataFrame:
    """Add ``out``: the raw text column ``raw`` parsed into a timestamp_ntz, or NULL."""
    return with_timestamps(df, [(raw, out)], us_dates)
