"""The loader's number rule: parse a text as a float and truncate toward zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.staging import with_stages
from pedalflow.functions.text import null_tokens
from pedalflow.schema import INT_MAX, INT_MIN

# A decimal number as Python's float() accepts it, ASCII digits only, with
# single underscores between digits.
_NUMBER = r"^[+-]?(\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)([eE][+-]?\d+(_\d+)*)?$"
# The special values float() accepts, in any case.
_SPECIAL = r"(?i)^[+-]?(inf|infinity|nan)$"

_INF = float("inf")


def _plain_decimal(clean: Column) -> Column:
    """Digits with at most a leading '-' and one '.', and at least one digit: checked without
    regular expressions, since such texts are nearly all values and need no further rule."""
    other = F.translate(clean, "0123456789", "")
    return (other.isin("", ".", "-", "-.") & (F.length(clean) > F.length(other))
            & (~other.startswith("-") | clean.startswith("-")))


def as_double(clean: Column) -> Column:
    """A cleaned text read as a double by the number rule; NULL when it is not a number."""
    ok = clean.rlike(_NUMBER) | clean.rlike(_SPECIAL)
    slow = F.when(ok, F.regexp_replace(clean, "_", "").try_cast("double"))
    return F.when(_plain_decimal(clean), clean.try_cast("double")).otherwise(slow)


def truncated(d: Column) -> Column:
    """A finite double truncated toward zero as a bigint; NULL for NaN, infinities and overflow."""
    fits = (d >= F.lit(-(2.0 ** 63))) & (d < F.lit(2.0 ** 63))
    return F.when(fits, d.try_cast("bigint"))


def with_integers(df: DataFrame, specs: list[tuple[str, str, str, int | None, int | None]]) -> DataFrame:
    """Add (value, fatal) columns for several raw integer texts at once.

    ``specs`` holds (raw, out, fatal, lo, hi). Null tokens give NULL; the
    number rule applies and truncates toward zero; NaN gives NULL; an
    infinite value or a result outside [lo, hi] gives NULL and sets the
    fatal flag. All columns share three projections.
    """
    df = with_stages(
        df,
        {f"_{o}_c": null_tokens(F.col(r)) for r, o, _, _, _ in specs},
        {f"_{o}_d": as_double(F.col(f"_{o}_c")) for _, o, _, _, _ in specs},
        {f"_{o}_t": truncated(F.col(f"_{o}_d")) for _, o, _, _, _ in specs},
    )
    out = {}
    for _, o, fatal, lo, hi in specs:
        dc, tc = F.col(f"_{o}_d"), F.col(f"_{o}_t")
        finite = ~F.isnan(dc) & (F.abs(dc) != F.lit(_INF))
        bad = (F.abs(dc) == F.lit(_INF)) | (finite & tc.isNull())
        if lo is not None:
            bad = bad | (tc < F.lit(lo)) | (tc > F.lit(hi))
        out[f"_{o}_bad"] = F.coalesce(bad, F.lit(False))
    df = df.withColumns(out)
    final = {}
    for _, o, fatal, _, _ in specs:
        final[fatal] = F.col(f"_{o}_bad")
        final[o] = F.when(~F.col(f"_{o}_bad"), F.col(f"_{o}_t"))
    temps = [f"_{o}_{k}" for _, o, _, _, _ in specs for k in ("c", "d", "t", "bad")]
    return df.withColumns(final).drop(*temps)


def with_integer(df: DataFrame, raw: str, out: str, fatal: str,
                 lo: int | None = INT_MIN, hi: int | None = INT_MAX) -> DataFrame:
    """Add ``out`` (bigint) and ``fatal`` (boolean) for the raw integer text column ``raw``."""
    return with_integers(df, [(raw, out, fatal, lo, hi)])


def strict_bigint(clean: Column) -> Column:
    """A cleaned text as a bigint when it is an optional sign and ASCII digits."""
    return F.when(clean.rlike(r"^[+-]?[0-9]+$"), clean.try_cast("bigint"))
