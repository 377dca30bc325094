"""Trimming, null tokens, title case and rider-type folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.schema import CUSTOMER_SPELLINGS, NULL_TOKENS, SUBSCRIBER_SPELLINGS

# The characters Python's str.strip removes: ASCII and Unicode white space
# plus the information separators U+001C to U+001F.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included (a linear scan)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def null_tokens(c: Column) -> Column:
    """Trim a text and turn the loader's null tokens into NULL."""
    s = strip(c)
    return F.when(~s.isin(*NULL_TOKENS), s)



def title_case(c: Column) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case the rest."""
    pieces = F.split(F.lower(c), r"(?<=\P{L})", -1)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def user_type(c: Column) -> Column:
    """Fold rider-type spellings into Subscriber and Customer, title-casing the rest."""
    return user_type_of_clean(null_tokens(c))


def user_type_of_clean(s: Column) -> Column:
    """``user_type`` of a text already trimmed and with null tokens made NULL."""
    low = F.lower(s)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(low.isin(*SUBSCRIBER_SPELLINGS), F.lit("Subscriber"))
        .when(low.isin(*CUSTOMER_SPELLINGS), F.lit("Customer"))
        .otherwise(title_case(low))
    )


def normalize_header(c: Column) -> Column:
    """A header name as matched against the alias map: no byte-order mark, trimmed, lower case."""
    return F.lower(strip(F.regexp_replace(c, "^﻿", "")))


def alias_map_column(aliases: dict[str, str]) -> Column:
    """A literal map column from header spelling to canonical column."""
    items = []
    for k, v in aliases.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)
