"""Raw sources and records: labels, skip rules and conforming to 17 columns.

A raw source is one CSV file or one ZIP member with its own header; its
records hold field texts by position. Conforming resolves each source's
header once, on the small sources table, into one field position per
canonical column, and then picks fields by position on the large records
table, so no per-record header work is done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.text import alias_map_column, normalize_header
from pedalflow.schema import HEADER_ALIASES, TRIP_COLUMNS
from pedalflow.storage import spread


def source_label(path: Column, member: Column) -> Column:
    """``path`` for a loose CSV, ``path::member`` for a ZIP member."""
    return F.when(member.isNull(), path).otherwise(F.concat(path, F.lit("::"), member))


def hidden_member(member: Column) -> Column:
    """A ZIP member with a path segment starting with '.' or '__MACOSX'."""
    return F.coalesce(
        F.exists(F.split(member, "/"), lambda s: s.startswith(".") | s.startswith("__MACOSX")),
        F.lit(False),
    )


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def with_skip_flags(raw_sources: DataFrame) -> DataFrame:
    """Add ``label``, ``hidden``, ``loose_copy`` and ``skipped`` to raw sources.

    A loose copy is a source without member whose path equals, case ignored,
    the folder of a ZIP path plus '/' plus one of that ZIP's member names.
    """
    src = raw_sources.withColumn("label", source_label(F.col("path"), F.col("member")))
    folder = _folder(F.col("path"))
    copies = (
        raw_sources.where(F.col("member").isNotNull())
        .select(F.lower(F.when(folder == "", F.col("member"))
                        .otherwise(F.concat(folder, F.lit("/"), F.col("member")))).alias("_copy_key"))
        .distinct()
    )
    src = src.join(copies, F.lower(src["path"]) == copies["_copy_key"], "left")
    src = src.withColumn("loose_copy", F.col("member").isNull() & F.col("_copy_key").isNotNull()).drop("_copy_key")
    return (src.withColumn("hidden", hidden_member(F.col("member")))
               .withColumn("skipped", F.col("hidden") | F.col("loose_copy")))


def header_positions(df: DataFrame, header_col: str = "header", aliases: dict[str, str] | None = None) -> DataFrame:
    """Add one 1-based field position per canonical column, ``_pos_<column>``.

    A column takes the last header position whose normalized name maps to it;
    NULL when none does.
    """
    amap = alias_map_column(aliases or HEADER_ALIASES)
    mapped = F.transform(F.col(header_col), lambda h: F.try_element_at(amap, normalize_header(h)))
    df = df.withColumn("_mapped", mapped)
    n = F.size(F.col("_mapped"))
    positions = {}
    for c in TRIP_COLUMNS:
        p = F.array_position(F.reverse(F.col("_mapped")), F.lit(c))
        positions[f"_pos_{c}"] = F.when(p > 0, (n - p + 1).cast("int"))
    return df.withColumns(positions).drop("_mapped")


def pick_fields(df: DataFrame, fields_col: str = "fields") -> DataFrame:
    """Replace the ``_pos_*`` columns by the 17 field texts they point at."""
    keep = [c for c in df.columns if not c.startswith("_pos_") and c not in TRIP_COLUMNS]
    return df.select(*keep, *[F.try_element_at(F.col(fields_col), F.col(f"_pos_{c}")).alias(c)
                              for c in TRIP_COLUMNS])


def conform_raw_records(raw_sources: DataFrame, raw_records: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Each raw record as source_id, line_no and the 17 canonical columns as raw text.

    ``aliases`` maps normalized header names to columns, in place of the known ones.
    """
    pos = header_positions(raw_sources.select("source_id", "header"), aliases=aliases).drop("header")
    joined = spread(raw_records).join(pos, "source_id", "left")
    return pick_fields(joined).select("source_id", "line_no", *TRIP_COLUMNS)


def conform_with_sources(raw_sources: DataFrame, raw_records: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Conformed records with their source's label and skip flags attached."""
    flags = with_skip_flags(raw_sources).select("source_id", "label", "skipped")
    return conform_raw_records(raw_sources, raw_records, aliases).join(flags, "source_id", "left")


# Reference SQL (DuckDB dialect) for conforming raw records, over views
# named after the input tables; the tests compare ``conform_raw_records``
# with it.

# White space stripped from the ends of a value, as Python's str.strip does.
SPACE_CLASS_SQL = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE_CLASS_SQL}+|{SPACE_CLASS_SQL}+$', '', 'g')"


def _conform_sql() -> str:
    amap = "MAP {" + ", ".join(f"'{k}': '{v}'" for k, v in HEADER_ALIASES.items()) + "}"
    norm = "lower(" + strip_sql("regexp_replace(h, '^﻿', '')") + ")"
    cols = []
    for c in TRIP_COLUMNS:
        p = f"list_position(list_reverse(s.m), '{c}')"
        cols.append(f"CASE WHEN {p} > 0 THEN r.fields[len(s.m) - {p} + 1] END AS {c}")
    return (f"WITH s AS (SELECT source_id, list_transform(header, lambda h: {amap}[{norm}]) AS m FROM raw_sources)\n"
            f"SELECT r.source_id, r.line_no,\n  " + ",\n  ".join(cols) +
            "\nFROM raw_records r LEFT JOIN s ON s.source_id = r.source_id")


CONFORM_RAW_RECORDS_SQL = _conform_sql()
