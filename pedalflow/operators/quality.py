"""Data-quality reports over raw sources, raw records and staged trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.text import normalize_header
from pedalflow.functions.timestamps import iso_prepared, with_timestamp
from pedalflow.functions.numbers import as_double, truncated
from pedalflow.functions.text import null_tokens
from pedalflow.schema import HEADER_ALIASES, LEGACY_HEADERS, MODERN_HEADERS, STAGED_COLUMNS, TRIP_COLUMNS
from pedalflow.sources.raw import strip_sql, with_skip_flags
from pedalflow.storage import checkpoint_root


def source_status(raw_sources: DataFrame, typed: DataFrame) -> DataFrame:
    """Per raw source: label, records, bad records, first violation and load status.

    ``typed`` is the output of ``normalize_trips`` over all records. The
    per-source counts come from one partial aggregation; the source table is
    small next to the records and is joined to the aggregate only.
    """
    per = (typed.groupBy("source_id")
           .agg(F.count(F.lit(1)).alias("records"),
                F.count_if(F.size("violations") > 0).alias("bad_records"),
                F.min(F.when(F.size("violations") > 0, F.col("violations")[0])).alias("first_violation")))
    src = with_skip_flags(raw_sources).select("source_id", "label", "hidden", "loose_copy", "skipped")
    s = src.join(per, "source_id", "left").fillna({"records": 0, "bad_records": 0})
    status = (F.when(F.col("skipped"), "skipped").when(F.col("records") == 0, "empty")
              .when(F.col("bad_records") > 0, "error").otherwise("loaded"))
    return s.withColumn("status", status)


def load_audit(status: DataFrame) -> DataFrame:
    """One audit row per source: rows read and loaded, status and error message."""
    return status.select(
        F.col("label").alias("source"), F.col("records").cast("bigint").alias("rows_read"),
        F.when(F.col("status") == "loaded", F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        "status",
        F.when(F.col("status") == "error", F.concat(F.lit("rejected: "), F.col("first_violation"))).alias("error"))


def reject_bad_sources(status: DataFrame) -> DataFrame:
    """Sources the loader rejects whole, with their record and failing-record counts."""
    return (status.where(~F.col("skipped") & (F.col("bad_records") > 0))
            .select(F.col("label").alias("source"), F.col("records").cast("bigint"),
                    F.col("bad_records").cast("bigint")))


def bad_timestamp_report(conformed: DataFrame) -> DataFrame:
    """Per source and time column, non-blank raw timestamps that fail to parse.

    Bad values are counted rather than filtered: Spark would move a filter
    below the parsing steps and repeat their regular expressions for each use.
    """
    cols = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in ("starttime", "stoptime")])
    v = with_timestamp(conformed.select("source_id", F.inline(cols)), "raw", "parsed")
    v = v.withColumn("bad", F.coalesce((iso_prepared(F.col("raw")) != "") & F.col("parsed").isNull(), F.lit(False)))
    return (v.groupBy("source_id", "column_name")
            .agg(F.count_if("bad").alias("bad_values"), F.count_distinct(F.when(F.col("bad"), F.col("raw"))).alias("distinct_bad"))
            .where(F.col("bad_values") > 0))


def source_year_coverage(conformed: DataFrame, year: int = 2025) -> DataFrame:
    """Per source: records, and records whose parsed start lies in ``year``."""
    parsed = with_timestamp(conformed.select("source_id", "starttime"), "starttime", "parsed")
    return (parsed.groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.coalesce(F.year("parsed") == year, F.lit(False))).alias("in_year")))


def _normalized_headers(raw_sources: DataFrame) -> DataFrame:
    return (raw_sources.select("source_id", F.explode("header").alias("h"))
            .select("source_id", normalize_header(F.col("h")).alias("header_name")).distinct())


def unmapped_headers_report(raw_sources: DataFrame, raw_records: DataFrame) -> DataFrame:
    """Header names that map to no canonical column, with the sources and records carrying them."""
    names = _normalized_headers(raw_sources).where(~F.col("header_name").isin(*HEADER_ALIASES.keys()))
    counts = raw_records.groupBy("source_id").agg(F.count(F.lit(1)).alias("n"))
    return (names.join(counts, "source_id", "left")
            .groupBy("header_name")
            .agg(F.count(F.lit(1)).alias("sources"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records")))


def layout_census(raw_sources: DataFrame) -> DataFrame:
    """Classify each source's header as legacy, modern, mixed or unknown."""
    amap = F.create_map(*[x for k, v in HEADER_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    n = _normalized_headers(raw_sources)
    n = n.withColumn("canon", F.try_element_at(amap, F.col("header_name")))
    per = n.groupBy("source_id").agg(
        F.count_if(F.col("header_name").isin(*LEGACY_HEADERS.keys())).alias("leg"),
        F.count_if(F.col("header_name").isin(*MODERN_HEADERS.keys())).alias("mod"),
        F.count_distinct("canon").alias("mapped"),
        F.count_if(F.col("canon").isNull()).alias("unmapped"))
    layout = (F.when((F.col("leg") > 0) & (F.col("mod") > 0), "mixed").when(F.col("leg") > 0, "legacy")
              .when(F.col("mod") > 0, "modern").otherwise("unknown"))
    out = raw_sources.select("source_id").join(per, "source_id", "left")
    return out.select("source_id", F.coalesce(layout, F.lit("unknown")).alias("layout"),
                      F.coalesce("mapped", F.lit(0)).cast("bigint").alias("mapped"),
                      F.coalesce("unmapped", F.lit(0)).cast("bigint").alias("unmapped"))


def station_id_merges(conformed: DataFrame) -> DataFrame:
    """Distinct numeric dock ids that truncation merges into one station id."""
    vals = (conformed.select(F.explode(F.array("start_station_id", "end_station_id")).alias("raw"))
            .select(as_double(null_tokens(F.col("raw"))).alias("v")))
    vals = vals.where(F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != float("inf")))
    vals = vals.withColumn("station_id", truncated(F.col("v"))).where(F.col("station_id").isNotNull())
    # Normalize -0.0 so that '0' and '-0' are one value.
    vals = vals.withColumn("v", F.col("v") + F.lit(0.0))
    per_value = vals.groupBy("station_id", "v").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("station_id")
            .agg(F.array_sort(F.collect_list("v")).alias("raw_values"), F.sum("n").cast("bigint").alias("records"),
                 F.count(F.lit(1)).alias("_k"))
            .where(F.col("_k") >= 2).drop("_k"))


def column_null_rates(trips: DataFrame) -> DataFrame:
    """Per source and canonical column: rows and NULL values. Aggregates first, then unpivots."""
    agg = trips.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in TRIP_COLUMNS])
    return (agg.unpivot(["source", "rows"], TRIP_COLUMNS, "column_name", "nulls")
            .select("source", "column_name", "rows", F.col("nulls").cast("bigint")))


def repeated_rows_report(trips: DataFrame) -> DataFrame:
    """Sources holding rows more than once (all 18 columns equal, NULL equal to NULL)."""
    groups = trips.groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (groups.groupBy("source")
            .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.max("copies").alias("max_copies"))
            .where(F.col("max_copies") > 1)
            .select("source", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("surplus"),
                    "max_copies"))


def gcd_of(values) -> F.Column:
    """Greatest common divisor of an array of positive bigints (Euclid, at most 92 steps each)."""
    def gcd(a, b):
        start = F.struct(a.alias("a"), b.alias("b"))
        step = F.aggregate(F.sequence(F.lit(1), F.lit(92)), start,
                           lambda st, _: F.when(st["b"] == 0, st).otherwise(
                               F.struct(st["b"].alias("a"), F.pmod(st["a"], st["b"]).alias("b"))))
        return step["a"]

    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: gcd(acc, x.cast("bigint")))


def undo_repeated_appends(trips: DataFrame) -> DataFrame:
    """Remove whole-source re-appends, keeping lines repeated within one append.

    Within a source, rows equal in all columns form groups; g is the gcd of
    the group sizes, and each group keeps size / g copies. The gcd is taken
    over the distinct group sizes of a source, a list bounded by the number
    of distinct sizes, never by the number of rows.
    """
    checkpoint_root(trips.sparkSession)
    # The group counts are used twice; writing them once to the checkpoint
    # folder costs one scan and one shuffle instead of two of each.
    groups = trips.groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    sizes = groups.groupBy("source", "copies").agg(F.lit(1).alias("_one"))
    g = sizes.groupBy("source").agg(gcd_of(F.collect_list("copies")).alias("g"))
    kept = groups.join(g.withColumnRenamed("source", "_s"), groups["source"].eqNullSafe(F.col("_s"))).drop("_s")
    kept = kept.withColumn("keep", (F.col("copies") / F.col("g")).cast("bigint"))
    return expand_copies(kept, "keep", STAGED_COLUMNS)


def expand_copies(df: DataFrame, count_col: str, columns: list[str], chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times, generating large counts in chunks on many tasks.

    A row kept a billion times would otherwise be generated by one task;
    here it first becomes one row per chunk of at most ``chunk`` copies, the
    chunk rows are spread over the cluster, and each is expanded there.
    """
    n = F.col(count_col)
    chunks = (df.select(*columns, n.alias("_n"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"),
                                             F.floor((n - 1) / chunk).cast("bigint"))).alias("_chunk"))
              .withColumn("_size", F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_chunk") * chunk)))
    spread_chunks = chunks.repartition(F.xxhash64(*columns, "_chunk"))
    return (spread_chunks.select(*columns, F.explode(F.array_repeat(F.lit(1), F.col("_size").cast("int"))).alias("_x"))
            .drop("_x"))


# Reference SQL (DuckDB dialect) for the reports above, over views named
# after the input tables; the tests compare the reports with it.

_ALL_COLUMNS = ", ".join(STAGED_COLUMNS)

COLUMN_NULL_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT source, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    f"FROM trip_history GROUP BY source" for c in TRIP_COLUMNS)

REPEATED_ROWS_REPORT_SQL = f"""
WITH g AS (SELECT source, count(*) AS copies FROM trip_history GROUP BY {_ALL_COLUMNS})
SELECT source, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS surplus, max(copies) AS max_copies
FROM g GROUP BY source HAVING max(copies) > 1
"""

UNDO_REPEATED_APPENDS_SQL = f"""
WITH g AS (SELECT {_ALL_COLUMNS}, count(*) AS copies FROM trip_history GROUP BY ALL),
d AS (SELECT source, list_reduce(list(DISTINCT copies), lambda a, b: gcd(a, b)) AS g FROM g GROUP BY source)
SELECT {", ".join("g." + c for c in STAGED_COLUMNS)}
FROM g JOIN d ON g.source IS NOT DISTINCT FROM d.source, range(CAST(g.copies / d.g AS BIGINT)) r
"""

_NORMALIZED_HEADER = "lower(" + strip_sql("regexp_replace(h, '^\ufeff', '')") + ")"

_ALIAS_LIST = "[" + ", ".join(f"'{k}'" for k in HEADER_ALIASES) + "]"
_LEGACY_LIST = "[" + ", ".join(f"'{k}'" for k in LEGACY_HEADERS) + "]"
_MODERN_LIST = "[" + ", ".join(f"'{k}'" for k in MODERN_HEADERS) + "]"
_ALIAS_MAP = "MAP {" + ", ".join(f"'{k}': '{v}'" for k, v in HEADER_ALIASES.items()) + "}"

UNMAPPED_HEADERS_REPORT_SQL = f"""
WITH n AS (SELECT DISTINCT source_id, {_NORMALIZED_HEADER} AS header_name
           FROM (SELECT source_id, unnest(header) AS h FROM raw_sources) x),
r AS (SELECT source_id, count(*) AS n FROM raw_records GROUP BY 1)
SELECT header_name, count(*) AS sources, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS records
FROM n LEFT JOIN r USING (source_id)
WHERE NOT list_contains({_ALIAS_LIST}, header_name)
GROUP BY 1
"""

LAYOUT_CENSUS_SQL = f"""
WITH n AS (SELECT DISTINCT source_id, {_NORMALIZED_HEADER} AS header_name
           FROM (SELECT source_id, unnest(header) AS h FROM raw_sources) x),
c AS (SELECT source_id,
             count(*) FILTER (WHERE list_contains({_LEGACY_LIST}, header_name)) AS leg,
             count(*) FILTER (WHERE list_contains({_MODERN_LIST}, header_name)) AS mod,
             count(DISTINCT {_ALIAS_MAP}[header_name]) AS mapped,
             count(*) FILTER (WHERE NOT list_contains({_ALIAS_LIST}, header_name)) AS unmapped
      FROM n GROUP BY 1)
SELECT s.source_id,
       CASE WHEN leg > 0 AND mod > 0 THEN 'mixed' WHEN leg > 0 THEN 'legacy' WHEN mod > 0 THEN 'modern'
            ELSE 'unknown' END AS layout,
       coalesce(mapped, 0) AS mapped, coalesce(unmapped, 0) AS unmapped
FROM raw_sources s LEFT JOIN c USING (source_id)
"""


def source_freshness(raw_sources: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per raw source: records, earliest and latest parsed start, landing time, and the
    whole days from the latest start to the landing, to watch for late and re-sent files."""
    parsed = with_timestamp(conformed.select("source_id", "starttime"), "starttime", "parsed")
    per = parsed.groupBy("source_id").agg(F.count(F.lit(1)).alias("records"), F.min("parsed").alias("first_start"),
                                          F.max("parsed").alias("last_start"))
    src = with_skip_flags(raw_sources).select("source_id", "label", "landed_at")
    return (src.join(per, "source_id", "left")
            .select(F.col("label").alias("source"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    "first_start", "last_start", "landed_at",
                    F.datediff(F.to_date("landed_at"), F.to_date("last_start")).alias("lag_days")))


def _raw_report_sql() -> dict[str, str]:
    from pedalflow.operators.gold import DAILY_STATION_TRIPS_SQL, UPSERT_STATIONS_SQL
    from pedalflow.operators.normalize import _null_tokens_sql, _number_sql, _timestamp_sql
    from pedalflow.sources.raw import CONFORM_RAW_RECORDS_SQL
    base = f"WITH c AS ({CONFORM_RAW_RECORDS_SQL})\n"
    prepared = "translate(" + strip_sql("raw") + ", 'TZ', ' ')"
    bad = (base + f"""SELECT source_id, column_name, count(*) AS bad_values, count(DISTINCT raw) AS distinct_bad
FROM (SELECT source_id, 'starttime' AS column_name, starttime AS raw FROM c
      UNION ALL SELECT source_id, 'stoptime', stoptime FROM c) v
WHERE {prepared} <> '' AND ({_timestamp_sql('raw')}) IS NULL
GROUP BY 1, 2""")
    coverage = (base + f"""SELECT source_id, count(*) AS records,
       count(*) FILTER (WHERE year({_timestamp_sql('starttime')}) = 2025) AS in_year
FROM c GROUP BY 1""")
    value = _number_sql(_null_tokens_sql("raw"))
    merges = (base + f"""SELECT station_id, list_sort(list(v)) AS raw_values, CAST(sum(n) AS BIGINT) AS records FROM (
  SELECT CAST(trunc(v) AS BIGINT) AS station_id, v + 0.0 AS v, count(*) AS n FROM (
    SELECT {value} AS v FROM (SELECT start_station_id AS raw FROM c UNION ALL SELECT end_station_id FROM c) r) x
  WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v) AND TRY_CAST(trunc(v) AS BIGINT) IS NOT NULL
  GROUP BY 1, 2) g
GROUP BY 1 HAVING count(*) >= 2""")
    freshness = (base + f"""SELECT CASE WHEN s.member IS NULL THEN s.path ELSE s.path || '::' || s.member END AS source,
       coalesce(p.records, 0) AS records, p.first_start, p.last_start, s.landed_at,
       CAST(date_diff('day', CAST(p.last_start AS DATE), CAST(s.landed_at AS DATE)) AS INTEGER) AS lag_days
FROM raw_sources s LEFT JOIN (
  SELECT source_id, count(*) AS records, min(ts) AS first_start, max(ts) AS last_start
  FROM (SELECT source_id, {_timestamp_sql('starttime')} AS ts FROM c) t GROUP BY 1) p USING (source_id)""")
    keys = f"""WITH d AS ({UPSERT_STATIONS_SQL}), f AS ({DAILY_STATION_TRIPS_SQL})
SELECT 'dim_station' AS table_name, 'null_key' AS problem, '' AS key_text FROM d WHERE station_id IS NULL
UNION ALL SELECT 'dim_station', 'duplicate_key', CAST(station_id AS VARCHAR) FROM d
  WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1
UNION ALL SELECT 'fact_daily_station_trips', 'null_key',
  coalesce(CAST(trip_date AS VARCHAR), '') || '|' || coalesce(CAST(station_id AS VARCHAR), '')
  FROM f WHERE trip_date IS NULL OR station_id IS NULL
UNION ALL SELECT 'fact_daily_station_trips', 'duplicate_key', CAST(trip_date AS VARCHAR) || '|' || CAST(station_id AS VARCHAR)
  FROM f WHERE trip_date IS NOT NULL AND station_id IS NOT NULL GROUP BY trip_date, station_id HAVING count(*) > 1
UNION ALL SELECT DISTINCT 'fact_daily_station_trips', 'missing_station', CAST(station_id AS VARCHAR) FROM f
  WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM d WHERE station_id IS NOT NULL)"""
    return {"bad_timestamp_report": bad, "source_year_coverage": coverage, "station_id_merges": merges,
            "source_freshness": freshness, "gold_key_check": keys}


_RAW_REPORTS = _raw_report_sql()
BAD_TIMESTAMP_REPORT_SQL = _RAW_REPORTS["bad_timestamp_report"]
SOURCE_YEAR_COVERAGE_SQL = _RAW_REPORTS["source_year_coverage"]
STATION_ID_MERGES_SQL = _RAW_REPORTS["station_id_merges"]
SOURCE_FRESHNESS_SQL = _RAW_REPORTS["source_freshness"]
GOLD_KEY_CHECK_SQL = _RAW_REPORTS["gold_key_check"]
