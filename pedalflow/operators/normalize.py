"""Typing raw trip records and naming every value the staging table would refuse.

Input everywhere is the output of ``conform_raw_records``: 17 string columns
holding the raw field texts. Each cleaner is a column expression, so the
whole typing step is one projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.numbers import as_double, strict_bigint, with_integers
from pedalflow.functions.staging import with_stages
from pedalflow.functions.text import null_tokens, user_type_of_clean
from pedalflow.functions.timestamps import with_timestamps
from pedalflow.schema import INT_MAX, INT_MIN, TRIP_COLUMNS, TRIP_TYPES

TEXT_ONLY_COLUMNS = [
    "tripduration", "start_station_name", "start_station_latitude", "start_station_longitude",
    "end_station_name", "end_station_latitude", "end_station_longitude", "ride_id", "rideable_type",
]
_COORDS = ["start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"]
_NAMES = ["start_station_name", "end_station_name", "ride_id", "rideable_type"]
_STATION_IDS = ["start_station_id", "end_station_id"]
_KEYS = ["source_id", "line_no"]


def clean_null_tokens(conformed: DataFrame) -> DataFrame:
    """The nine plain text columns trimmed, with null tokens turned into NULL."""
    return conformed.select(*_KEYS, *[null_tokens(F.col(c)).alias(c) for c in TEXT_ONLY_COLUMNS])


def clean_station_ids(conformed: DataFrame) -> DataFrame:
    """Start and end station ids by the truncating number rule, with a fatal flag."""
    df = with_integers(conformed.select(*_KEYS, "start_station_id", "end_station_id"),
                       [("start_station_id", "_s", "_sf", INT_MIN, INT_MAX),
                        ("end_station_id", "_e", "_ef", INT_MIN, INT_MAX)])
    return df.select(*_KEYS, F.col("_s").alias("start_station_id"), F.col("_e").alias("end_station_id"),
                     (F.col("_sf") | F.col("_ef")).alias("fatal"))


def clean_integers(conformed: DataFrame) -> DataFrame:
    """Bike id, birth year and gender by the truncating number rule, with a fatal flag."""
    df = conformed.select(*_KEYS, "bikeid", "birth_year", "gender")
    df = with_integers(df, [("bikeid", "_b", "_bf", None, None), ("birth_year", "_y", "_yf", INT_MIN, INT_MAX),
                            ("gender", "_g", "_gf", INT_MIN, INT_MAX)])
    return df.select(*_KEYS, F.col("_b").alias("bikeid"), F.col("_y").alias("birth_year"),
                     F.col("_g").alias("gender"), (F.col("_bf") | F.col("_yf") | F.col("_gf")).alias("fatal"))


def clean_timestamps(conformed: DataFrame, us_dates: bool = False) -> DataFrame:
    """Start and stop parsed into zoneless timestamps (optionally reading US dates too)."""
    df = with_timestamps(conformed.select(*_KEYS, "starttime", "stoptime"),
                         [("starttime", "_st"), ("stoptime", "_sp")], us_dates)
    return df.select(*_KEYS, F.col("_st").alias("starttime"), F.col("_sp").alias("stoptime"))


def clean_user_types(conformed: DataFrame) -> DataFrame:
    """Rider types folded into Subscriber and Customer, others title-cased."""
    df = with_user_type(conformed.select(*_KEYS, "usertype"), "usertype", "_u")
    return df.select(*_KEYS, F.col("_u").alias("usertype"))


def with_user_type(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out``: the rider type of raw text column ``raw`` (see ``user_type``)."""
    return with_stages(df, {f"{out}_t": null_tokens(F.col(raw))},
                       {out: user_type_of_clean(F.col(f"{out}_t"))}).drop(f"{out}_t")


def station_ids_as_text(conformed: DataFrame) -> DataFrame:
    """Station ids kept as text; only an all-zero fraction such as '72.0' is removed."""
    df = with_stages(conformed.select(*_KEYS, "start_station_id", "end_station_id"),
                     {"_s": null_tokens(F.col("start_station_id")), "_e": null_tokens(F.col("end_station_id"))})

    return df.select(*_KEYS, _id_text("_s").alias("start_station_id"), _id_text("_e").alias("end_station_id"))


def _id_text(clean: str) -> Column:
    s = F.col(clean)
    return F.when(s.rlike(r"^[0-9]+\.0+$"), F.regexp_extract(s, r"^([0-9]+)\.", 1)).otherwise(s)


def rule_checks(current_year: Column | int | None = None) -> list[tuple[str, Column]]:
    """The nine staging-table rules as (name, broken) over typed columns; NULL passes."""
    if current_year is None:
        year = F.year(F.current_date())
    elif isinstance(current_year, int):
        year = F.lit(current_year)
    else:
        year = current_year

    def broken(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    def lat_bad(c: str) -> Column:
        return broken(~F.col(c).between(-90.0, 90.0))

    def lon_bad(c: str) -> Column:
        return broken(~F.col(c).between(-180.0, 180.0))

    return [
        ("duration_nonneg", broken(F.col("tripduration") < 0)),
        ("start_station_positive", broken(F.col("start_station_id") <= 0)),
        ("end_station_positive", broken(F.col("end_station_id") <= 0)),
        ("start_lat_range", lat_bad("start_station_latitude")),
        ("end_lat_range", lat_bad("end_station_latitude")),
        ("start_lon_range", lon_bad("start_station_longitude")),
        ("end_lon_range", lon_bad("end_station_longitude")),
        ("birth_year_range", broken(~F.col("birth_year").between(F.lit(1900), year))),
        ("gender_code", broken(~F.col("gender").isin(0, 1, 2))),
    ]


def normalize_trips(conformed: DataFrame, current_year: int | None = None,
                    us_dates: bool = False, text_ids: bool = False) -> DataFrame:
    """Type every conformed record and list its violations; nothing is dropped.

    Returns the input's other columns, the 17 typed canonical columns and
    ``violations``: the sorted distinct names of type failures
    (``<column>:type``) and broken rules. The rules run in staged projections
    so that each regular expression is evaluated once per value. With
    ``us_dates`` month/day/year times are read too; with ``text_ids`` station ids
    stay text, and none of them is a violation.
    """
    kept = _NAMES + _STATION_IDS * text_ids
    other = [c for c in conformed.columns if c not in TRIP_COLUMNS]
    df = with_stages(
        conformed,
        {f"_t_{c}": null_tokens(F.col(c)) for c in ["tripduration", *_COORDS, *kept]},
        {"_v_tripduration": strict_bigint(F.col("_t_tripduration")),
         **{f"_v_{c}": as_double(F.col(f"_t_{c}")) for c in _COORDS}},
    )
    fails = {"tripduration": F.col("_t_tripduration").isNotNull() & F.col("_v_tripduration").isNull()}
    for c in _COORDS:
        fails[c] = F.col(f"_t_{c}").isNotNull() & F.col(f"_v_{c}").isNull()
    ints = [(c, f"_v_{c}", f"_f_{c}", INT_MIN, INT_MAX)
            for c in (*_STATION_IDS, "birth_year", "gender") if c not in kept]
    ints.append(("bikeid", "_v_bikeid", "_f_bikeid", None, None))
    df = with_integers(df, ints)
    for c, _, f, _, _ in ints:
        fails[c] = F.col(f)
    df = with_timestamps(df, [("starttime", "_v_starttime"), ("stoptime", "_v_stoptime")], us_dates)
    df = with_user_type(df, "usertype", "_v_usertype")
    value = {c: F.col(f"_v_{c}") for c in TRIP_COLUMNS if c not in kept}
    value.update({c: _id_text(f"_t_{c}") if c in _STATION_IDS else F.col(f"_t_{c}") for c in kept})
    typed = df.select(*other, *[value[c].cast("string" if c in kept else TRIP_TYPES[c]).alias(c) for c in TRIP_COLUMNS],
                      *[F.coalesce(f, F.lit(False)).alias(f"_tf_{c}") for c, f in fails.items()])
    names = [F.when(F.col(f"_tf_{c}"), F.lit(f"{c}:type")) for c in fails]
    names += [F.when(cond, F.lit(name)) for name, cond in rule_checks(current_year)
              if not (text_ids and name in ("start_station_positive", "end_station_positive"))]
    out = typed.withColumn("violations", F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))))
    return out.drop(*[f"_tf_{c}" for c in fails])


def check_trip_rules(typed: DataFrame) -> DataFrame:
    """One row per record and broken rule: source_id, line_no, rule."""
    rules = [n for n, _ in rule_checks(2000)]
    # Filtering inside the array keeps the plan free of a filter above the
    # generator, which would make the optimizer copy the typing expressions.
    broken = F.filter("violations", lambda v: v.isin(*rules))
    return typed.select("source_id", "line_no", F.explode(broken).alias("rule"))


# Reference SQL (DuckDB dialect) for the text and number cleaners, built on
# the conforming SQL; the tests compare the cleaners with it.

def _null_tokens_sql(c: str) -> str:
    from pedalflow.schema import NULL_TOKENS
    from pedalflow.sources.raw import strip_sql
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    s = strip_sql(c)
    return f"CASE WHEN {s} NOT IN ({tokens}) THEN {s} END"


_NUMBER_SQL = r"^[+-]?(\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)([eE][+-]?\d+(_\d+)*)?$"
_SPECIAL_SQL = r"^[+-]?(inf|infinity|nan)$"


def _number_sql(text: str) -> str:
    return (f"CASE WHEN regexp_matches({text}, '{_NUMBER_SQL}') OR regexp_matches(lower({text}), '{_SPECIAL_SQL}') "
            f"THEN TRY_CAST(replace({text}, '_', '') AS DOUBLE) END")


def _integer_sql(c: str, lo: int | None, hi: int | None) -> tuple[str, str]:
    d = _number_sql(_null_tokens_sql(c))
    t = f"TRY_CAST(trunc({d}) AS BIGINT)"
    finite = f"(NOT isnan({d}) AND NOT isinf({d}))"
    bad = f"(isinf({d}) OR ({finite} AND {t} IS NULL)"
    if lo is not None:
        bad += f" OR {t} < {lo} OR {t} > {hi}"
    bad = f"coalesce({bad}), false)"
    return f"CASE WHEN NOT {bad} AND {finite} THEN {t} END", bad


def _cleaning_sql() -> dict[str, str]:
    from pedalflow.schema import INT_MAX, INT_MIN
    from pedalflow.sources.raw import CONFORM_RAW_RECORDS_SQL
    base = f"WITH c AS ({CONFORM_RAW_RECORDS_SQL})\n"
    text = ", ".join(f"{_null_tokens_sql(c)} AS {c}" for c in TEXT_ONLY_COLUMNS)
    s, sf = _integer_sql("start_station_id", INT_MIN, INT_MAX)
    e, ef = _integer_sql("end_station_id", INT_MIN, INT_MAX)
    b, bf = _integer_sql("bikeid", None, None)
    y, yf = _integer_sql("birth_year", INT_MIN, INT_MAX)
    g, gf = _integer_sql("gender", INT_MIN, INT_MAX)

    def as_text(c: str) -> str:
        v = _null_tokens_sql(c)
        return (f"CASE WHEN regexp_matches({v}, '^[0-9]+\\.0+$') THEN regexp_extract({v}, '^([0-9]+)\\.', 1) "
                f"ELSE {v} END")

    return {
        "clean_null_tokens": base + f"SELECT source_id, line_no, {text} FROM c",
        "clean_station_ids": base + f"SELECT source_id, line_no, {s} AS start_station_id, {e} AS end_station_id, "
                                    f"({sf} OR {ef}) AS fatal FROM c",
        "clean_integers": base + f"SELECT source_id, line_no, {b} AS bikeid, {y} AS birth_year, {g} AS gender, "
                                 f"({bf} OR {yf} OR {gf}) AS fatal FROM c",
        "station_ids_as_text": base + f"SELECT source_id, line_no, {as_text('start_station_id')} AS start_station_id, "
                                      f"{as_text('end_station_id')} AS end_station_id FROM c",
    }


_CLEANING = _cleaning_sql()
CLEAN_NULL_TOKENS_SQL = _CLEANING["clean_null_tokens"]
CLEAN_STATION_IDS_SQL = _CLEANING["clean_station_ids"]
CLEAN_INTEGERS_SQL = _CLEANING["clean_integers"]
STATION_IDS_AS_TEXT_SQL = _CLEANING["station_ids_as_text"]


def _timestamp_sql(c: str, us_dates: bool = False) -> str:
    from pedalflow.functions.timestamps import ISO_PATTERN, US_PATTERN
    from pedalflow.sources.raw import strip_sql
    s = f"translate({strip_sql(c)}, 'TZ', ' ')"

    def part(i: int) -> str:
        return f"regexp_extract({s}, '{ISO_PATTERN}', {i})"

    date = f"replace({part(1)}, '-', '')"
    time = f"replace(regexp_replace({part(2)}, '[.,]\\d+$', ''), ':', '')"
    off = f"translate({part(3)}, ' :+-', '')"

    def digits(text: str, start: int, n: int, default: str = "NULL") -> str:
        return (f"coalesce(CASE WHEN length(substr({text}, {start}, {n})) = {n} "
                f"THEN TRY_CAST(substr({text}, {start}, {n}) AS INTEGER) END, {default})")

    y, mo, d = digits(date, 1, 4), digits(date, 5, 2), digits(date, 7, 2)
    h, mi, sec = digits(time, 1, 2, "0"), digits(time, 3, 2, "0"), digits(time, 5, 2, "0")
    om = f"({digits(off, 1, 2, '0')} * 60 + {digits(off, 3, 2, '0')})"
    iso = (f"CASE WHEN regexp_full_match({s}, '{ISO_PATTERN}') AND {y} >= 1 AND {h} <= 23 AND {mi} <= 59 "
           f"AND {sec} <= 59 AND {om} < 1440 THEN try(make_timestamp({y}, {mo}, {d}, {h}, {mi}, {sec})) END")
    if not us_dates:
        return iso
    u = strip_sql(c)

    def g(i: int) -> str:
        return f"regexp_extract({u}, '{US_PATTERN}', {i})"

    uy, um, ud, uh, umi = (f"TRY_CAST({g(i)} AS INTEGER)" for i in (3, 1, 2, 4, 5))
    usec = f"coalesce(TRY_CAST(nullif({g(6)}, '') AS INTEGER), 0)"
    us = (f"CASE WHEN {uy} >= 1 AND {uh} <= 23 AND {umi} <= 59 AND {usec} <= 59 "
          f"THEN try(make_timestamp({uy}, {um}, {ud}, {uh}, {umi}, {usec})) END")
    return f"CASE WHEN regexp_full_match({u}, '{US_PATTERN}') THEN {us} ELSE {iso} END"


def _user_type_sql(c: str) -> str:
    from pedalflow.schema import CUSTOMER_SPELLINGS, SUBSCRIBER_SPELLINGS
    s = _null_tokens_sql(c)
    low = f"lower({s})"
    title = (f"array_to_string(list_transform(range(1, length({low}) + 1), lambda i: CASE WHEN i = 1 "
             f"OR NOT regexp_matches(substr({low}, i - 1, 1), '\\p{{L}}') THEN upper(substr({low}, i, 1)) "
             f"ELSE substr({low}, i, 1) END), '')")
    sub = ", ".join(f"'{x}'" for x in SUBSCRIBER_SPELLINGS)
    cus = ", ".join(f"'{x}'" for x in CUSTOMER_SPELLINGS)
    return (f"CASE WHEN {s} IS NULL THEN NULL WHEN {low} IN ({sub}) THEN 'Subscriber' "
            f"WHEN {low} IN ({cus}) THEN 'Customer' ELSE {title} END")


def _typed_sql() -> str:
    """Typed records with violations, over the conforming SQL (year of today's date)."""
    from pedalflow.schema import INT_MAX, INT_MIN
    from pedalflow.sources.raw import CONFORM_RAW_RECORDS_SQL
    cols, fails = [], []
    dur = _null_tokens_sql("tripduration")
    dur_v = f"CASE WHEN regexp_full_match({dur}, '[+-]?[0-9]+') THEN TRY_CAST({dur} AS BIGINT) END"
    cols.append(f"{dur_v} AS tripduration")
    fails.append(f"CASE WHEN {dur} IS NOT NULL AND {dur_v} IS NULL THEN 'tripduration:type' END")
    cols += [f"{_timestamp_sql('starttime')} AS starttime", f"{_timestamp_sql('stoptime')} AS stoptime"]
    for c, lo, hi, typ in (("start_station_id", INT_MIN, INT_MAX, "INTEGER"), ("end_station_id", INT_MIN, INT_MAX, "INTEGER"),
                           ("bikeid", None, None, "BIGINT"), ("birth_year", INT_MIN, INT_MAX, "INTEGER"),
                           ("gender", INT_MIN, INT_MAX, "INTEGER")):
        v, bad = _integer_sql(c, lo, hi)
        cols.append(f"CAST({v} AS {typ}) AS {c}")
        fails.append(f"CASE WHEN {bad} THEN '{c}:type' END")
    for c in _COORDS:
        t = _null_tokens_sql(c)
        v = _number_sql(t)
        cols.append(f"{v} AS {c}")
        fails.append(f"CASE WHEN {t} IS NOT NULL AND {v} IS NULL THEN '{c}:type' END")
    for c in _NAMES:
        cols.append(f"{_null_tokens_sql(c)} AS {c}")
    cols.append(f"{_user_type_sql('usertype')} AS usertype")
    rules = [
        ("duration_nonneg", "tripduration < 0"),
        ("start_station_positive", "start_station_id <= 0"), ("end_station_positive", "end_station_id <= 0"),
        ("start_lat_range", "NOT (start_station_latitude BETWEEN -90 AND 90)"),
        ("end_lat_range", "NOT (end_station_latitude BETWEEN -90 AND 90)"),
        ("start_lon_range", "NOT (start_station_longitude BETWEEN -180 AND 180)"),
        ("end_lon_range", "NOT (end_station_longitude BETWEEN -180 AND 180)"),
        ("birth_year_range", "NOT (birth_year BETWEEN 1900 AND year(current_date))"),
        ("gender_code", "gender NOT IN (0, 1, 2)"),
    ]
    rule_list = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in rules)
    order = ", ".join(TRIP_COLUMNS)
    return (f"WITH c AS ({CONFORM_RAW_RECORDS_SQL}),\n"
            f"t AS (SELECT source_id, line_no, {', '.join(cols)}, [{', '.join(fails)}] AS fails FROM c)\n"
            f"SELECT source_id, line_no, {order}, list_sort(list_distinct(list_filter(fails || [{rule_list}], "
            f"lambda x: x IS NOT NULL))) AS violations FROM t")


def _more_cleaning_sql() -> dict[str, str]:
    from pedalflow.sources.raw import CONFORM_RAW_RECORDS_SQL
    base = f"WITH c AS ({CONFORM_RAW_RECORDS_SQL})\n"
    return {
        "clean_timestamps": base + f"SELECT source_id, line_no, {_timestamp_sql('starttime')} AS starttime, "
                                   f"{_timestamp_sql('stoptime')} AS stoptime FROM c",
        "clean_timestamps_us_dates": base + f"SELECT source_id, line_no, {_timestamp_sql('starttime', True)} AS "
                                            f"starttime, {_timestamp_sql('stoptime', True)} AS stoptime FROM c",
        "clean_user_types": base + f"SELECT source_id, line_no, {_user_type_sql('usertype')} AS usertype FROM c",
    }


_MORE = _more_cleaning_sql()
CLEAN_TIMESTAMPS_SQL = _MORE["clean_timestamps"]
CLEAN_TIMESTAMPS_US_DATES_SQL = _MORE["clean_timestamps_us_dates"]
CLEAN_USER_TYPES_SQL = _MORE["clean_user_types"]
NORMALIZE_TRIPS_SQL = _typed_sql()
CHECK_TRIP_RULES_SQL = f"""
SELECT source_id, line_no, rule FROM (
  SELECT source_id, line_no, unnest(violations) AS rule FROM ({NORMALIZE_TRIPS_SQL}) n) r
WHERE rule NOT LIKE '%:type'
"""
