"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``trip_history.parquet``, ``raw_sources.parquet`` and so on) and
returns its result as a DataFrame.

Jobs that publish tables write them to a fresh warehouse under the session's
checkpoint folder (``spark.checkpoint.dir``) and return what they published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators import bikes as B
from pedalflow.operators import fleet as FL
from pedalflow.operators import forecast as FC
from pedalflow.operators import gold as G
from pedalflow.operators import graph as GR
from pedalflow.operators import history as H
from pedalflow.operators import normalize as N
from pedalflow.operators import quality as Q
from pedalflow.operators import reports as R
from pedalflow.operators import ride_time as RT
from pedalflow.operators import service as SV
from pedalflow.operators import sketches as SK
from pedalflow.operators import spatial as SP
from pedalflow.operators import staging as SG
from pedalflow.plans import gold as PG
from pedalflow.plans import ingest as PI
from pedalflow.plans import load as PL
from pedalflow.schema import DIM_STATION_SCHEMA, TRIPS_SCHEMA
from pedalflow.sources import landing as LD
from pedalflow.sources.raw import conform_raw_records as _conform
from pedalflow.storage import Warehouse, fresh_warehouse, input_path, read_input
from pedalflow.streaming import jobs as ST

# The year whose trips the dashboards and the slice show.
DASHBOARD_YEAR = 2025
# The current year of the birth-year rule; None means the year of today's date.
RULE_YEAR: int | None = None


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trip_history")


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "station_snapshot")


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "raw_sources"), read_input(spark, data_dir, "raw_records")


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(*_raw(spark, data_dir))


# --- raw records: conforming and cleaning -------------------------------------------------

def conform_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformed(spark, data_dir)


def clean_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.clean_null_tokens(conformed(spark, data_dir))


def clean_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.clean_station_ids(conformed(spark, data_dir))


def clean_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.clean_integers(conformed(spark, data_dir))


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.clean_timestamps(conformed(spark, data_dir))


def clean_timestamps_us_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.clean_timestamps(conformed(spark, data_dir), us_dates=True)


def clean_user_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.clean_user_types(conformed(spark, data_dir))


def station_ids_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.station_ids_as_text(conformed(spark, data_dir))


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_trips(conformed(spark, data_dir), RULE_YEAR)


def check_trip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.check_trip_rules(N.normalize_trips(conformed(spark, data_dir), RULE_YEAR))


def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    src, rec = _raw(spark, data_dir)
    return Q.source_status(src, PL.typed_records(src, rec, RULE_YEAR))


def reject_bad_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reject_bad_sources(_status(spark, data_dir))


def bad_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bad_timestamp_report(conformed(spark, data_dir))


def source_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.source_year_coverage(conformed(spark, data_dir), DASHBOARD_YEAR)


def unmapped_headers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unmapped_headers_report(*_raw(spark, data_dir))


def layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.layout_census(read_input(spark, data_dir, "raw_sources"))


def station_id_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.station_id_merges(conformed(spark, data_dir))


# --- loading ----------------------------------------------------------------------------

def load_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw source into a fresh warehouse; returns the appended rows."""
    wh = fresh_warehouse(spark, "load_raw_sources")
    batch, _ = PL.load_sources(wh, *_raw(spark, data_dir), current_year=RULE_YEAR)
    return PL.read_batch(wh, PL.TRIPS, batch)


#: Header names of some old files, which the standard names leave out.
OLD_HEADERS = {"trip duration": "tripduration", "bike id": "bikeid", "user type": "usertype", "birth_year": "birth_year"} | {
    f"{end}_station_{c}": f"{end}_station_{c}" for end in ("start", "end") for c in ("latitude", "longitude")}


def load_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw source with US dates, text station ids and old header names; returns the appended rows."""
    wh = fresh_warehouse(spark, "load_with_options")
    options = PL.LoadOptions(us_dates=True, text_ids=True, headers=OLD_HEADERS)
    batch, _ = PL.load_sources(wh, *_raw(spark, data_dir), current_year=RULE_YEAR, options=options)
    return PL.read_batch(wh, options.table, batch)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw source into a fresh warehouse; returns the audit table it wrote."""
    wh = fresh_warehouse(spark, "load_audit")
    _, audit = PL.load_sources(wh, *_raw(spark, data_dir), current_year=RULE_YEAR)
    return audit


def load_new_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "load_new_sources")
    src, rec = _raw(spark, data_dir)
    return PL.load_new_sources(wh, src, rec, read_input(spark, data_dir, "load_history"), RULE_YEAR)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "quarantine_bad_rows")
    return PL.quarantine_bad_rows(wh, *_raw(spark, data_dir), current_year=RULE_YEAR)


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "build_gold")
    return PG.build_gold(wh, trips(spark, data_dir), snapshot(spark, data_dir), DASHBOARD_YEAR)


def run_daily(spark: SparkSession, data_dir: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Daily run: load sources not yet loaded, append them, rebuild gold over all staged trips."""
    wh = fresh_warehouse(spark, "run_daily")
    return run_daily_into(wh, spark, data_dir, run_at)


def run_daily_into(wh, spark: SparkSession, data_dir: str, run_at: dt.datetime | None = None) -> DataFrame:
    src, rec = _raw(spark, data_dir)
    PL.ensure_tables(wh)
    PL.load_new_sources(wh, src, rec, read_input(spark, data_dir, "load_history"), RULE_YEAR, run_at)
    staged = PL.staged_trips(wh, trips(spark, data_dir))
    return PG.build_gold(wh, staged, snapshot(spark, data_dir), DASHBOARD_YEAR)


def merge_fact_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact over trip_history, then load new sources and merge their trips into the fact in one commit."""
    wh = fresh_warehouse(spark, "merge_fact_late_rows")
    history = trips(spark, data_dir)
    PG.build_gold(wh, history, snapshot(spark, data_dir), DASHBOARD_YEAR)
    src, rec = _raw(spark, data_dir)
    PL.load_new_sources(wh, src, rec, read_input(spark, data_dir, "load_history"), RULE_YEAR,
                        also=lambda new: PG.fact_changes(wh, history, new))
    return PG.read_fact(wh)


def replace_resent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the trips of sources that were sent again after they had loaded; returns the staged trips."""
    wh = fresh_warehouse(spark, "replace_resent_sources")
    wh.publish((PL.TRIPS, "snapshot", input_path(data_dir, "trip_history")),
               (PL.HISTORY, "snapshot", input_path(data_dir, "load_history")))
    return PL.replace_resent_sources(wh, *_raw(spark, data_dir), current_year=RULE_YEAR)


def undo_repeated_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite staging without whole-source re-appends and publish it as a new snapshot."""
    wh = fresh_warehouse(spark, "undo_repeated_appends")
    cleaned = Q.undo_repeated_appends(trips(spark, data_dir))
    path = wh.write_snapshot(PL.TRIPS, PL.with_start_month(cleaned), ["start_month"])
    wh.publish((PL.TRIPS, "snapshot", path))
    return wh.read(PL.TRIPS, TRIPS_SCHEMA)


def merge_overlapping_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a staging table in which sources overlap and publish it as a new snapshot."""
    wh = fresh_warehouse(spark, "merge_overlapping_sources")
    merged = SG.merge_overlapping_sources(read_input(spark, data_dir, "overlapping_trips"))
    path = wh.write_snapshot(PL.TRIPS, PL.with_start_month(merged), ["start_month"])
    wh.publish((PL.TRIPS, "snapshot", path))
    return wh.read(PL.TRIPS, TRIPS_SCHEMA)


def fact_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.fact_coverage_by_source(trips(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.station_outages(read_input(spark, data_dir, "station_polls"))


def gold_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trips(spark, data_dir)
    return G.key_problems(G.upsert_stations(snapshot(spark, data_dir), t), G.daily_station_trips(t))


# --- staged trips: gold tables ----------------------------------------------------------

def station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.station_observations(trips(spark, data_dir))


def station_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.station_attributes(trips(spark, data_dir))


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dimension and publish it as a new snapshot; returns the published table."""
    wh = fresh_warehouse(spark, "upsert_stations")
    path = wh.write_snapshot(PG.DIM, G.upsert_stations(snapshot(spark, data_dir), trips(spark, data_dir)))
    wh.publish((PG.DIM, "snapshot", path))
    return wh.read(PG.DIM, DIM_STATION_SCHEMA)


def year_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2025 slice as a new snapshot replacing any previous one; returns it."""
    wh = fresh_warehouse(spark, "year_slice")
    s = G.year_slice(trips(spark, data_dir), DASHBOARD_YEAR)
    path = wh.write_snapshot(PG.SLICE, PL.with_start_month(s), ["start_month"])
    wh.publish((PG.SLICE, "snapshot", path))
    return wh.read(PG.SLICE, TRIPS_SCHEMA)


def daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.daily_departures(trips(spark, data_dir))


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.daily_arrivals(trips(spark, data_dir))


def daily_station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.daily_station_trips(trips(spark, data_dir))


def daily_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.daily_station_flows(trips(spark, data_dir))


def derive_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.derive_trip_duration(trips(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.station_name_history(trips(spark, data_dir))


def stations_missing_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.stations_missing_from_snapshot(trips(spark, data_dir), snapshot(spark, data_dir))


def column_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.column_null_rates(trips(spark, data_dir))


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.repeated_rows_report(trips(spark, data_dir))


# --- reports ----------------------------------------------------------------------------

def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.upsert_stations(snapshot(spark, data_dir), trips(spark, data_dir))


def station_pair_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.station_pair_popularity(trips(spark, data_dir), _dimension(spark, data_dir), DASHBOARD_YEAR, 10)


def duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duration_by_hour(trips(spark, data_dir), DASHBOARD_YEAR)


def usage_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.usage_by_user_type(trips(spark, data_dir), DASHBOARD_YEAR)


def monthly_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_trip_volume(trips(spark, data_dir), DASHBOARD_YEAR)


def top_stations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_stations_by_month(trips(spark, data_dir))


def rolling_departures_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rolling_departures_7d(trips(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.station_net_flow(trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekday_hour_profile(trips(spark, data_dir))


def trip_distance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_distance_by_type(trips(spark, data_dir))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.implausible_trips(trips(spark, data_dir))


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.round_trip_share(trips(spark, data_dir))


def bike_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bike_daily_usage(trips(spark, data_dir))


def age_band_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.age_band_usage(trips(spark, data_dir))


def overnight_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.overnight_trips_by_month(trips(spark, data_dir))


def pair_flows_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pair_flows_monthly(trips(spark, data_dir))


def trips_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trips_rollup(trips(spark, data_dir))


def yoy_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yoy_monthly_growth(trips(spark, data_dir))


def peak_hour_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.peak_hour_by_station(trips(spark, data_dir))


def member_duration_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.member_duration_compare(trips(spark, data_dir))


def dormant_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dormant_stations(trips(spark, data_dir), _dimension(spark, data_dir), 30)


# --- landing folders --------------------------------------------------------------------

def _drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "drop_files")


def discover_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.discover_sources(_drop(spark, data_dir))


def read_csv_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.read_csv_sources(_drop(spark, data_dir))


def read_zip_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.read_zip_sources(_drop(spark, data_dir))


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.expand_archives(_drop(spark, data_dir))


def read_drop_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.read_drop_sources(_drop(spark, data_dir))


def drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.drop_file_audit(_drop(spark, data_dir))


def ingest_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return PI.ingest_drop_files(fresh_warehouse(spark, "ingest_drop_files"), _drop(spark, data_dir), RULE_YEAR)


# --- sketches, graphs, models, bikes and places ------------------------------------------

def approx_distinct_bikes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.approx_distinct_bikes_by_month(trips(spark, data_dir))


def approx_duration_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.approx_duration_quantiles_by_hour(trips(spark, data_dir))


def heavy_hitter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.heavy_hitter_pairs(trips(spark, data_dir))


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.station_networks(trips(spark, data_dir))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.station_flow_rank(trips(spark, data_dir))


def forecast_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.forecast_station_demand(trips(spark, data_dir))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.predict_trip_duration(read_input(spark, data_dir, "metered_trips"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bike_relocations(trips(spark, data_dir))


def peak_bikes_out_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.peak_bikes_out_by_day(trips(spark, data_dir))


def station_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.station_dimension_history(read_input(spark, data_dir, "station_builds"))


def trips_with_published_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.trips_with_published_stations(trips(spark, data_dir), read_input(spark, data_dir, "station_builds"))


def nearby_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.nearby_stations(_dimension(spark, data_dir), 250.0)


def run_landing_folder(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Load what is new in a landing folder into a lasting warehouse and bring its gold tables up to date."""
    return PI.run_landing_folder(Warehouse(spark, warehouse), folder, DASHBOARD_YEAR, RULE_YEAR)


# --- streams ------------------------------------------------------------------------------

def _stream_of(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Where a stream finds the files of a table, which is one file or a folder of files, and their name pattern.

    Spark lists the matches of a path pattern by name, so files written at
    the same time arrive in the order in which the table stores them.
    """
    files = read_input(spark, data_dir, name).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return data_dir.rstrip("/"), f"{name}.parquet"
    return f"{input_path(data_dir, name)}/*", "*"


def stream_raw_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "stream_raw_records_load")
    return ST.stream_raw_records_load(wh, read_input(spark, data_dir, "raw_sources"),
                                      *_stream_of(spark, data_dir, "raw_records"), RULE_YEAR, max_files_per_trigger=None)


def stream_daily_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "stream_daily_station_counts")
    return ST.stream_daily_station_counts(wh, *_stream_of(spark, data_dir, "trip_history"), max_files_per_trigger=None)


def stream_hourly_activity_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "stream_hourly_activity_watermarked")
    return ST.stream_hourly_activity_watermarked(wh, *_stream_of(spark, data_dir, "trip_history"), max_files_per_trigger=None)


def stream_drop_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "stream_drop_files_ingest")
    return ST.stream_drop_files_ingest(wh, *_stream_of(spark, data_dir, "drop_files"), RULE_YEAR, max_files_per_trigger=None)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw source: span of parsed start times, landing time and lag in days."""
    src, rec = _raw(spark, data_dir)
    return Q.source_freshness(src, _conform(src, rec))
