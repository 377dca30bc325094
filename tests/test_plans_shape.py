"""Physical plans: no Python in the cleaning and gold paths, filters pushed to the scan."""

from __future__ import annotations

from pedalflow import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_gold_plans_run_without_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    for name in ("normalize_trips", "check_trip_rules", "daily_station_trips", "station_attributes",
                 "daily_station_flows", "station_pair_popularity"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_year_range_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.monthly_trip_volume(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(starttime), GreaterThanOrEqual(starttime" in plan


def test_fact_reads_trips_once_with_one_exchange(spark, data_root):
    plan = _plan(jobs.daily_station_trips(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_bad_timestamp_report_parses_each_text_once(spark, data_root):
    plan = jobs.bad_timestamp_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    # One step reads the parts of a text and whether it has them all; a filter on the result would repeat both.
    assert plan.count("regexp_replace(_parsed_s") == 2 and plan.count(r"(\d{4}-\d{2}-\d{2}|\d{8})") == 2
