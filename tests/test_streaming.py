"""Streaming jobs end with the batch results and survive restarts without double counting."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq

from pedalflow import jobs
from pedalflow.operators.gold import daily_station_trips
from pedalflow.storage import read_input

from helpers import spark_rows


def _split(src: str, folder, name: str, parts: int) -> None:
    """Write the rows of one Parquet table as ``parts`` files named ``name-<i>.parquet``."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), str(folder / f"{name}-{i}.parquet"))


def test_drop_files_stream_matches_batch_ingest(spark, data_root):
    d = f"{data_root}/sf0.001"
    streamed = jobs.stream_drop_files_ingest(spark, d)
    batch = jobs.ingest_drop_files(spark, d)
    assert spark_rows(streamed) == spark_rows(batch)


def test_hourly_stream_counts_never_exceed_batch(spark, data_root):
    from pyspark.sql import functions as F
    d = f"{data_root}/sf0.001"
    out = jobs.stream_hourly_activity_watermarked(spark, d)
    t = read_input(spark, d, "trip_history").where(F.col("starttime").isNotNull() & F.col("start_station_id").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in t.groupBy(F.date_trunc("hour", "starttime").cast("timestamp_ntz"),
                                                  "start_station_id").count().collect()}
    for r in out.collect():
        assert 0 < r["departures"] <= exact[(r["hour_start"], r["station_id"])]


def _in_files(data_dir, name: str, *parts: dict) -> None:
    """Write a table as a folder of files, as Spark leaves it, all with the same time."""
    folder = data_dir / f"{name}.parquet"
    folder.mkdir()
    for i, columns in enumerate(parts):
        path = str(folder / f"part-{i}.parquet")
        pq.write_table(pa.table(columns), path)
        os.utime(path, (1_750_000_000, 1_750_000_000))
    (folder / "_SUCCESS").touch()


def _trips(*starts: tuple[int, int]) -> dict:
    """Ten-minute trips from station 7 to 8, given the day of June and hour of their starts."""
    at = [dt.datetime(2025, 6, day, hour, 10) for day, hour in starts]
    return {"starttime": pa.array(at, pa.timestamp("us")), "tripduration": pa.array([600] * len(at), pa.int64()),
            "start_station_id": pa.array([7] * len(at), pa.int32()), "end_station_id": pa.array([8] * len(at), pa.int32())}


def test_daily_counts_stream_reads_a_table_of_many_files(spark, tmp_path):
    _in_files(tmp_path, "trip_history", _trips((1, 9), (2, 9)), _trips((2, 10), (1, 12)), _trips((1, 13)))
    fact = jobs.stream_daily_station_counts(spark, str(tmp_path))
    assert spark_rows(fact) == spark_rows(daily_station_trips(read_input(spark, str(tmp_path), "trip_history")))
    assert {(r["trip_date"].day, r["station_id"], r["trips_started"]) for r in fact.collect()} == {(1, 7, 3), (2, 7, 2)}


def test_drop_files_stream_reads_a_table_of_many_files(spark, tmp_path):
    bodies = [[b"ride_id\nR0\n", b"ride_id\nR1\nR1\n"], [b"ride_id\nR2\n"]]
    _in_files(tmp_path, "drop_files", *[
        {"path": [f"{i}-{j}.csv" for j in range(len(part))], "body": pa.array(part, pa.binary())} for i, part in enumerate(bodies)])
    rows = jobs.stream_drop_files_ingest(spark, str(tmp_path))
    assert sorted((r["source"], r["ride_id"]) for r in rows.collect()) == [
        ("0-0.csv", "R0"), ("0-1.csv", "R1"), ("0-1.csv", "R1"), ("1-0.csv", "R2")]


def test_hourly_stream_reads_a_table_of_many_files(spark, tmp_path):
    _in_files(tmp_path, "trip_history", _trips((1, 9), (1, 9)), _trips((1, 10)), _trips((1, 20)))
    out = jobs.stream_hourly_activity_watermarked(spark, str(tmp_path))
    # The hour of the last trip is still open.
    assert {(r["hour_start"].hour, r["station_id"], r["departures"]) for r in out.collect()} == {(9, 7, 2), (10, 7, 1)}


def test_raw_records_stream_reads_a_table_of_many_files(spark, tmp_path):
    _in_files(tmp_path, "raw_sources", {
        "source_id": [1, 2], "path": ["a.csv", "b.csv"], "member": pa.array([None, None], pa.string()),
        "header": [["ride_id", "gender"]] * 2, "landed_at": pa.array([dt.datetime(2025, 7, 1)] * 2, pa.timestamp("us"))})
    # The second source breaks a rule in the last file only.
    parts = [[(1, 2, ["A", "1"]), (2, 2, ["B", "1"])], [(1, 3, ["C", "2"])], [(2, 3, ["D", "9"])]]
    _in_files(tmp_path, "raw_records", *[dict(zip(("source_id", "line_no", "fields"), map(list, zip(*p)))) for p in parts])
    rows = jobs.stream_raw_records_load(spark, str(tmp_path))
    assert sorted((r["source"], r["ride_id"]) for r in rows.collect()) == [("a.csv", "A"), ("a.csv", "C")]


def _in_new_thread(job, *args):
    """Run a job in a new thread, where Spark knows no active session."""
    with ThreadPoolExecutor(1) as pool:
        return pool.submit(job, *args).result()


def test_drop_files_stream_runs_in_any_thread(spark, tmp_path):
    _in_files(tmp_path, "drop_files", {"path": ["a.csv"], "body": pa.array([b"ride_id\nR0\n"], pa.binary())})
    rows = _in_new_thread(jobs.stream_drop_files_ingest, spark, str(tmp_path))
    assert [(r["source"], r["ride_id"]) for r in rows.collect()] == [("a.csv", "R0")]


def test_hourly_stream_runs_in_any_thread(spark, tmp_path):
    _in_files(tmp_path, "trip_history", _trips((1, 9), (1, 20)))
    out = _in_new_thread(jobs.stream_hourly_activity_watermarked, spark, str(tmp_path))
    assert [(r["hour_start"].hour, r["station_id"], r["departures"]) for r in out.collect()] == [(9, 7, 1)]


def test_daily_counts_stream_runs_in_any_thread(spark, tmp_path):
    _in_files(tmp_path, "trip_history", _trips((1, 9), (1, 20)))
    fact = _in_new_thread(jobs.stream_daily_station_counts, spark, str(tmp_path))
    assert [(r["trip_date"].day, r["station_id"], r["trips_started"]) for r in fact.collect()] == [(1, 7, 2)]
