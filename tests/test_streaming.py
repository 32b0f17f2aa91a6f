"""Streams against their batch counterparts, with batch splits and restarts."""

import datetime as dt

import pyspark.sql.functions as F
import pytest
from climate_spark.plans import master_jobs, quality
from climate_spark.sources.tables import read_table
from climate_spark.streaming import monitor, partitions, refresh


def rows_of(df, cols=None):
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(None if isinstance(v, float) and v != v else v for v in r))
    return sorted(out, key=repr)


def land_in_pieces(spark, tables, name, folder, pieces, order_by="run_id"):
    """Write a table as several files, in ``order_by`` order, to stream them."""
    df = read_table(spark, tables, name)
    bounds = df.approxQuantile(order_by, [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_by) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_by) <= edges[i + 1])
        path = f"{folder}/part-{i:03d}.parquet"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture()
def landed_obs(spark, sf_mid, tmp_path):
    src = str(tmp_path / "landed")
    land_in_pieces(spark, sf_mid, "observations", src, 4)
    return src


def test_refresh_stream_equals_batch_upsert(spark, sf_mid, landed_obs, tmp_path):
    master = read_table(spark, sf_mid, "weather_master")
    store = refresh.refresh_from_folder(spark, f"{landed_obs}/*", master, str(tmp_path / "out"), max_files_per_batch=1)
    want = master_jobs.upsert_master(spark, sf_mid, out=str(tmp_path / "batch"))
    assert rows_of(store.read()) == rows_of(want)


def test_daily_partitions_stream_equals_batch(spark, sf_mid, landed_obs, tmp_path):
    got = partitions.daily_folder_from_stream(spark, f"{landed_obs}/*", str(tmp_path / "out"), max_files_per_batch=1)
    want = master_jobs.write_daily_partitions(spark, sf_mid, out=str(tmp_path / "batch"))
    assert rows_of(got) == rows_of(want)


def test_landing_monitor_split_and_restart(spark, sf_mid, landed_obs, tmp_path):
    out = str(tmp_path / "out")
    got = monitor.monitor_folder(spark, f"{landed_obs}/*", out, max_files_per_batch=1)
    first = rows_of(got)
    again = rows_of(monitor.monitor_folder(spark, f"{landed_obs}/*", out, max_files_per_batch=1))
    obs = read_table(spark, sf_mid, "observations")
    want = obs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("location_id").alias("places"),
        F.count_distinct("date").alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.when(F.col("ingested_at_utc").isNull(), 1)).alias("null_stamp_rows"),
        F.count(F.when(F.col("temp_mean_c").isNull() | F.isnan("temp_mean_c"), 1)).alias("nan_or_null_temp_rows"),
    )
    cols = ["run_id", "rows", "places", "days", "first_date", "last_date", "null_stamp_rows", "nan_or_null_temp_rows"]
    assert first == rows_of(want, cols)
    assert again == first


def made_up_payload(i, run, place, attempt, day, status=200, temp=1.0):
    """A response with one day's invented temperature, or an error."""
    body = f'{{"daily": {{"time": ["{day}"], "temperature_2m_mean": [{temp}]}}}}' if status == 200 else None
    return (i, run, place, attempt, dt.datetime(2026, 1, run), status, body)
