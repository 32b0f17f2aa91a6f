"""The master's versions: failed writes, earlier versions, emptied years."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climate_spark.plans import master_jobs
from climate_spark.schema import MASTER_SCHEMA
from climate_spark.session import fresh_folder
from tests.oracle import assert_same, duck


def rows(spark, *days):
    """Made-up observations of one city, as (date, temperature, day of the stamp)."""
    values = [{"date": dt.date.fromisoformat(d), "city": "A", "temp_mean_c": t, "ingested_at_utc": dt.datetime(2026, 1, stamp)} for d, t, stamp in days]
    return spark.createDataFrame([tuple(v.get(f.name) for f in MASTER_SCHEMA) for v in values], MASTER_SCHEMA)


def content(df):
    return sorted((str(r.date), r.temp_mean_c) for r in df.collect())


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_a_lost_master_comes_back_from_the_folder(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    assert_same(master_jobs.recover_master(spark, tables, scratch), duck(tables, master_jobs.RECOVER_MASTER_SQL), ["date", "city"])
    with pytest.raises(FileExistsError):
        master_jobs.master_from_folder(spark, f"{scratch}/daily", f"{scratch}/master")


def upsert_without_rain(spark, tables):
    """A merge into a master that lacks a measure."""
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    return master_jobs.upsert_into_store(spark, read("weather_master").drop("rain_sum_mm"), read("observations"), fresh_folder(spark, "older"))
