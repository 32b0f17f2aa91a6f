"""Cases in which rows or values were once lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from climate_spark.schema import MASTER_SCHEMA
from climate_spark.streaming.source import run_until_caught_up, stream_table


def master_row(year: int, temp: float, stamp: int, zone: str = "UTC") -> tuple:
    values = {"date": dt.date(year, 1, 1), "city": "A", "country": "B", "latitude": 1.0, "longitude": 2.0, "timezone": zone, "temp_mean_c": temp, "source": "s", "ingested_at_utc": dt.datetime(2026, 1, stamp)}
    return tuple(values.get(f.name) for f in MASTER_SCHEMA)


def test_streams_read_files_and_folders(spark, sf_small, scratch):
    rows = spark.read.parquet(f"{sf_small}/locations.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/locations.parquet")
    for n, tables in enumerate((sf_small, scratch)):
        seen = []
        run_until_caught_up(stream_table(spark, tables, "locations"), lambda batch, _: seen.append(batch.count()), f"{scratch}/progress{n}")
        assert sum(seen) == rows.count() > 0
