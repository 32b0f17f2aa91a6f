"""Per-run landing counts, read from observations as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.schema import OBSERVATION_SCHEMA
from climate_spark.session import fresh_folder, job
from climate_spark.streaming.source import run_until_caught_up, stream_files, stream_table


def _batch_parts(batch: DataFrame):
    stats = batch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.when(F.col("ingested_at_utc").isNull(), F.lit(1))).alias("null_stamp_rows"),
        F.count(F.when(F.col("temp_mean_c").isNull() | F.isnan("temp_mean_c"), F.lit(1))).alias("nan_or_null_temp_rows"),
    )
    places = batch.select("run_id", "location_id").distinct()
    days = batch.select("run_id", "date").distinct()
    return {"stats": stats, "places": places, "days": days}


def combine(state: str, spark: SparkSession) -> DataFrame:
    """Per-run counts from all batch partials kept under ``state``."""
    stats = spark.read.parquet(f"{state}/stats").groupBy("run_id").agg(
        F.sum("rows").alias("rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("null_stamp_rows").alias("null_stamp_rows"),
        F.sum("nan_or_null_temp_rows").alias("nan_or_null_temp_rows"),
    )
    places = spark.read.parquet(f"{state}/places").groupBy("run_id").agg(F.count_distinct("location_id").alias("places"))
    days = spark.read.parquet(f"{state}/days").groupBy("run_id").agg(F.count_distinct("date").alias("days"))
    return stats.join(places, "run_id").join(days, "run_id").select(
        "run_id", "rows", "places", "days", "first_date", "last_date", "null_stamp_rows", "nan_or_null_temp_rows"
    )


def monitor_landing(spark: SparkSession, landed: DataFrame, out: str) -> DataFrame:
    """Count rows, places and days per run over everything landed so far.

    Each micro-batch writes its partial counts and its distinct (run, place)
    and (run, day) pairs under ``out/state/<part>/batch=<id>``, replacing that
    batch's folder on a replay, so a restart neither loses nor double-counts
    rows. Distinct counts are exact because they are taken over the union of
    the pairs. The combined per-run table is written to ``out/counts``.
    """
    state = f"{out}/state"

    def record(batch: DataFrame, batch_id: int) -> None:
        for name, part in _batch_parts(batch).items():
            part.write.mode("overwrite").parquet(f"{state}/{name}/batch={batch_id}")

    run_until_caught_up(landed, record, f"{out}/_checkpoint")
    combine(state, spark).write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


@job
def streaming_landing_monitor(spark: SparkSession, tables: str, out: str | None = None, max_files_per_batch: int | None = None) -> DataFrame:
    """Per-run counts of landed observation rows, places and days, as a stream."""
    out = out or fresh_folder(spark, "landing-monitor")
    return monitor_landing(spark, stream_table(spark, tables, "observations", max_files_per_batch), out)


def monitor_folder(spark: SparkSession, source: str, out: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Same as :func:`streaming_landing_monitor` over a folder of landed files."""
    landed = stream_files(spark, source, OBSERVATION_SCHEMA, max_files_per_batch=max_files_per_batch)
    return monitor_landing(spark, landed, out)


# Reference SQL (DuckDB) ------------------------------------------------------

STREAMING_LANDING_MONITOR_SQL = """
SELECT run_id, count(*) AS rows, count(DISTINCT location_id) AS places, count(DISTINCT date) AS days,
       min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE ingested_at_utc IS NULL) AS null_stamp_rows,
       count(*) FILTER (WHERE temp_mean_c IS NULL OR isnan(temp_mean_c)) AS nan_or_null_temp_rows
FROM observations GROUP BY run_id
"""
