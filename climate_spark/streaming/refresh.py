"""Keep the master current from observation rows as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climate_spark.plans.rankings import write_rolled_up
from climate_spark.schema import OBSERVATION_SCHEMA
from climate_spark.session import fresh_folder, job
from climate_spark.sources.master_store import MasterStore
from climate_spark.sources.report_sums import ReportSums
from climate_spark.sources.tables import read_table
from climate_spark.streaming.source import run_until_caught_up, stream_files, stream_table


def refresh_master(
    spark: SparkSession,
    landed: DataFrame,
    initial_master: DataFrame,
    out: str,
    reports: bool = True,
) -> MasterStore:
    """Upsert each micro-batch of ``landed`` into the store at ``out/master``.

    The merge is a maximum under a total order, so the result does not
    depend on how rows are split into batches, and a replayed batch changes
    nothing. Late rows of any age still replace older ones. After the stream
    has caught up, the monthly sums of the years it touched are renewed and the
    three reports are rewritten from all sums under ``out/reports``.
    """
    store = MasterStore(spark, f"{out}/master")
    run_until_caught_up(landed, lambda batch, _: store.upsert(batch, initial_master), f"{out}/_checkpoint")
    if not store.exists():  # nothing has landed
        store.create(initial_master)
    if reports:
        sums = ReportSums(spark, f"{out}/sums")
        sums.catch_up(store)
        write_rolled_up(sums.partials(), f"{out}/reports")
    return store


@job
def incremental_refresh_stream(spark: SparkSession, tables: str, out: str | None = None, max_files_per_batch: int | None = None) -> DataFrame:
    """Stream observations into a master started from weather_master; return it."""
    out = out or fresh_folder(spark, "refresh-stream")
    landed = stream_table(spark, tables, "observations", max_files_per_batch)
    store = refresh_master(spark, landed, read_table(spark, tables, "weather_master"), out)
    return store.read()


def refresh_from_folder(spark: SparkSession, folder: str, initial_master: DataFrame, out: str, max_files_per_batch: int | None = None) -> MasterStore:
    """Same as :func:`refresh_master` over a folder of landed observation files."""
    landed = stream_files(spark, folder, OBSERVATION_SCHEMA, max_files_per_batch=max_files_per_batch)
    return refresh_master(spark, landed, initial_master, out, reports=False)
