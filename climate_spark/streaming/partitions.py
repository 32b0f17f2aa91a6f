"""Maintain the by-date folder from a stream of landed observation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climate_spark.schema import OBSERVATION_SCHEMA
from climate_spark.session import fresh_folder, job
from climate_spark.sources import daily_folder
from climate_spark.streaming.source import run_until_caught_up, stream_files, stream_table


def maintain_daily_folder(spark: SparkSession, landed: DataFrame, folder: str, checkpoint: str) -> None:
    """Apply each micro-batch to the folder: every date it holds is replaced
    by the rows of the largest run holding it, unless a larger run already
    wrote that date, so replays and restarts give the same contents."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        daily_folder.apply_runs(spark, batch, folder)

    run_until_caught_up(landed, apply, checkpoint)


@job
def streaming_daily_partitions(spark: SparkSession, tables: str, out: str | None = None, max_files_per_batch: int | None = None) -> DataFrame:
    """Stream observations into a by-date folder; return its contents."""
    out = out or fresh_folder(spark, "daily-stream")
    landed = stream_table(spark, tables, "observations", max_files_per_batch)
    maintain_daily_folder(spark, landed, f"{out}/daily", f"{out}/_checkpoint")
    return daily_folder.read_folder(spark, f"{out}/daily")


def daily_folder_from_stream(spark: SparkSession, source: str, out: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Same as :func:`streaming_daily_partitions` over a folder of landed files."""
    landed = stream_files(spark, source, OBSERVATION_SCHEMA, max_files_per_batch=max_files_per_batch)
    maintain_daily_folder(spark, landed, f"{out}/daily", f"{out}/_checkpoint")
    return daily_folder.read_folder(spark, f"{out}/daily")
