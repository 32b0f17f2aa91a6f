"""Streaming readers over a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files appended to ``folder`` (optionally only those
    whose name matches ``pattern``), oldest first."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables: str, name: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Stream ``<tables>/<name>.parquet``, a file or a folder of part files,
    with the schema the table has now."""
    path = f"{tables.rstrip('/')}/{name}.parque"
    schema = spark.read.parquet(f"{path}t").schema
    # A stream takes a single file only as the match of a pattern.
    return stream_files(spark, f"{path}[t]", schema, max_files_per_batch=max_files_per_batch)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress lives in ``checkpoint``; calling this again after a stop
    resumes after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
