"""The ingest job run continuously over stored responses as they land.

A run may only be written when every one of its fetches is ok, but its
responses can land across several micro-batches, and a late failed attempt
can abort a run whose other rows are in the master already. Those rows have to
go again. So each batch

1. lands, below ``landing/<part>/batch=<id>`` (replaced on a replay), what is
   known of its responses (outcome, attempt, day count), the rows of the usable
   ones by year, and which dates each run has rows of;
2. looks up which years and dates the batch's runs have or had rows of;
3. for these years alone decides anew which runs are complete, merges their
   rows with the initial master, and lets the result be all that the master
   holds of these years; the same for the dates in the by-date folder.

Years and dates that an aborted run alone had filled end up without its rows,
or empty. The end state equals the batch ingest over the same responses,
whatever the batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.plans.ingest import classify, flatten, outcomes_of_fetches, runs_from_classified, usable_locations, validate_locations
from climate_spark.schema import DEFAULT_SOURCE, MASTER_COLUMNS, PAYLOAD_SCHEMA
from climate_spark.session import fresh_folder, job
from climate_spark.sources import daily_folder
from climate_spark.sources.master_store import MasterStore, year_of
from climate_spark.sources.tables import read_table
from climate_spark.streaming.source import run_until_caught_up, stream_files, stream_table

META_COLUMNS = ["payload_id", "run_id", "location_id", "attempt", "received", "outcome", "n_days"]


class PayloadIngest:
    """State and outputs of one continuous ingest below ``out``."""

    def __init__(self, spark: SparkSession, out: str, locations: DataFrame, initial_master: DataFrame, source: str = DEFAULT_SOURCE):
        self.spark = spark
        self.out = out.rstrip("/")
        self.locations = validate_locations(locations)
        self.initial_master = initial_master
        self.source = source
        self.store = MasterStore(spark, f"{self.out}/master")
        self.daily = f"{self.out}/daily"

    def _landed(self, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/landing/{part}")

    def _land(self, rows: DataFrame, part: str, batch_id: int, *by: str) -> DataFrame:
        folder = f"{self.out}/landing/{part}/batch={batch_id}"
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).drop("body").persist()
        try:
            runs = self._land(classified.select(*META_COLUMNS), "meta", batch_id).select("run_id").distinct()
            rows = flatten(classified.where(F.col("outcome") == "ok"), usable_locations(self.locations), self.source, keep=("payload_id",))
            rows = self._land(rows.withColumn("year", year_of()), "rows", batch_id, "year")
        finally:
            classified.unpersist()
        self._land(rows.select("run_id", "date").distinct(), "dates", batch_id)
        # As long as the calendar, however many rows there are.
        dates = [r.date for r in self._landed("dates").join(runs, "run_id", "left_semi").select("date").distinct().collect()]
        self.rebuild(dates)

    def accepted_rows(self, years: list[int]) -> DataFrame:
        """Landed rows of ``years``, of the used responses of complete runs."""
        there = self._landed("dates").where(year_of().isin(years)).select("run_id").distinct()
        meta = self._landed("meta").join(there, "run_id", "left_semi")
        ok_runs = runs_from_classified(meta, self.locations).where(F.col("status") == "ok").select("run_id")
        used = outcomes_of_fetches(meta).where(F.col("status") == "ok").select(F.col("used_payload_id").alias("payload_id"))
        rows = self._landed("rows").where(F.col("year").isin(years))
        return rows.join(used, "payload_id", "left_semi").join(ok_runs, "run_id", "left_semi").drop("payload_id", "batch", "year")

    def rebuild(self, dates: list) -> None:
        """Bring the years of ``dates`` in the master, and ``dates`` in the
        by-date folder, to what the runs that are complete by now say."""
        if not self.store.exists():
            self.store.create(self.initial_master)
        if not dates:
            return
        years = sorted({d.year if d else 0 for d in dates})
        accepted = self.accepted_rows(years).persist()
        try:
            base = self.initial_master.where(year_of().isin(years))
            self.store.replace_years(base, years, new_rows=accepted)
            current = daily_folder.rows_of_latest_run_per_date(accepted.where(F.col("date").isin(dates)))
            left = {r.date for r in current.select("date").distinct().collect()}
            if left:
                daily_folder.write_dates(current, self.daily)
            daily_folder.empty_dates(self.spark, self.daily, [d for d in dates if d not in left])
        finally:
            accepted.unpersist()


def ingest_stream(spark: SparkSession, landed: DataFrame, locations: DataFrame, initial_master: DataFrame, out: str) -> MasterStore:
    """Run the continuous ingest over ``landed`` payload rows until caught up."""
    job_state = PayloadIngest(spark, out, locations, initial_master)
    run_until_caught_up(landed, job_state.handle, f"{out}/_checkpoint")
    if not job_state.store.exists():
        job_state.store.create(initial_master)
    return job_state.store


@job
def streaming_payload_ingest(spark: SparkSession, tables: str, out: str | None = None, max_files_per_batch: int | None = None) -> DataFrame:
    """Stream payloads through the ingest; return the master when caught up."""
    out = out or fresh_folder(spark, "payload-stream")
    landed = stream_table(spark, tables, "payloads", max_files_per_batch)
    store = ingest_stream(spark, landed, read_table(spark, tables, "locations"), read_table(spark, tables, "weather_master"), out)
    return store.read().select(*MASTER_COLUMNS)


def ingest_folder(spark: SparkSession, source: str, locations: DataFrame, initial_master: DataFrame, out: str, max_files_per_batch: int | None = None) -> MasterStore:
    """Same as :func:`streaming_payload_ingest` over a folder of payload files."""
    landed = stream_files(spark, source, PAYLOAD_SCHEMA, max_files_per_batch=max_files_per_batch)
    return ingest_stream(spark, landed, locations, initial_master, out)
