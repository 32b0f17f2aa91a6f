"""The by-date rows in few folders: old months are packed, recent days are not.

A run replaces the dates among its rows, as in the plain by-date folder. Days
before the latest month can be packed into one folder a month, and later runs
still replace single dates of them. Every change adds to the log of a
:class:`YearTable`, so readers see the rows as before if a write fails. What the
log calls a year is a period here: 20240305 for a day, 20240300 for a packed month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from climate_spark.sources.daily_folder import rows_of_latest_run_per_date
from climate_spark.sources.year_table import YearTable


class PackedDates(YearTable):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, OBSERVATION_SCHEMA, ["date", "city", "location_id"])

    def periods(self) -> list[int]:
        """The days and packed months that hold rows."""
        return sorted(self.versions()) if self.exists() else []

    def read(self) -> DataFrame:
        return self.raw().select(*OBSERVATION_COLUMNS)

    def apply_runs(self, rows: DataFrame) -> None:
        """Give each date among ``rows`` the rows of the largest run that holds it,
        stored runs included. Other dates stay as they are."""
        new = rows_of_latest_run_per_date(rows).select(*OBSERVATION_COLUMNS)
        live = self.periods()
        packed = [p for p in live if p % 100 == 0]
        day = F.year("date") * 10_000 + F.month("date") * 100 + F.dayofmonth("date")
        month = day - day % 100
        period = F.when(month.isin(packed), month).otherwise(day)
        # As long as the calendar, however many rows there are.
        touched = {r.period for r in new.select(period.alias("period")).distinct().collect()}
        if not touched:
            return
        stored = self.raw([p for p in live if p in touched]) if live else self.spark.createDataFrame([], self.schema)
        stored = stored.select(*OBSERVATION_COLUMNS)
        both = stored.withColumn("landed", F.lit(False)).unionByName(new.withColumn("landed", F.lit(True)))
        latest = both.groupBy("date").agg(F.max(F.struct("run_id", "landed")).alias("latest")).select("date", "latest.*")
        self.replace_years(both.join(latest, ["date", "run_id", "landed"], "left_semi").withColumn("year", period))

    def pack(self) -> None:
        """Let all days before the month of the latest date share a folder a month."""
        live = self.periods()
        old = [p for p in live if p % 100 and p // 100 < live[-1] // 100]
        if old:
            month = F.year("date") * 10_000 + F.month("date") * 100
            self.replace_years(self.raw(old).withColumn("year", month), old)
