"""Consecutive-day runs ("gaps and islands") over daily series.

Rows that satisfy a condition are numbered in date order per series; for
consecutive calendar dates ``date - row_number`` stays constant, so that
difference names the run. A missing date or a row failing the condition
ends a run. The master has at most one row per series and day, so each
window partition is bounded by the calendar span of one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_number(date: Column | str) -> Column:
    """Days since 1970-01-01, for calendar-day window frames."""
    c = F.col(date) if isinstance(date, str) else date
    return F.unix_date(c)


def runs(df: DataFrame, series: Sequence[str], condition: Column, extra: Sequence[Column] = ()) -> DataFrame:
    """Maximal runs of consecutive dates on which ``condition`` holds.

    Returns one row per run: the ``series`` columns, ``start_date``,
    ``end_date``, ``days`` and any ``extra`` aggregates of the run's rows.
    """
    hits = df.where(condition)
    order = Window.partitionBy(*series).orderBy("date")
    labelled = hits.withColumn("_run", day_number("date") - F.row_number().over(order))
    return labelled.groupBy(*series, "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        *extra,
    ).drop("_run")
