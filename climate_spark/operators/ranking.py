"""Ranks over a small set of distinct values.

Ranking every city against every other needs a global order. Here the order
is taken over the distinct ranked values only (travel scores have one
decimal in 0..100, trends three decimals), which is small, and the rank is
joined back to the rows; no single task ever holds all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, value: str, within: Sequence[str] = ()) -> DataFrame:
    """``df`` plus ``rank``: 1 for the largest ``value`` within ``within``; ties share."""
    distinct = df.select(*within, value).distinct()
    w = Window.partitionBy(*within).orderBy(F.desc(value)) if within else Window.orderBy(F.desc(value))
    ranks = distinct.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return df.join(ranks, [*within, value])


def competition_rank_desc(df: DataFrame, value: str) -> DataFrame:
    """``df`` plus ``rank``: one more than the number of rows with a larger value."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("rank", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int")).drop("_n")
    return df.join(ranks, value)
