"""Compact per city, year and month partial aggregates.

Every long-run report over the master can be rolled up from these partials:
one scan of the daily rows feeds the travel summary, the warming trend and
the period comparison, and the partials are small (at most 12 rows per city
and year) so they can be cached between reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climate_spark.functions.numeric import round_half_even


def _sum_count(c: str, prefix: str) -> list[Column]:
    return [F.sum(c).alias(f"s_{prefix}"), F.count(c).alias(f"n_{prefix}")]


def monthly_partials(daily: DataFrame) -> DataFrame:
    """Per (city, year, month): sums and non-null counts of the temperatures
    and precipitation, and the row count. ``daily`` comes from
    :func:`climate_spark.sources.tables.daily_rows`."""
    return daily.groupBy("city", "year", "month").agg(
        *_sum_count("temp_mean_c", "mean"),
        *_sum_count("temp_max_c", "max"),
        *_sum_count("temp_min_c", "min"),
        *_sum_count("precipitation_sum_mm", "precip"),
        F.count(F.lit(1)).alias("rows"),
    )


def mean_of(prefix: str) -> Column:
    """Mean of non-null daily values rolled up from partial sums; NULL if none."""
    n = F.sum(f"n_{prefix}")
    return F.when(n > 0, F.sum(f"s_{prefix}") / n)


def slope_per_decade(y: str, x: str, min_points: int = 3, digits: int = 3) -> Column:
    """10 x the least-squares slope of y on x over non-null pairs, rounded
    half to even; NULL below ``min_points`` pairs. Use inside ``agg``."""
    slope = F.regr_slope(F.col(y), F.col(x).cast("double"))
    return F.when(F.regr_count(F.col(y), F.col(x).cast("double")) >= min_points, round_half_even(slope * 10.0, digits))
