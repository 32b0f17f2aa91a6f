"""Theil-Sen slope: the median of all pairwise slopes of a short series."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def over_year_pairs(series: Column, value: Callable[[Column, Column], Column]) -> Column:
    """``value(earlier, later)`` for every two points of ``series``, an array of
    structs with ``year`` and ``value`` and one point a year at most."""
    return F.flatten(F.transform(series, lambda a: F.transform(F.filter(series, lambda b: b["year"] > a["year"]), lambda b: value(a, b))))


def median_pair_slope(series: Column) -> Column:
    """Median of the slopes between every two points; NULL below two points."""
    slopes = F.array_sort(over_year_pairs(series, lambda a, b: (b["value"] - a["value"]) / (b["year"] - a["year"])))
    n = F.size(slopes)
    middle = lambda i: F.get(slopes, F.floor(i / 2).cast("int"))
    return (middle(n - 1) + middle(n)) / 2
