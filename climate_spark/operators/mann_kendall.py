"""Mann-Kendall test: whether a short yearly series rises or falls by more than chance."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from climate_spark.operators.theil_sen import over_year_pairs


def rises_minus_falls(series: Column) -> Column:
    """Pairs of years whose later value is higher, minus those where it is lower."""
    signs = over_year_pairs(series, lambda a, b: F.when(b["value"] > a["value"], 1).when(b["value"] < a["value"], -1).otherwise(0))
    return F.aggregate(signs, F.lit(0).cast("long"), lambda total, x: total + x)


def standard_score(series: Column, s: Column) -> Column:
    """``s`` in standard deviations of a series without trend, moved by one towards 0."""
    n = F.size(series).cast("double")
    # Every member of a group of t equal values adds (t - 1)(2t + 5).
    equal = lambda a: F.size(F.filter(series, lambda b: b["value"] == a["value"])).cast("double")
    ties = F.aggregate(F.transform(series, lambda a: (equal(a) - 1) * (2 * equal(a) + 5)), F.lit(0.0), lambda total, x: total + x)
    spread = F.sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18)
    return F.when(s > 0, (s - 1) / spread).when(s < 0, (s + 1) / spread).otherwise(0.0)


def _chances(scores: pa.Array) -> pa.Array:
    return pa.array([None if z is None else math.erfc(abs(z) / math.sqrt(2)) for z in scores.to_pylist()], pa.float64())


def two_sided_chance(score: Column) -> Column:
    """The standard normal probability of a score at least as far from 0."""
    return F.arrow_udf(_chances, "double")(score)
