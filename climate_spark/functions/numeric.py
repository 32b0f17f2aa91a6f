"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; NULL and ordinary numbers pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def round_half_even(col: Column | str, digits: int) -> Column:
    """Scale by 10**digits in double arithmetic, round half to even, unscale.

    ``F.round`` rounds half up and ``F.bround`` rounds the decimal value, so
    neither matches rounding of the scaled binary double. Adding 0.0 turns a
    negative zero into zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
