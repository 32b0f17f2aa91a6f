"""Exact k nearest neighbours of fixed-length profiles without a full pair scan.

Two orthogonal unit directions project every profile to a point in the
plane; distances never grow under projection, so two profiles at distance
d differ by at most d along each direction. Profiles are put in square
cells of width w on that plane, and each profile is compared only with
those in its own and the eight surrounding cells. When its k-th candidate
is within w, no profile outside those cells can be closer (any of them is
more than w away along one direction), so its answer is exact. Profiles
without such a guarantee try again with a doubled width. Every candidate
found is kept; nothing is capped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climate_spark.session import cut_lineage


def _directions(n: int) -> tuple[list[float], list[float]]:
    """Unit vectors: the mean direction and the first yearly harmonic."""
    u1 = [1.0 / math.sqrt(n)] * n
    raw = [math.cos(2 * math.pi * i / n) for i in range(n)]
    norm = math.sqrt(sum(x * x for x in raw)) or 1.0
    return u1, [x / norm for x in raw]


def _dot(cols: Sequence[str], weights: Sequence[float]) -> Column:
    return sum((F.col(c) * F.lit(w) for c, w in zip(cols, weights)), F.lit(0.0))


def nearest(profiles: DataFrame, key: str, cols: Sequence[str], k: int = 5) -> DataFrame:
    """Per ``key``: its ``k`` nearest other rows by Euclidean distance over
    ``cols``, ties broken by the neighbour's key; columns
    ``key, rank, neighbour, distance``. Fewer rows when fewer others exist.

    Each round's answers and the still-open keys are checkpointed to the
    session's checkpoint folder, so the lineage stays one round deep.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    u1, u2 = _directions(len(cols))
    pts = cut_lineage(profiles.select(key, *cols).withColumns({"_p1": _dot(cols, u1), "_p2": _dot(cols, u2)}))
    stats = pts.agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("_p1") - F.min("_p1")).alias("s1"),
        (F.max("_p2") - F.min("_p2")).alias("s2"),
    ).first()
    n = stats.n
    if n <= 1:
        return profiles.sparkSession.createDataFrame([], f"{key} string, rank int, neighbour string, distance double")
    spread = max(stats.s1 or 0.0, stats.s2 or 0.0, 1e-9)
    # Start with cells that hold about 2k profiles each on an even spread.
    width = spread * math.sqrt(2.0 * k / n)
    pending = pts.select(key)
    found = []
    while True:
        # A finished key always has at least one answer row (it saw every
        # other row, or at least k candidates), so the open keys are those
        # without rows.
        rows = cut_lineage(_round(pts, pending, key, cols, k, width, n))
        found.append(rows)
        pending = cut_lineage(pending.join(rows.select(key).distinct(), key, "left_anti"))
        if pending.isEmpty():
            break
        width *= 2.0
    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra)
    return out


def _cell(c: str, width: float) -> Column:
    return F.floor(F.col(c) / F.lit(width)).cast("long")


def _round(pts: DataFrame, pending: DataFrame, key: str, cols, k: int, width: float, n: int):
    """Candidates from the 3 x 3 surrounding cells; the answers proven exact."""
    right = pts.select(
        F.col(key).alias("neighbour"), *[F.col(c).alias(f"r_{c}") for c in cols],
        _cell("_p1", width).alias("c1"), _cell("_p2", width).alias("c2"),
    )
    offsets = F.array(*[F.struct(F.lit(a).alias("_da"), F.lit(b).alias("_db")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    left = pts.join(pending, key, "left_semi").select(
        key, *cols, _cell("_p1", width).alias("_c1"), _cell("_p2", width).alias("_c2"), F.inline(offsets)
    ).select(key, *cols, (F.col("_c1") + F.col("_da")).alias("c1"), (F.col("_c2") + F.col("_db")).alias("c2"))
    pairs = left.join(right, ["c1", "c2"]).where(F.col(key) != F.col("neighbour"))
    dist = F.sqrt(sum(((F.col(c) - F.col(f"r_{c}")) ** 2 for c in cols), F.lit(0.0)))
    scored = pairs.select(key, "neighbour", dist.alias("distance"))
    # Top k by a row_number filter, which Spark pre-limits in every task, and
    # the candidate count as a separate partial aggregate.
    top = scored.select(
        "*", F.row_number().over(Window.partitionBy(key).orderBy("distance", "neighbour")).alias("rank")
    ).where(F.col("rank") <= k)
    cands = scored.groupBy(key).agg(F.count(F.lit(1)).alias("_cands"))
    kth = top.groupBy(key).agg(F.max("distance").alias("_dk")).join(cands, key)
    saw_all = F.col("_cands") >= F.lit(n - 1)
    proven = (F.col("_cands") >= F.lit(k)) & (F.col("_dk") <= F.lit(width))
    done = kth.where(saw_all | proven).select(key)
    return top.join(done, key, "left_semi").select(key, F.col("rank").cast("int").alias("rank"), "neighbour", "distance")
