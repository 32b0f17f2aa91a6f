"""k-means on Spark ML, finished with exact Lloyd steps.

Spark ML's ``KMeans`` stops on a tolerance, so its final centres need not be
the means of their members. A few Lloyd steps in DataFrame operations
(assign each point to its nearest centre, move each centre to its members'
mean) continue until no other centre is nearer to a point than its own; each
centre then is its members' mean. Centres are k small
vectors, collected to the driver between steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climate_spark.session import cut_lineage

#: How much nearer, in squared distance, another centre must be for a point to move.
TOLERANCE = 1e-9


def _sq_dist(cols: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(cols, centre)), F.lit(0.0))


def _centres(assigned: DataFrame, cols: Sequence[str]) -> dict[int, list[float]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return {r.cluster: [r[c] for c in cols] for r in rows}


def _measure(points: DataFrame, cols: Sequence[str], centres: dict[int, list[float]]) -> DataFrame:
    """Add each point's squared distance to its own centre, ``_own``, and its
    nearest centre with the distance to it, ``_best``."""
    dists = {i: _sq_dist(cols, c) for i, c in sorted(centres.items())}
    own = F.coalesce(*[F.when(F.col("cluster") == i, d) for i, d in dists.items()])
    return points.withColumns({"_own": own, "_best": F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("cluster")) for i, d in dists.items()]))})


def cluster(points: DataFrame, key: str, cols: Sequence[str], k: int, seed: int = 7) -> DataFrame:
    """``key, cluster, distance`` for every point, clusters numbered 0..k-1."""
    n = points.count()
    if n == 0:
        return points.sparkSession.createDataFrame([], f"{key} string, cluster int, distance double")
    vec = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(points)
    model = KMeans(k=min(k, n), seed=seed, maxIter=100, tol=1e-9, featuresCol="_features", predictionCol="cluster").fit(vec)
    assigned = cut_lineage(model.transform(vec).select(key, *cols, F.col("cluster").cast("int").alias("cluster")))
    # Every step with a move lowers the summed distances by more than the
    # tolerance, so the steps come to an end.
    nearer = F.col("_best.d") < F.col("_own") - TOLERANCE
    while True:
        measured = _measure(assigned, cols, _centres(assigned, cols))
        if measured.where(nearer).isEmpty():
            return measured.select(key, "cluster", F.sqrt("_own").alias("distance"))
        assigned = cut_lineage(measured.select(key, *cols, F.when(nearer, F.col("_best.cluster")).otherwise(F.col("cluster")).alias("cluster")))
