"""Contiguous 0-based positions in the order of a unique column.

A global ``row_number`` window sends every row to one task. Here the rows
are cut into buckets at approximate quantiles of the ordering column, each
bucket is numbered on its own, and a bucket's offset is the number of rows
in the buckets before it. Only the bucket bounds (a short list) and the
per-bucket counts (one row per bucket) are small; the rows stay spread.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered by one task at most, roughly: the bucket count is chosen so
# that an even cut keeps each bucket near this size.
ROWS_PER_BUCKET = 1_000_000


def contiguous_index(df: DataFrame, order: str, name: str = "idx", rows_per_bucket: int | None = None) -> DataFrame:
    """``df`` plus ``name``: 0 for the smallest ``order`` value, then 1, 2, ...

    ``order`` must be unique and not null in ``df``.
    """
    per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    n = df.count()
    buckets = max(2, -(-n // per_bucket))
    cuts = sorted(set(df.approxQuantile(order, [i / buckets for i in range(1, buckets)], 0.001 / buckets))) or [0.0]
    splits = [float("-inf"), *cuts, float("inf")]
    keyed = df.withColumn("_key", F.col(order).cast("double"))
    tagged = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket").transform(keyed).drop("_key")
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(order)) - 1
    return (
        tagged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )
