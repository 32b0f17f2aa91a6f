"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: calendar logic in UTC, ANSI casts, adaptive
# execution (runtime join strategy, partition coalescing, skew splitting), and
# batches for Python that end at a size, since long texts make large ones.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


# Folder listing: a folder with more subfolders than the threshold is listed
# by a Spark job, by default with one task per subfolder (up to 10,000). A
# by-date folder has one subfolder per day, so that is thousands of tiny
# tasks; the jobs cap the listing at the cluster's parallelism instead.
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def ship_code_with_tasks() -> None:
    """Serialize this package's functions by value into the Python tasks.

    Pandas UDFs and ``applyInPandas`` steps call helpers of this package.
    Pickled by value, they reach Python workers that cannot import the
    package, so jobs run without shipping it with ``--py-files`` first.
    """
    import climate_spark

    cloudpickle.register_pickle_by_value(climate_spark)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and return the session."""
    ship_code_with_tasks()
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    if spark.conf.get(LISTING_PARALLELISM, None) is None:
        spark.conf.set(LISTING_PARALLELISM, str(max(1, spark.sparkContext.defaultParallelism)))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write staging tables, stream checkpoints and reports below it, so it
    must be on storage every executor can reach. It is read from the session
    and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once:
    the rows are cached while the checkpoint writes them, instead of being
    computed a second time for the write. Iterative jobs call this once per
    step so their plans stay one step deep."""
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def job(fn):
    """Mark a function of ``(spark, tables_dir, ...)`` as a job: the session
    settings the job relies on are applied before it builds its plan."""
    import functools

    @functools.wraps(fn)
    def run(spark: SparkSession, tables: str, *args, **kwargs):
        configure(spark)
        return fn(spark, tables, *args, **kwargs)

    return run
