"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.session import fresh_folder


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from a finished table: nothing is computed twice,
    and a lost executor costs only the tasks it was running.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_fold(doc_id, folds: int, fold: int):
    """Whether the id, hashed as text, falls into one of ``folds`` parts. A
    null id falls into none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_texts(texts: DataFrame, chosen: DataFrame, n: int) -> DataFrame:
    """The texts of at most ``n`` rows of ``chosen``, picked by a hash of their
    ``doc_id``, with the other columns of ``chosen``.

    The ids are picked before any text is read, and only they are broadcast."""
    present = chosen.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    ids = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    return texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(ids), "doc_id")


def read_labels(spark: SparkSession, tables: str, label: str) -> DataFrame:
    """Every labelled id once, with the larger label if there are several."""
    return read_table(spark, tables, "labels").where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias(label))
