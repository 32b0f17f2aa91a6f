"""From raw documents to token ids for training a language model.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before it kept, and the folder of tables, and returns the
documents that it keeps with the same columns; the last returns token ids.
``run`` applies all of them to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm import mixing, near_duplicates, pieces, quality, toxicity
from climate_spark.llm.store import keep, read_labels, read_table
from climate_spark.session import job


@job
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = toxicity.train_toxicity(docs, read_labels(spark, sf_dir, "toxic"))
    return docs.where(toxicity.toxicity(model) < toxicity.REJECT_AT)


@job
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that they themselves and their site's record speak against."""
    model = quality.train_quality(docs, read_labels(spark, sf_dir, "quality"))
    scored = keep(docs.withColumn("__text_score", quality.text_quality(model)), "text-quality")
    return quality.add_site_record(scored, "source", "lang", "__text_score", "__score").where(F.col("__score") >= quality.KEEP_FROM).select(*docs.columns)


@job
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    repeats = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


@job
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each source as much as its weight asks for, some texts more than once."""
    return mixing.mixed_texts(docs)


@job
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    return pieces.encode_checked(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


@job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents; each result is stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
