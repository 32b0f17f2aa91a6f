"""Token counts with a cache of counts by content.

The cache is a Parquet folder with one row per tokenizer version and content
digest. A run joins the texts' digests to it, encodes each content that is
missing once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from climate_spark.llm.store import read_table
from climate_spark.llm.word_tokens import one_thread
from climate_spark.llm.words import in_stretches, split_words, sums_per_text
from climate_spark.session import fresh_folder, job

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"
LONG_TEXT = 2048


def _read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _counts_by_word(spec: dict) -> bool:
    """Whether a text's tokens are those of its words one by one, whatever the
    white space and the case: the normaliser turns all white space into single
    spaces and lower-cases, and the splitter keeps no piece with a space."""
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    kinds = [s["type"] for s in steps]
    collapses = any(s["type"] == "Replace" and s["pattern"] == {"Regex": "\\s+"} and s["content"] == " " for s in steps)
    split = ((spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    drops = split.get("type") == "Split" and split.get("invert") and split.get("behavior") == "Removed" and "[^\\s" in (split.get("pattern") or {}).get("Regex", "")
    specials = [t["content"] for t in spec.get("added_tokens", [])]
    return bool(collapses and drops and set(kinds) <= {"NFC", "Replace", "Lowercase"} and "Lowercase" in kinds and not any(set(t) & set(" \t\n\r\v\f") for t in specials))


def token_counter(path: str):
    """A function of an Arrow string array that counts each text's tokens, for
    a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece, and whether case A-Z and white space leave counts alone."""
    data = _read_file(path)
    if path.endswith(".model"):

        def count_pieces(texts: pa.Array) -> np.ndarray:
            import sentencepiece

            encoder = sentencepiece.SentencePieceProcessor(model_proto=data)
            return np.array([len(x) for x in encoder.encode(texts.to_pylist(), num_threads=1)], np.int64)

        return count_pieces, False

    spec = json.loads(data)
    by_word = _counts_by_word(spec)
    specials = [t["content"].lower() for t in spec.get("added_tokens", [])]

    made = []  # a task's encoder, for all its texts

    def count_tokens(texts: pa.Array) -> np.ndarray:
        if not made:
            from tokenizers import Tokenizer

            one_thread()
            made.append(Tokenizer.from_str(data.decode()))
            made[0].no_truncation()
            made[0].no_padding()
        encoder = made[0]
        count = lambda items: np.array([len(x) for x in encoder.encode_batch_fast(items, add_special_tokens=False)], np.int64)
        if not by_word:
            return count(texts.to_pylist())
        # Each different word is encoded once. Case stays as it is in words that
        # could hold a special token, which the library finds before lower-casing.
        words = split_words(texts)
        sizes = count(words.vocabulary) if words.vocabulary else np.empty(0, np.int64)
        out = sums_per_text(sizes[words.ids], words.offsets)
        special = [i for i, t in enumerate(texts.to_pylist()) if "<|" in t and any(s in t.lower() for s in specials)]
        if special:
            out[special] = count([texts[i].as_py() for i in special])
        return out

    return count_tokens, by_word


def count_tokens(texts: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """Add column ``n_tokens`` to ``texts``, a null text counting as empty.

    ``tokenizer`` is the path of its file, ``cache`` the folder of the cache,
    made if missing. Repeated contents are encoded once, and hot ones are
    reduced to one row per task before the shuffle.
    """
    spark = texts.sparkSession
    counter, folds = token_counter(tokenizer)
    version = hashlib.sha256(_read_file(tokenizer)).hexdigest()
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(whole.cast("binary"), 256)
    keyed = texts.withColumn("__content", digest)

    def cached() -> DataFrame:
        try:
            stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        except AnalysisException:  # no cache yet
            stored = spark.createDataFrame([], CACHE_SCHEMA)
        # Two runs at once may both store a content.
        return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("__n"))

    misses = (
        texts.select(digest.alias("content"), whole.alias("body")).dropDuplicates(["content"])
        .join(cached(), "content", "left_anti")
    )
    number = F.arrow_udf(lambda x: pa.array(in_stretches(counter, x, 3_000_000), pa.int64()), T.LongType())
    misses.select(F.lit(version).alias("tokenizer"), "content", number("body").alias("n_tokens")).write.mode("append").parquet(cache)
    return keyed.join(cached().withColumnRenamed("content", "__content"), "__content", "left").withColumn("n_tokens", F.col("__n")).drop("__content", "__n")


@job
def count_document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Count every document's tokens; ``over_limit`` marks more than 2,048.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names, the cache to a new folder."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    counted = count_tokens(documents, tokenizer, cache or fresh_folder(spark, "token-counts"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")).alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > LONG_TEXT).alias("over_limit"),
    )
