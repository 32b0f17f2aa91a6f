"""Quality classifier that weighs a text's own evidence with its site's record.

The text alone gives odds of being worth keeping. The mean of these over a
host, and over each path of the host, say how good its other texts are. Hosts
with few texts are drawn towards the mean of all, and paths towards their
host: the fewer the texts, the more.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climate_spark.llm.store import in_fold, keep, read_labels, read_table, sample_texts
from climate_spark.llm.words import in_stretches, one_array, split_words, sums_per_text
from climate_spark.session import job

KEEP_FROM = 0.5

#: Kinds of bytes counted in a text: capitals, digits, marks that prose uses, other marks.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!#$%&*+/<=>@[\\]^_`{|}~")


class QualityModel(NamedTuple):
    """``edges`` cut each measure into bins; a bin's weight adds to the log odds."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float


def measure(texts: pa.Array) -> np.ndarray:
    """A row per text: shares of the kinds of bytes, of words equal to the one
    before and of words that occur again, mean word length and word count."""
    texts = one_array(texts)
    words = split_words(texts)
    n = np.diff(words.offsets)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0].as_buffer(), np.uint8) if len(texts) else np.empty(0, np.uint8)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = []
    for kind in KINDS:
        table = np.zeros(256, bool)
        table[list(kind.encode())] = True
        out.append(sums_per_text(table[data], ends) / np.maximum(sizes, 1))
    again = np.concatenate([[False], words.ids[1:] == words.ids[:-1]]) if len(words.ids) else np.empty(0, bool)
    distinct = np.array([len(np.unique(words.ids[a:b])) for a, b in zip(words.offsets[:-1], words.offsets[1:])], np.int64)
    out += [sums_per_text(again, words.offsets) / np.maximum(n, 1), 1 - distinct / np.maximum(n, 1), sizes / np.maximum(n, 1), n]
    return np.stack(out, axis=1).astype(np.float64)


def _bins(measures: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The bin of each measure, numbered on from one measure to the next."""
    width = edges.shape[1] + 1
    return np.stack([np.searchsorted(edges[j], measures[:, j], side="right") + j * width for j in range(len(edges))], axis=1)


def train_quality(texts: DataFrame, labels: DataFrame, max_texts: int = 20_000, bins: int = 24) -> QualityModel:
    """Train on ``texts`` (``doc_id``, ``text``) with ``labels`` (``doc_id`` and
    ``quality``, 0 or 1), on at most ``max_texts`` texts picked by a hash of
    their ids. Without labels of both kinds every text gets the same score."""
    rows = (
        sample_texts(texts, labels.select("doc_id", "quality"), max_texts)
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
        .select(F.arrow_udf(_as_lists, T.ArrayType(T.DoubleType()))("text").alias("x"), "quality").collect()
    )
    x, y = np.array([r.x for r in rows]).reshape(len(rows), len(KINDS) + 4), np.array([r.quality for r in rows], float)
    if not len(y) or y.min() == y.max():
        return QualityModel(np.zeros((len(KINDS) + 4, 1)), np.zeros(2 * (len(KINDS) + 4)), 8.0 if not len(y) or y.all() else -8.0)
    # Half of the edges part the good texts evenly, half the bad ones.
    at = np.linspace(0, 1, bins // 2 + 1)[1:]
    edges = np.sort(np.concatenate([np.quantile(x[y == v], at, axis=0) for v in (0, 1)]).T, axis=1)
    b = _bins(x, edges)
    w, bias, vw, vb = np.zeros(b.shape[1] * (edges.shape[1] + 1)), 0.0, 0.0, 0.0
    for _ in range(600):
        error = (1 / (1 + np.exp(-(w[b].sum(1) + bias))) - y) / len(y)
        gw = np.bincount(b.ravel(), np.repeat(error, b.shape[1]), minlength=len(w)) + 2e-4 * w
        vw, vb = 0.9 * vw - gw, 0.9 * vb - error.sum()
        w, bias = w + vw, bias + vb
    return QualityModel(edges, w, float(bias))


def _as_lists(texts: pa.Array) -> pa.Array:
    rows = in_stretches(measure, texts)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def text_quality(model: QualityModel, text: str = "text"):
    """Odds, as a probability, that a text is good by itself; a null text counts as empty."""

    def score(texts: pa.Array) -> np.ndarray:
        total = model.weights[_bins(measure(texts), model.edges)].sum(1) + model.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    return F.arrow_udf(lambda texts: pa.array(in_stretches(score, texts), pa.float64()), T.DoubleType())(F.col(text))


def add_site_record(scored: DataFrame, host: str, path: str, own: str, into: str) -> DataFrame:
    """Add column ``into``: the probability ``own`` moved by the site's record.

    A host's rate is the mean of its texts' probabilities, drawn towards the
    mean of all by as many pseudo-texts as the spread between hosts suggests;
    a path's rate is drawn towards its host's in the same way. Null hosts and
    paths form sites of their own. Only one row a site is shuffled or joined
    per task, however many texts the site has.
    """
    p, names = F.col(own), ("__host", "__path")
    keyed = scored.withColumns({"__host": F.struct(F.col(host)), "__path": F.struct(F.col(path))})
    # Stored, since several steps read it and ``own`` may be costly to work out.
    paths = keep(keyed.groupBy(*names).agg(F.count(p).alias("n"), F.sum(p).alias("s")), "site-sums")
    hosts = paths.groupBy("__host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))

    def prior_size(table: DataFrame, n: str, s: str, mean) -> float:
        """Pseudo-texts of a beta prior, by the method of moments."""
        r = table.agg(F.sum(n).alias("n"), F.count(F.lit(1)).alias("k"), F.sum(F.col(n) * F.pow(F.col(s) / F.col(n) - mean, 2)).alias("v"), F.sum(F.col(n) * F.col(n)).alias("nn"), F.sum(s).alias("s")).first()
        if not r.n or r.k < 2:
            return 100.0
        m = min(max(r.s / r.n, 1e-6), 1 - 1e-6)
        between = (r.v - (r.k - 1) * m * (1 - m)) / max(r.n - r.nn / r.n, 1e-9)
        return float(np.clip(m * (1 - m) / between - 1 if between > 0 else 1e6, 10, 1e6))

    whole = hosts.agg(F.sum("host_s") / F.sum("host_n")).first()[0]
    mean = min(max(whole if whole is not None else 0.5, 1e-6), 1 - 1e-6)
    a = prior_size(hosts, "host_n", "host_s", F.lit(mean))
    hosts = hosts.withColumn("host_rate", (F.col("host_s") + a * mean) / (F.col("host_n") + a))
    paths = paths.join(hosts, "__host")
    b = prior_size(paths, "n", "s", F.col("host_rate"))
    rate = (F.col("s") + b * F.col("host_rate")) / (F.col("n") + b)
    logit = lambda x: F.log(x / (1 - x))
    clipped = lambda x: F.least(F.greatest(x, F.lit(1e-9)), F.lit(1 - 1e-9))
    shift = paths.select(*names, (logit(clipped(rate)) - float(np.log(mean / (1 - mean)))).alias("__shift"))
    return keyed.join(shift, [*names], "left").withColumn(into, 1 / (1 + F.exp(-(logit(clipped(p)) + F.coalesce("__shift", F.lit(0.0)))))).drop("__host", "__path", "__shift")


@job
def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document, its source as host and its language as path.

    ``held_out`` documents had no part in the training; ``kept`` ones score
    ``KEEP_FROM`` or more."""
    held_out = in_fold("doc_id", 3, 1)
    documents = read_table(spark, tables, "documents")
    model = train_quality(documents, read_labels(spark, tables, "quality").where(~held_out))
    scored = documents.select("doc_id", "source", "lang", held_out.alias("held_out"), text_quality(model).alias("text_score"))
    scored = keep(scored, "text-quality")
    return add_site_record(scored, "source", "lang", "text_score", "score").select("doc_id", "held_out", "text_score", "score", (F.col("score") >= KEEP_FROM).alias("kept"))
