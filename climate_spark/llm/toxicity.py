"""Toxicity classifier that neutral mentions of groups do not trigger.

A logistic model over the words of a text and their beginnings. Labelled
sentences that name a group are copied with another group's name in its
place, and training penalises every difference between the two scores.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climate_spark.llm.store import in_fold, read_labels, read_table, sample_texts
from climate_spark.llm.words import Words, frugal, in_stretches, split_words, stretches
from climate_spark.session import job

REJECT_AT = 0.7

#: Names of groups; those of one line can stand in each other's place.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "blind", "deaf"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
    ("muslime", "christen", "juden"), ("musulmans", "chrétiens", "juifs"), ("musulmanes", "cristianos", "judíos"),
)
#: Lengths of the word beginnings that count as features beside whole words.
PREFIXES = (4, 5)


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    bias: float


def _features(word: str) -> list[str]:
    word = word.strip("\"'.,;:!?()[]{}*#$%&-_")
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)] if word else []


def _swapped(sentence: list[str], groups) -> list[list[str]]:
    """The sentence with each group's name replaced by each other one."""
    out = []
    for i, word in enumerate(sentence):
        bare = word.strip(".,;:!?")
        for group in groups:
            if bare in group:
                out += [[*sentence[:i], word.replace(bare, other), *sentence[i + 1 :]] for other in group if other != bare]
    return out


def _present(words: Words, pick) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every feature that a text holds.

    ``pick`` gives the feature numbers of a word."""
    lists = [pick(w) for w in words.vocabulary]
    counts = np.array([len(x) for x in lists], dtype=np.int64)
    flat = np.array([f for x in lists for f in x], dtype=np.int64)
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    used = counts[words.ids] > 0
    ids, text = words.ids[used], text[used]
    n = counts[ids]
    first = (np.cumsum(counts) - counts)[ids]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    size = max(int(flat.max(initial=0)) + 1, 1)
    return np.divmod(np.unique(np.repeat(text, n) * size + flat[np.repeat(first, n) + within]), size)


def _count_features(batches):
    """How many toxic and other texts hold each feature."""
    for batch in (b.slice(x, y - x) for b in batches for x, y in stretches(b["text"])):
        words, toxic = split_words(batch["text"]), batch["toxic"].to_numpy(zero_copy_only=False) > 0
        numbers: dict[str, int] = {}
        text, feature = _present(words, lambda w: [numbers.setdefault(f, len(numbers)) for f in _features(w)])
        bad = np.bincount(feature[toxic[text]], minlength=len(numbers))
        every = np.bincount(feature, minlength=len(numbers))
        yield pa.RecordBatch.from_pydict({"feature": pa.array(list(numbers), pa.string()), "toxic": pa.array(bad, pa.int64()), "other": pa.array(every - bad, pa.int64())})


def _examples(numbers: dict[str, int], groups):
    """Turn texts into the numbers of their features, and sentences that name a
    group into the features that a swap of the name adds and removes."""
    named = {w for g in groups for w in g}

    def known(words) -> set[int]:
        return {numbers[f] for w in words for f in _features(w) if f in numbers}

    def run(batches):
        for batch in (b.slice(x, y - x) for b in batches for x, y in stretches(b["text"])):
            words, toxic = split_words(batch["text"]), batch["toxic"].to_pylist()
            text, feature = _present(words, lambda w: [numbers[f] for f in _features(w) if f in numbers])
            ends = np.searchsorted(text, np.arange(len(toxic) + 1))
            out = [(y, feature[a:b].tolist(), []) for y, a, b in zip(toxic, ends[:-1], ends[1:])]
            naming = np.array([w.strip(".,;:!?") in named for w in words.vocabulary] or [False])
            for i in np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(naming[words.ids])])[words.offsets])):
                for sentence in re.split(r"[.!?\n]+", batch["text"][int(i)].as_py().lower()):
                    sentence = sentence.split()
                    for other in _swapped(sentence, groups):
                        a, b = known(sentence), known(other)
                        if a != b:
                            out.append((-1, sorted(a - b), sorted(b - a)))
            yield pa.RecordBatch.from_pydict({"toxic": pa.array([x[0] for x in out], pa.int32()), "has": pa.array([x[1] for x in out], pa.list_(pa.int64())), "lacks": pa.array([x[2] for x in out], pa.list_(pa.int64()))})

    return run


def _fit(examples, size: int, swap_penalty: float, steps: int = 1_000) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps with momentum, both labels weighing alike."""
    rows = [x for x in examples if x.toxic >= 0]
    swaps = [x for x in examples if x.toxic < 0]
    x, d = np.zeros((len(rows), size), np.float32), np.zeros((len(swaps), size), np.float32)
    for i, row in enumerate(rows):
        x[i, row.has] = 1
    for i, row in enumerate(swaps):
        d[i, row.has], d[i, row.lacks] = 1, -1
    y = np.array([r.toxic for r in rows], np.float32)
    if not len(y) or y.min() == y.max():
        return np.zeros(size), -8.0 if not y.any() else 8.0
    each = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())).astype(np.float32)
    w, b, vw, vb = np.zeros(size, np.float32), 0.0, np.zeros(size, np.float32), 0.0
    pace = 1 / (1 + swap_penalty * float((d * d).sum(1).max(initial=0)))  # a steep penalty needs small steps
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(x @ w + b))) - y) * each
        gw = x.T @ error + 2e-4 * w
        if len(d):  # a swap of names must not move the score
            gw += swap_penalty * d.T @ (d @ w) / len(d)
        vw, vb = 0.9 * vw - pace * gw, 0.9 * vb - pace * error.sum()
        w, b = w + vw, b + vb
    return w, float(b)


def train_toxicity(
    texts: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_features: int = 1_000,
    swap_penalty: float = 0.05,
    identity_terms=IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on ``texts`` (``doc_id``, ``text``) with ``labels`` (``doc_id`` and
    ``toxic``, 0 or 1).

    At most ``max_texts`` texts are used, picked by a hash of their ids.
    Without labels of both kinds the model gives every text the same score.
    """
    tasks = texts.sparkSession.sparkContext.defaultParallelism
    sample = sample_texts(texts, labels.select("doc_id", "toxic"), max_texts).select("text", "toxic").repartition(tasks).persist()
    toxic, other = (sample.where(F.col("toxic") == y).count() for y in (1, 0))
    counted = sample.mapInArrow(frugal(_count_features), "feature string, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic + other > 2").persist()
    # Log-likelihood ratio of each feature's presence against the label; chance
    # alone seldom takes a feature, of n that are counted, past 1.5 log n.
    rate = max(toxic, 1) / max(toxic + other, 1)
    part = lambda n, share: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (F.col("toxic") + F.col("other")) / share)).otherwise(0.0)
    ratio = 2 * (part("toxic", rate) + part("other", max(1 - rate, 1e-9)))
    chosen = [r.feature for r in counted.where(ratio > 1.5 * np.log(max(counted.count(), 2))).orderBy(ratio.desc(), "feature").limit(max_features).collect()]
    numbers = {f: i for i, f in enumerate(chosen)}
    examples = sample.mapInArrow(frugal(_examples(numbers, identity_terms)), "toxic int, has array<long>, lacks array<long>").collect()
    counted.unpersist()
    sample.unpersist()
    weights, bias = _fit(examples, len(chosen), swap_penalty)
    return ToxicityModel({f: float(weights[i]) for f, i in numbers.items()}, bias)


def toxicity(model: ToxicityModel, text: str = "text"):
    """The score, from 0 to 1, of a text column; a null text counts as empty."""

    def score(texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        weights = np.array([*model.weights.values(), 0.0])
        numbers = {f: i for i, f in enumerate(model.weights)}
        row, feature = _present(words, lambda w: [numbers[f] for f in _features(w) if f in numbers])
        total = np.bincount(row, weights[feature], minlength=len(words.offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total + model.bias, -50, 50)))

    return F.arrow_udf(lambda texts: pa.array(in_stretches(score, texts), pa.float64()), T.DoubleType())(F.col(text))


@job
def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; ``held_out`` ones had no part in the training."""
    held_out = in_fold("doc_id", 3, 1)
    documents = read_table(spark, tables, "documents")
    model = train_toxicity(documents, read_labels(spark, tables, "toxic").where(~held_out))
    return (
        documents.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("score"))
        .withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))
    )
