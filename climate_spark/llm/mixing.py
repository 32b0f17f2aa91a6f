"""Mixing sources to target shares of the words.

Every source's documents are laid end to end and cut into blocks of equal
length. Each output shard draws how many of its slots go to each source. The
slots of a source, counted over all shards, run through a pseudorandom order
of its blocks, and through another one each time that they start again, so that
every block is used once before any is used twice.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from climate_spark.llm.store import keep, read_table
from climate_spark.session import job

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK = 32
SLOTS = 4_096
DOCUMENTS_PER_RUN = 20_000
#: Output shards whose slots are summed up, and made, in one task.
SHARDS_PER_RUN = 64
#: Up to so many sources the recipe is sent to every executor.
FEW_SOURCES = 50_000
WORD = r"[^\x20\x09-\x0D]+"


class Source(NamedTuple):
    name: str | None
    size: int
    target: float


def share_out(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> list[Source]:
    """Targets that add up to all words. Sources, by code point with null last,
    take the weights in turn. None gets more than ``most`` times its size; what
    it can't take goes to the others by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            targets |= {s: unit * weight[s] for s in open_}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return [Source(s, sizes[s], targets[s]) for s in names]


def shuffled_index(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where ``index`` stands in a pseudorandom order of ``range(size)``.

    A four-round Feistel network permutes the next larger range of 4^n
    numbers; results outside ``range(size)`` go through it again."""
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2)) / 2), 1).astype(np.uint64)
    mask, x, key = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(x))
    while len(todo):
        h, m, left, right = half[todo], mask[todo], x[todo] >> half[todo], x[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64) + key[todo]) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        x[todo] = (left << h) | right
        todo = todo[x[todo] >= size[todo].astype(np.uint64)]
    return x.astype(np.int64)


def _draws(targets: np.ndarray, slots: int, seed: int):
    """Slots of each source in each shard: the whole part of its share, and
    multinomial draws for the slots that the whole parts leave."""
    share = targets / max(targets.sum(), 1e-9)

    def run(batches):
        for batch in batches:
            shards = batch["id"].to_numpy()
            size = np.minimum(SLOTS, slots - shards * SLOTS)
            whole = np.floor(size[:, None] * share).astype(np.int64)
            rest = size[:, None] * share - whole
            n = whole + [np.random.default_rng([seed, s]).multinomial(left, r / r.sum() if r.sum() else share) for s, r, left in zip(shards, rest, size - whole.sum(1))]
            yield pa.RecordBatch.from_pydict({"shard": np.repeat(shards, len(share)), "source_no": np.tile(np.arange(len(share)), len(shards)), "n": n.ravel()})

    return run


def mix_sources(texts: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Mix documents with columns ``doc_id``, ``text`` and ``source``.

    Returns the documents, with ``size`` in words, their source's
    ``source_size`` and ``target``, and ``source_no`` and ``first_word``, which
    together name a document that has words; and the parts of the mix: ``shard``,
    ``slot``, ``repeat`` (from 0), ``source_no``, ``first_word``, and the part's
    ``start`` and ``n_words`` in the document. The same input gives the same
    mix. Null texts have no words; null is a source of its own. The recipe has a
    row for each source, which the driver holds.
    """
    spark = texts.sparkSession
    sized = keep(texts.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = share_out({r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}, weights, most)
    recipe = spark.createDataFrame([(i, s.name, s.size, s.target, -(-s.size // BLOCK)) for i, s in enumerate(sources)], "source_no long, name string, source_size long, target double, blocks long")
    recipe = F.broadcast(recipe) if len(sources) <= FEW_SOURCES else recipe
    sized = sized.join(recipe, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # A document's place in its source: a sum within a run of documents, and a
    # sum over the runs before it.
    runs = -(-sized.count() // DOCUMENTS_PER_RUN) or 1
    sized = sized.withColumn("run", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(runs)))
    totals = sized.groupBy("source_no", "run").agg(F.sum("size").alias("total"))
    totals = totals.select("source_no", "run", F.coalesce(F.sum("total").over(W.partitionBy("source_no").orderBy("run").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("run_start"))
    within = F.sum("size").over(W.partitionBy("source_no", "run").orderBy("doc_id", "size").rowsBetween(W.unboundedPreceding, -1))
    placed = keep(sized.withColumn("within", F.coalesce(within, F.lit(0))).join(totals, ["source_no", "run"]).withColumn("first_word", F.col("run_start") + F.col("within")).drop("run", "run_start", "within"), "placed")

    slots = -(-sum(s.size for s in sources) // BLOCK)
    targets = np.array([s.target for s in sources] or [0.0])
    shards = spark.range(-(-slots // SLOTS)).mapInArrow(_draws(targets, slots, seed), "shard long, source_no long, n long")
    # A source's slots are numbered over all shards as its words are: a sum
    # within a run of shards, and a sum over the runs before it.
    runs = -(-slots // (SLOTS * SHARDS_PER_RUN)) or 1
    shards = shards.where("n > 0").withColumn("run", F.floor(F.col("shard") / SHARDS_PER_RUN))
    before = lambda n, keys, order: F.coalesce(F.sum(n).over(W.partitionBy(*keys).orderBy(order).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    earlier = shards.groupBy("source_no", "run").agg(F.sum("n").alias("total")).select("source_no", "run", before("total", ["source_no"], "run").alias("run_begin"))
    turns = shards.join(earlier, ["source_no", "run"]).repartition(runs, "run")
    turns = turns.withColumn("begin", F.col("run_begin") + before("n", ["run", "source_no"], "shard")).join(recipe, "source_no")
    turns = turns.select("shard", "source_no", "blocks", F.explode(F.sequence("begin", F.col("begin") + F.col("n") - 1)).alias("slot")).where(F.col("slot") < most * F.col("blocks"))
    order = F.arrow_udf(lambda i, n, key: pa.array(shuffled_index(i.to_numpy(), n.to_numpy(), key.to_numpy())), "long")
    repeat = F.floor(F.col("slot") / F.col("blocks"))
    taken = turns.select("shard", "slot", "source_no", repeat.alias("repeat"), order(F.col("slot") % F.col("blocks"), "blocks", F.xxhash64("source_no", repeat, F.lit(seed))).alias("block"))

    last = F.col("first_word") + F.col("size") - 1
    pieces = placed.where("size > 0").select("source_no", "first_word", "size", F.explode(F.sequence(F.floor(F.col("first_word") / BLOCK), F.floor(last / BLOCK))).alias("block"))
    start = F.greatest(F.col("block") * BLOCK - F.col("first_word"), F.lit(0))
    end = F.least((F.col("block") + 1) * BLOCK - F.col("first_word"), F.col("size"))
    parts = taken.join(pieces, ["source_no", "block"]).select("shard", "slot", "repeat", "source_no", "first_word", start.alias("start"), (end - start).alias("n_words"))
    return placed.drop("blocks"), parts


def _take_runs(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    """The stretches of each text that its parts cover; parts that adjoin are one."""
    out = []
    for text, begin, size in zip(texts.to_pylist(), starts.to_pylist(), lengths.to_pylist()):
        cuts = [0, *(m.end() for m in re.finditer(WORD + r"[\x20\x09-\x0D]*", text))]
        runs = []
        for a, n in zip(begin, size):
            if runs and runs[-1][1] == a:
                runs[-1][1] = a + n
            else:
                runs.append([a, a + n])
        out.append([text[cuts[a] : cuts[b]] for a, b in runs])
    return pa.array(out, pa.list_(pa.string()))


def mixed_texts(documents: DataFrame, **options) -> DataFrame:
    """The mix as documents, with the columns of ``documents``.

    Each time that the mix uses a document, every stretch used is a row of its
    own, with its white space, so that no text has holes. ``n_chars``, if there
    is such a column, is counted anew. Rows with equal id, text and source are
    one document; rows that share only an id, or have none, are kept apart."""
    columns = documents.columns
    own = F.struct("doc_id", "source", F.sha2(F.col("text").cast("binary"), 256).alias("text"))
    documents = documents.withColumn("__id", own).dropDuplicates(["__id"])
    placed, parts = mix_sources(documents.select(F.col("__id").alias("doc_id"), "text", "source"), **options)
    used = parts.groupBy("source_no", "first_word", "repeat").agg(F.sort_array(F.collect_list(F.struct("start", "n_words"))).alias("__parts"))
    used = placed.where("size > 0").join(used, ["source_no", "first_word"]).select(F.col("doc_id").alias("__id"), "__parts")
    mixed = documents.join(used, "__id")
    mixed = mixed.withColumn("text", F.explode(F.arrow_udf(_take_runs, "array<string>")("text", "__parts.start", "__parts.n_words")))
    return (mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else mixed).select(*columns)


@job
def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    documents, parts = mix_sources(read_table(spark, tables, "documents"))
    taken = parts.groupBy("source_no", "first_word").agg(F.sum("n_words").alias("taken"))
    # Documents without words share their place with the next one.
    own = (documents.source_no == taken.source_no) & (documents.first_word == taken.first_word) & (documents["size"] > 0)
    return documents.join(taken, own, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
