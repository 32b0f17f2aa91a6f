"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are dealt into blocks. A block keeps one list of its vectors per
dimension, sorted by that component. A query reads its lists from their best
ends, scores what it meets, and stops when even a vector with the best
components not yet read could not reach its kth best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from climate_spark.llm.store import keep, read_table
from climate_spark.session import job

BLOCK = 8_192
QUERIES = 1_024


def _pack(table: pa.Table) -> pa.Table:
    """A block of vectors as one row, by id. Rows with the same id count once,
    with the greatest vector."""
    ids = table["vec_id"].to_numpy().astype(np.int64)
    vectors = table["v"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.append(np.diff(ids[order]) != 0, True)]
    return pa.table({"ids": [ids[order].tobytes()], "data": [vectors[order].tobytes()], "dims": pa.array([vectors.shape[1]], pa.int32())})


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Each query's k best vectors other than its own: query, vector, score.
    Ties go to the smaller id."""
    n, dims = vectors.shape
    # Floating-point products are exact, and faster, while sums stay below 2^53.
    largest = max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0))
    if dims * float(largest) ** 2 < 2**53:
        vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    order = np.argsort(vectors, axis=0, kind="stable")
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    steps = [d for d in (4, 16, 64, 256, 1024) if d * dims < n]
    # The best score that a vector below each depth of all lists could have.
    bounds = [up @ np.take_along_axis(vectors, order[n - d : n - d + 1], 0)[0] + down @ np.take_along_axis(vectors, order[d - 1 : d], 0)[0] for d in steps]
    out = []
    for i, q in enumerate(queries):
        best, best_ids = np.empty(0, queries.dtype), np.empty(0, np.int64)
        for depth, bound in [*zip(steps, (b[i] for b in bounds)), (n, None)]:
            rows = slice(None) if bound is None else np.unique(np.concatenate([order[n - depth :, q > 0].ravel(), order[:depth, q < 0].ravel()]))
            found, scores = ids[rows], vectors[rows] @ q
            other = found != query_ids[i]
            found, scores = found[other], scores[other]
            if len(scores) > k:  # the kth best and all its ties
                good = scores >= np.partition(scores, -k)[-k]
                found, scores = found[good], scores[good]
            first = np.lexsort((found, -scores))[:k]
            best, best_ids = scores[first], found[first]
            if bound is not None and len(best) == k and best[-1] > bound:
                break
        out += [(int(query_ids[i]), int(v), int(s)) for v, s in zip(best_ids, best)]
    return out


def _search(k: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                vectors, queries = (np.frombuffer(row[c], np.int64).reshape(-1, row["dims"]) for c in ("data", "q_data"))
                found = search_block(ids, vectors, query_ids, queries, k)
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors of every row that ``is_query`` selects:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has columns ``vec_id`` and ``v``, a list of whole numbers. Each
    length of list is searched by itself; empty lists and null ids take no part.
    Rows that repeat an id count once, with the greatest of their lists. What is
    stored grows with the vectors, since blocks of queries and of candidates are
    stored apart and meet in the tasks.
    """
    vectors = keep(vectors.where("vec_id is not null and size(v) > 0").select("vec_id", "v", is_query.alias("asks")), "vectors")
    counts = vectors.agg(F.count(F.lit(1)), F.count_if("asks")).first()

    def packed(rows: DataFrame, n: int, size: int) -> DataFrame:
        blocks = -(-n // size) or 1
        dealt = rows.withColumns({"d": F.size("v"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks))}).repartition(blocks, "d", "block")
        return keep(dealt.groupBy("d", "block").applyInArrow(_pack, "ids binary, data binary, dims int"), "vector-blocks")

    # Few queries are cut finer, so that every core has some.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    candidates = packed(vectors, counts[0], BLOCK)
    queries = packed(vectors.where("asks"), counts[1], max(1, min(QUERIES, -(-counts[1] // cores)))).withColumnsRenamed({"ids": "q_ids", "data": "q_data", "dims": "q_dims"})
    # Whole blocks meet here: one row for thousands of vectors on either side.
    met = candidates.hint("shuffle_replicate_nl").crossJoin(queries).where("dims = q_dims")
    found = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


@job
def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others.

    Components are scaled by 256 and rounded down. Vectors that are null or
    hold a null, NaN or infinite component take no part."""
    x = F.col("embedding")
    usable = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = read_table(spark, tables, "embeddings").where(usable).select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * 256).cast("long")).alias("v"))
    return top_k(rows, F.col("vec_id") % 50 == 0)
