"""Near duplicates by an inverted join on MinHash signature coordinates.

A document is the set of its five-word shingles. Documents with equal sets
form a class, which one of them stands for. Each representative is posted
under every coordinate of its signature together with that coordinate's value,
and pairs that meet under enough coordinates are compared on their full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from climate_spark.llm.store import keep, read_table
from climate_spark.llm.words import frugal, hash_words, split_words, stretches
from climate_spark.session import job

SHINGLE = 5
SIMILAR = 75  # per cent of the union that the intersection must reach
COORDINATES = 64
#: Coordinates that must agree. Two sets at the limit agree on 48 of 64 on
#: average, and on fewer than 32 about once in 100,000 pairs.
MATCHES = 32
#: Lists of so many members at most give all their pairs; longer ones are met in blocks.
FEW = 8
#: Members of a group that are compared with as many others at once.
BLOCK = 512

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = _rng.integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array):
    """The sorted hashes of each text's distinct shingles. A text of fewer than
    five words has one, of all its words; one without words has none."""
    words = split_words(texts)
    hashes = hash_words(words.vocabulary)[words.ids] if len(words.ids) else np.empty(0, np.uint64)
    runs = np.zeros(max(len(hashes) - SHINGLE + 1, 0), np.uint64)
    for i, step in enumerate(_STEPS):
        runs += hashes[i : i + len(runs)] * step
    runs = _mix(runs)
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        if b - a >= SHINGLE:
            yield np.unique(runs[a : b - SHINGLE + 1])
        elif b > a:
            yield _mix((hashes[a:b] * _STEPS[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of 64 hash functions over a set that isn't empty."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4_096):
        part = shingles[start : start + 4_096] * _FACTORS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return (low >> np.uint64(20)).astype(np.int64)


def _sign(batches):
    for batch in (b.slice(x, y - x) for b in batches for x, y in stretches(b["text"])):
        n, first, second, signatures = [], [], [], []
        for s in shingle_sets(batch["text"]):
            n.append(len(s))
            first.append(int(s.sum().astype(np.int64)))
            second.append(int(_mix(s ^ np.uint64(77)).sum().astype(np.int64)))
            signatures.append(signature(s) if len(s) else None)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(signatures, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _sets(batches):
    for batch in (b.slice(x, y - x) for b in batches for x, y in stretches(b["text"])):
        yield pa.RecordBatch.from_arrays([batch["rep"], pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())], names=["rep", "shingles"])


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two sets, as sorted hashes, are similar enough."""
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        both = len(np.intersect1d(a, b, assume_unique=True)) if 100 * min(len(a), len(b)) >= SIMILAR * max(len(a), len(b)) else 0
        out.append(100 * both >= SIMILAR * (len(a) + len(b) - both))
    return pa.array(out, pa.bool_())


def _find_links(table: pa.Table) -> pa.Table:
    """Links between similar sets of different components in one block.

    Rows with ``asked`` are compared with the others, by counting for each the
    shingles that it shares with every other row. A link joins its two
    components, so that a block gives fewer links than it has rows."""
    rep, part, asked = (table[c].to_numpy() for c in ("rep", "component", "asked"))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks()]
    sizes = np.array([len(x) for x in sets])
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(numbers, kind="stable")]
    ends = np.cumsum(np.bincount(numbers, minlength=len(values)))
    first, last = np.concatenate([[0], ends[:-1]]), np.cumsum(sizes)
    part, links = part.copy(), []
    for i in np.flatnonzero(asked):
        own = numbers[last[i] - sizes[i] : last[i]]
        n = ends[own] - first[own]
        holders = owners[np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        both = np.bincount(holders, minlength=len(sets))
        for j in np.flatnonzero((100 * both >= SIMILAR * (sizes + sizes[i] - both)) & (part != part[i])):
            if part[j] != part[i]:
                links.append((rep[i], rep[j]))
                part[part == part[j]] = part[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _all_direct(links: DataFrame) -> bool:
    """Whether every node of ``links`` (``a`` > ``b``) either has one link down
    or only links up, so that each component is a star around its smallest node."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where("down > 1 or (down = 1 and up = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) reaches, as
    ``node`` and ``component``.

    Every round links the neighbours of each node to the smallest of them,
    first the larger ones and then the smaller ones, until all links lead
    straight to a component's smallest node. The number of rounds grows with
    the logarithm of the component's size."""
    now = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not _all_direct(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
        now = keep(small.where("a != b").distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left, right = (sets.select(F.col("rep").alias(c), F.col("shingles").alias(f"set_{c}")) for c in ("a", "b"))
    # The side that differs from pair to pair comes first, so that a text in
    # many pairs is spread over the tasks of the second join.
    full = pairs.join(right, "b").join(left, "a")
    return full.where(F.arrow_udf(_similar, "boolean")("set_a", "set_b")).select("a", "b")


def _links(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect every two representatives with similar sets."""
    posts = classes.select("rep", F.posexplode("signature").alias("at", "value")).select("rep", F.xxhash64("at", "value").alias("post"))
    shared = posts.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Two texts that agree on MATCHES coordinates also meet among the rarest
    # ones, so the commonest MATCHES - 1 of each text are skipped.
    rarest = W.partitionBy("rep").orderBy("n", "post")
    lists = (
        posts.join(shared, "post")
        .withColumns({"rank": F.row_number().over(rarest), "of": F.count(F.lit(1)).over(W.partitionBy("rep"))})
        .where(F.col("rank") <= F.col("of") - (MATCHES - 1)).select("post", "rep")
    )
    lists = keep(lists, "posts")
    members = lists.select("rep").distinct()
    sets = keep(texts.join(members, "rep", "left_semi").mapInArrow(frugal(_sets), "rep long, shingles binary"), "shingle-sets")
    signs = keep(classes.select("rep", "signature").join(members, "rep", "left_semi"), "signatures")

    # First each list's smallest member with the others: one pair a posting.
    a, b = (signs.select(F.col("rep").alias(c), F.col("signature").alias(f"sign_{c}")) for c in ("a", "b"))
    agree = F.aggregate(F.zip_with("sign_a", "sign_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    stars = lists.join(lists.groupBy("post").agg(F.min("rep").alias("a")), "post").where("rep != a").select("a", F.col("rep").alias("b")).distinct()
    matching = lambda pairs: _confirmed(pairs.join(b, "b").join(a, "a").where(agree >= MATCHES).select("a", "b"), sets)
    found = keep(matching(stars), "links")

    # Then the lists that still hold several components. Short ones give their
    # other pairs across components. Long ones that have members in common form a
    # group, in which every member outside the largest component is compared with
    # all others.
    placed = lists.join(connected_components(found), F.col("rep") == F.col("node"), "left").select("post", "rep", F.coalesce("component", "rep").alias("component"))
    still_open = placed.groupBy("post").agg(F.min("rep").alias("a"), F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high and n > 2")
    still_open = keep(placed.join(still_open.select("post", "a", "n"), "post"), "open-members")
    members = F.sort_array(F.collect_list(F.struct("rep", "component")))
    short = still_open.where(F.col("n") <= FEW).groupBy("post").agg(members.alias("members")).select("members", F.posexplode("members").alias("at", "x"))
    short = short.where("at > 0").select("x", F.explode(F.slice("members", F.col("at") + 2, FEW)).alias("y")).where("x.component != y.component")
    found = found.unionByName(keep(matching(short.select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct()), "links"))
    placed = keep(still_open.where(F.col("n") > FEW).select("a", "rep", "component").distinct(), "open-lists")
    groups = connected_components(placed.select("a", F.col("rep").alias("b"))).withColumnsRenamed({"node": "rep", "component": "group"})
    grouped = placed.select("rep", "component").distinct().join(groups, "rep")
    parts = grouped.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("group").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    rows = grouped.join(parts, "group").select(
        "group", "rep", "component", (F.col("component") != F.col("largest.component")).alias("minor"),
        F.pmod(F.xxhash64("rep"), blocks).cast("int").alias("own"), F.sequence(F.lit(0), blocks - 1).alias("every"),
    )
    # Blocks are numbered by (members that ask, members asked about).
    asking = rows.where("minor").select("group", "rep", "component", F.lit(True).alias("asked"), F.col("own").alias("x"), F.explode("every").alias("y"))
    others = rows.select("group", "rep", "component", F.lit(False).alias("asked"), F.explode("every").alias("x"), F.col("own").alias("y"))
    more = asking.unionByName(others).join(sets, "rep").groupBy("group", "x", "y").applyInArrow(_find_links, "a long, b long")
    return found.unionByName(more)


def near_duplicates(texts: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (the smallest id
    that links lead to) and ``kept`` (whether that is the document itself).

    Texts without words are linked with nothing. Ids are integers; rows that
    repeat an id are given the component of all of its texts, and rows with a
    null id are kept, with a null component."""
    texts = texts.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = keep(texts.mapInArrow(frugal(_sign), "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"), "signed")
    same = ["n_shingles", "set_a", "set_b"]
    classes = keep(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.any_value("signature").alias("signature")), "classes")
    links = _links(classes, texts.withColumnRenamed("doc_id", "rep"))
    components = connected_components(links)
    found = classes.join(components, F.col("rep") == F.col("node"), "left").select(*same, F.coalesce("component", "rep").alias("component"))
    return signed.drop("signature").join(found, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept")
    )


@job
def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group the documents whose five-word shingles overlap by 75% or more."""
    return near_duplicates(read_table(spark, tables, "documents"))
