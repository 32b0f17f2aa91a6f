"""Document fingerprints from improbable features.

Windows of 10 bytes are ranked by their entropy: text seldom has windows in
which nearly all bytes differ. A window that ranks highest among its neighbours
becomes a feature, wherever in a text it stands and however long the text is.
Features go into Bloom filters, a new one after every 160, and the filters'
shared bits tell how much two texts have in common.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm.store import read_table
from climate_spark.session import job

WINDOW = 10
NEIGHBOURS = 4  # a power of two; positions on each side that a feature must outrank
FILTER_BITS = 2_048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
#: Bytes handled at once, so that the arrays stay in a core's cache.
GROUP = 200_000

_count = np.arange(1, WINDOW + 2)
#: What one more equal byte adds to the sum of n log n over a window's bytes.
_GAIN = np.diff(np.concatenate([[0], np.round(1_000 * _count * np.log2(_count)).astype(np.int64)]))
_FACTORS = np.random.default_rng(3).integers(0, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _disorder(x: np.ndarray) -> np.ndarray:
    """For the window from each position, its entropy on a scale that falls
    from 0 (all bytes differ) as bytes repeat."""
    before, after = np.zeros(len(x), np.uint8), np.zeros(len(x), np.uint8)
    for lag in range(1, WINDOW):
        same = x[lag:] == x[:-lag]
        before[lag:] += same
        after[:-lag] += same
    _, n = np.unique(x[:WINDOW], return_counts=True)
    steps = _GAIN[before[WINDOW:]] - _GAIN[after[: len(x) - WINDOW]]
    return -(sum(int(_GAIN[:k].sum()) for k in n) + np.concatenate([[0], np.cumsum(steps)]))


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every feature, in order.

    Zeros follow each text, so that a window starts at each of its bytes. The
    highest of all always counts, and every text but an empty one has a feature."""
    gap = b"\0" * (WINDOW - 1)
    x = np.frombuffer(b"".join(t + gap for t in texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    if not sizes.sum():
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    n = len(x) - WINDOW + 1
    owner = np.repeat(np.arange(len(texts)), sizes + WINDOW - 1)[:n]
    inside = np.arange(n) - (np.cumsum(sizes + WINDOW - 1) - sizes - WINDOW + 1)[owner] < sizes[owner]
    # Equal entropies are told apart by content.
    mark = (x[:n].astype(np.int64) * 40_503 + x[5 : n + 5].astype(np.int64) * 30_011 + x[7 : n + 7].astype(np.int64) * 10_007) & 0xFFFF
    rank = np.where(inside, (_disorder(x) + 400_000 << 16) | mark, -1)
    # The gap after a text keeps its ranks from those of the next.
    edge = np.full(NEIGHBOURS, -1, np.int64)
    high, width = np.concatenate([edge, rank, edge]), 1
    while width < NEIGHBOURS:
        high[:-width] = np.maximum(high[:-width], high[width:])
        width *= 2
    at = np.flatnonzero((rank >= 0) & (rank > high[:n]) & (rank >= high[NEIGHBOURS + 1 : NEIGHBOURS + 1 + n]))
    found = (np.lib.stride_tricks.sliding_window_view(x, WINDOW)[at].astype(np.uint64) * _FACTORS).sum(1)
    return owner[at], found ^ (found >> np.uint64(29))


def fingerprint_texts(texts: list[str]) -> list[np.ndarray]:
    """A row of filter bits, packed into bytes, for every 160 features. An
    empty text has none."""
    out: list[np.ndarray] = []
    coded, start = [t.encode("utf-8", "surrogatepass") for t in texts], 0
    while start < len(coded):
        end, total = start, 0
        while end < len(coded) and (end == start or total + len(coded[end]) <= GROUP):
            total += len(coded[end])
            end += 1
        text, feature = _features(coded[start:end])
        n = np.bincount(text, minlength=end - start)
        start = end
        filters = -(-n // FILTER_FEATURES)
        first = np.cumsum(filters) - filters
        row = first[text] + (np.arange(len(text)) - (np.cumsum(n) - n)[text]) // FILTER_FEATURES
        bits = np.zeros((filters.sum(), FILTER_BITS), bool)
        for i in range(BITS_PER_FEATURE):
            bits[row, ((feature >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1)
        out += [packed[a : a + k] for a, k in zip(first, filters)]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How much of the smaller text's features the other one has, from 0 to 1.

    Each of its filters is set against the best of the other's. Bits that chance
    would make equal are taken off: the more filters there are to choose from and
    the fewer bits are set, the more of them. Two empty texts are alike, an empty
    and another one are not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b) or (len(a) == len(b) == 1 and np.bitwise_count(a).sum() > np.bitwise_count(b).sum()):
        a, b = b, a
    a, b = a.view(np.uint64), b.view(np.uint64)
    in_a, in_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    best = 0.0
    for own, n in zip(a, in_a):
        both, least = np.bitwise_count(b & own).sum(1, dtype=np.int64), np.minimum(in_b, n)
        share = in_b / FILTER_BITS
        chance = np.minimum(n * share + np.sqrt(2 * np.log(len(b)) * n * share * (1 - share)), least - 1)
        best += n * max(0.0, float(((both - chance) / (least - chance)).max()))
    return min(1.0, best / float(in_a.sum()))


def _as_text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def _compare_neighbours(batches):
    """Rows come in order, the last of each stretch followed by a ``borrowed``
    row, which only serves as its successor."""
    held = None
    for batch in batches:
        rows = ([held] if held else []) + list(zip(batch["doc_id"].to_pylist(), [t or "" for t in batch["text"].to_pylist()], batch["borrowed"].to_pylist()))
        held = rows[-1] if rows else None
        for start in range(0, len(rows) - 1, 1_000):
            part = rows[start : start + 1_001]
            prints = fingerprint_texts([t for _, t, _ in part])
            pairs = [(i, doc, text, part[i + 1][1]) for i, (doc, text, borrowed) in enumerate(part[:-1]) if not borrowed]
            edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for _, _, text, after in pairs]
            changed = fingerprint_texts(edited)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([p[1] for p in pairs], pa.int64()),
                "n_chars": pa.array([len(p[2]) for p in pairs], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array([_as_text(prints[p[0]]) for p in pairs], pa.string()),
                "edited_fingerprint": pa.array([_as_text(c) for c in changed], pa.string()),
                "near_edited": pa.array([likeness(prints[p[0]], c) for p, c in zip(pairs, changed)], pa.float64()),
                "near_next": pa.array([likeness(prints[p[0]], prints[p[0] + 1]) for p in pairs], pa.float64()),
            })


def compare_with_next(texts: DataFrame, stretch: int = 4_000) -> DataFrame:
    """Fingerprint every text, and one in which the start of the next text, by
    descending ``doc_id``, replaces its last third.

    Columns ``doc_id`` (whole numbers, nulls last) and ``text`` are read; the
    last text is followed by the first. Documents are dealt into stretches of
    about ``stretch`` by id, so that no task needs more than its stretch and
    one document of the next.
    """
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n = texts.count()
    parts = max(1, -(-n // stretch))
    bounds = np.unique(texts.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)).astype(np.int64) if parts > 1 else np.empty(0, np.int64)
    # The greatest ids are in stretch 0; nulls are in the last.
    number = F.arrow_udf(lambda ids: pa.array(len(bounds) - np.searchsorted(bounds, ids.fill_null(-(2**63)).to_numpy(), side="left").astype(np.int64)), "long")
    dealt = texts.withColumn("stretch", number("doc_id"))
    first = sorted((r.stretch, r.doc_id) for r in dealt.groupBy("stretch").agg(F.max("doc_id").alias("doc_id")).collect())
    # A stretch's first document also closes the stretch before it.
    before = texts.sparkSession.createDataFrame([(doc, first[i - 1][0]) for i, (_, doc) in enumerate(first)], "first_id long, closes long")
    firsts = texts.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("first_id"))).dropDuplicates(["closes"])
    rows = dealt.withColumn("borrowed", F.lit(False)).unionByName(firsts.select("doc_id", "text", F.col("closes").alias("stretch"), F.lit(True).alias("borrowed")))
    ordered = rows.repartition(parts, "stretch").sortWithinPartitions("stretch", "borrowed", F.desc_nulls_last("doc_id"))
    return ordered.select("doc_id", "text", "borrowed").mapInArrow(
        _compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


@job
def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint every document and measure how an edit and another text differ from it."""
    return compare_with_next(read_table(spark, tables, "documents"))
