"""Scoring texts with a language model learnt from the corpus.

The chance of a word mixes two sources. One is how often the word occurs in
texts of the same kind, over the whole corpus; which kind a text is of follows
from its words so far. The other spells the word in subword tokens, by a causal
self-attention model that looks back over the text. Words that the corpus lacks
are scored by their spelling alone.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm.attention import AttentionModel, learn_attention, pack_learned, score_tokens, start_attention, unpack_learned
from climate_spark.llm.store import in_fold, keep, read_table, sample_texts
from climate_spark.llm.words import Words, frugal, frugal_group, hash_words, split_words, stretches, sums_per_text
from climate_spark.session import job

TOKENS = 1_024  # the first merges of the tokenizer, and one token for a text's end
END = TOKENS - 1
KINDS = 6
FREQUENCY_SHARE = 0.8
CHUNK_BYTES = 16_000_000
#: Words whose tokens are in memory at once.
WORDS_AT_ONCE = 200_000
#: Words that are spelt at once.
SPELL_AT_ONCE = 20_000
#: Bytes of texts that are split at once to find their shapes.
SHAPE_BYTES = 4_000_000
#: Texts whose shapes are in memory at once.
TEXTS_AT_ONCE = 2_000
#: The attention model's weights are averaged over all chunks so many times.
ROUNDS = 4
#: Tokens that the attention model learns from at once.
TOKENS_AT_ONCE = 1_500_000
#: How tiktoken's byte-pair tokenizers of this kind cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Speller:
    """Subword tokens of words, each word with a space before it."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding("first merges", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.begins = np.zeros(TOKENS, bool)
        self.begins[[i for t, i in ranks.items() if t[:1] == b" "] + [END]] = True

    def spell(self, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' tokens in a row, the text's end as a last word, and where each word begins."""
        some = (vocabulary[i : i + SPELL_AT_ONCE] for i in range(0, len(vocabulary), SPELL_AT_ONCE))
        tokens = np.concatenate([np.empty(0, np.int64), *(np.array(self.encoding.encode_ordinary("".join(f" {w}" for w in words)), np.int64) for words in some)])
        first = np.flatnonzero(self.begins[tokens])
        if len(first) != len(vocabulary):  # words of unusual white space can run together
            each = [self.encoding.encode_ordinary(f" {w}") for w in vocabulary]
            tokens = np.array([t for e in each for t in e], np.int64)
            first = np.cumsum([0, *map(len, each)])[:-1].astype(np.int64)
        return np.append(tokens, END), np.append(first, len(tokens))


def read_ranks(path: str) -> dict[bytes, int]:
    """The first ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        pairs = (line.split() for line in file)
        return {base64.b64decode(t): int(i) for t, i in pairs if int(i) < END}


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word ids with an end after every text, numbered as one more word."""
    return np.insert(words.ids, words.offsets[1:], len(words.vocabulary)), words.offsets + np.arange(len(words.offsets))


def _stream(ids: np.ndarray, offsets: np.ndarray, tokens: np.ndarray, first: np.ndarray):
    """The tokens of some texts: each one's input, its successor and its text.
    An end stands before each text."""
    size = np.diff(np.append(first, len(tokens)))[ids]
    ends = np.cumsum(size)
    following = tokens[np.repeat(first[ids] - ends + size, size) + np.arange(ends[-1])]
    per_text = np.diff(np.concatenate([[0], ends])[offsets])
    inputs = np.concatenate([[END], following[:-1]])
    return inputs, following, np.repeat(np.arange(len(per_text)), per_text)


def _shape(inputs: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Each text's share of each token, as a point whose distances compare shares."""
    counts = np.bincount(text * TOKENS + inputs, minlength=n * TOKENS).reshape(n, TOKENS).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _nearest(shapes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * shapes @ centres.T).argmin(1)


def _find_kinds(shapes: np.ndarray) -> np.ndarray:
    """Centres of the kinds of texts, by k-means."""
    centres = shapes[np.random.default_rng(0).choice(len(shapes), KINDS, replace=len(shapes) < KINDS)]
    for _ in range(20):
        near = _nearest(shapes, centres)
        centres = np.stack([shapes[near == k].mean(0) if (near == k).any() else centres[k] for k in range(KINDS)])
    return centres


def _slices(offsets: np.ndarray):
    """Ranges of at most ``TEXTS_AT_ONCE`` texts with about ``WORDS_AT_ONCE`` words, one text at least."""
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + WORDS_AT_ONCE, side="right")) - 1)
        end = min(end, start + TEXTS_AT_ONCE)
        yield start, end
        start = end


def _shapes(ranks: dict[bytes, int]):
    """The shapes of texts, many in a row."""

    def run(batches):
        speller = Speller(ranks)
        for texts in (b["text"].slice(start, end - start) for b in batches for start, end in stretches(b["text"], SHAPE_BYTES)):
            words = split_words(texts)
            (ids, offsets), (tokens, first) = _with_ends(words), speller.spell(words.vocabulary)
            for a, b in _slices(offsets):
                inputs, _, text = _stream(ids[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], tokens, first)
                yield pa.RecordBatch.from_pydict({"shapes": pa.array([_shape(inputs, text, b - a).astype(np.float16).tobytes()], pa.binary())})

    return run


def _sum_kinds(centres: np.ndarray):
    """How many texts are nearest to each centre, and the sum of their shapes."""

    def run(batches):
        sums = np.zeros((KINDS, TOKENS + 1))
        for batch in batches:
            for row in batch["shapes"]:
                shapes = np.frombuffer(row.as_buffer(), np.float16).reshape(-1, TOKENS).astype(np.float32)
                near = _nearest(shapes, centres)
                member = np.eye(KINDS, dtype=np.float32)[near]
                sums[:, :TOKENS] += member.T @ shapes
                sums[:, TOKENS] += member.sum(0)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.ravel()], pa.list_(pa.float64()))})

    return run


def find_kinds(texts: DataFrame, ranks: dict[bytes, int], sample: int) -> np.ndarray:
    """Centres of the kinds of all ``texts``, by k-means.

    It starts from the centres of at most ``sample`` texts. Every round then moves
    each centre to the mean of all texts nearest to it, until none moves."""
    shapes = keep(texts.select("text").mapInArrow(frugal(_shapes(ranks)), "shapes binary"), "text-shapes")
    some = sorted(r.text for r in sample_texts(texts, texts.select("doc_id").distinct(), sample).collect())
    some = pa.array([some[i] for i in np.random.default_rng(0).permutation(len(some))] or [""], pa.string())
    first = [np.frombuffer(b["shapes"][0].as_buffer(), np.float16) for b in _shapes(ranks)([pa.RecordBatch.from_pydict({"text": some})])]
    centres = _find_kinds(np.concatenate(first).reshape(-1, TOKENS).astype(np.float32))
    for _ in range(20):
        sums = np.zeros(KINDS * (TOKENS + 1))
        found = shapes.mapInArrow(_sum_kinds(centres), "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).toArrow()
        sums[found["pos"].to_numpy()] = found["total"].to_numpy()
        sums = sums.reshape(KINDS, TOKENS + 1)
        held = sums[:, TOKENS:]
        moved = np.where(held > 0, sums[:, :TOKENS] / np.maximum(held, 1), centres).astype(np.float32)
        still, centres = np.allclose(moved, centres, atol=1e-5), moved
        if still:
            break
    return centres


def _count(ranks: dict[bytes, int], centres: np.ndarray, parts: int):
    """Count a chunk's words and pairs of tokens.

    Gives a row for each range of word hashes, with how often the chunk's
    learning texts of each kind hold every word; a row with the pairs; and rows
    with the tokens of all learning texts, dealt over the rounds of learning."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        speller, words = Speller(ranks), split_words(table["text"])
        (ids, offsets), (tokens, first) = _with_ends(words), speller.spell(words.vocabulary)
        learn = table["learn"].to_numpy()
        n, pairs = len(words.vocabulary) + 1, np.zeros(TOKENS * TOKENS, np.int64)
        counts, stream = np.zeros(n * KINDS, np.int64), [np.array([END], np.uint16)]
        for a, b in _slices(offsets):
            part = ids[offsets[a] : offsets[b]]
            inputs, following, text = _stream(part, offsets[a : b + 1] - offsets[a], tokens, first)
            used = learn[a:b][text]
            pairs += np.bincount(inputs[used] * TOKENS + following[used], minlength=len(pairs))
            stream.append(following[used].astype(np.uint16))
            kind = np.repeat(_nearest(_shape(inputs, text, b - a), centres), np.diff(offsets[a : b + 1]))
            used = np.repeat(learn[a:b], np.diff(offsets[a : b + 1]))
            counts += np.bincount(part[used] * KINDS + kind[used], minlength=len(counts))
        hashes = hash_words([*words.vocabulary, "\n"])
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts.reshape(n, KINDS)[order].astype(np.uint32)
        cuts = np.searchsorted(_part(hashes, parts), np.arange(parts + 1))
        held = np.flatnonzero(np.diff(cuts))
        seen = np.flatnonzero(pairs)
        streams = _stretches_of(np.concatenate(stream))
        none = [None] * len(streams)
        return pa.table({
            "chunk": pa.array(np.full(len(held) + 1 + len(streams), table["chunk"][0].as_py()), pa.int64()),
            "part": pa.array([*held, -1, *(-2 - i % ROUNDS for i in range(len(streams)))], pa.int64()),
            "hashes": pa.array([*(hashes[cuts[i] : cuts[i + 1]].tobytes() for i in held), None, *none], pa.binary()),
            "counts": pa.array([*(counts[cuts[i] : cuts[i + 1]].tobytes() for i in held), None, *none], pa.binary()),
            "pairs": pa.array([*[None] * len(held), seen, *none], pa.list_(pa.int64())),
            "times": pa.array([*[None] * len(held), pairs[seen], *none], pa.list_(pa.int64())),
            "tokens": pa.array([*[None] * len(held), None, *streams], pa.binary()),
        })

    return run


def _stretches_of(stream: np.ndarray) -> list[bytes]:
    """Cut a stream of tokens into equal stretches, as many for each round.
    Each also has the token before it, as the first one's input."""
    n = len(stream) - 1
    cuts = np.linspace(0, n, ROUNDS * -(-n // (ROUNDS * TOKENS_AT_ONCE)) + 1).astype(np.int64) if n else np.zeros(1, np.int64)
    return [stream[a : b + 1].tobytes() for a, b in zip(cuts[:-1], cuts[1:]) if a < b]


def _learn(model: AttentionModel, packed: np.ndarray):
    """Learn from each stretch of tokens, starting from the same weights."""

    def run(batches):
        for batch in batches:
            for row in batch["tokens"]:
                stream = np.frombuffer(row.as_buffer(), np.uint16).astype(np.int64)
                inputs = stream[:-1]
                learnt = learn_attention(model, packed, inputs, stream[1:], np.cumsum(inputs == END))
                yield pa.RecordBatch.from_pydict({"n": pa.array([len(inputs)], pa.int64()), "learnt": pa.array([learnt], pa.list_(pa.float32()))})

    return run


def train_attention(streams: DataFrame, model: AttentionModel) -> AttentionModel:
    """Learn from every token of ``streams``, in the tasks that hold them.

    Each round uses its own share of every chunk. The tasks start a round from
    the same weights, take steps in proportion to their tokens, and the round
    ends with the mean of their weights by tokens. Only that mean, whose size
    is fixed, comes to the driver."""
    packed, small = pack_learned(model), model._replace(within=np.empty(0, np.float32))
    for turn in range(ROUNDS):
        learnt = streams.where(F.col("part") == -2 - turn).select("tokens").mapInArrow(frugal(_learn(small, packed)), "n long, learnt array<float>")
        mean = learnt.select("n", F.posexplode("learnt")).groupBy("pos").agg((F.sum(F.col("n") * F.col("col").cast("double")) / F.sum("n")).alias("mean")).toArrow()
        if len(mean):
            packed = np.empty(len(mean), np.float32)
            packed[mean["pos"].to_numpy()] = mean["mean"].to_numpy()
    return unpack_learned(model, packed)[0]


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _add_up(table: pa.Table) -> pa.Table:
    """Add up one range of words over all chunks, and answer each chunk with
    the sums of its own words. The first row also has the range's totals."""
    hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"].combine_chunks()]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32).reshape(-1, KINDS) for x in table["counts"].combine_chunks()])
    known, at = np.unique(np.concatenate(hashes), return_inverse=True)
    sums = np.stack([np.bincount(at, counts[:, k], minlength=len(known)) for k in range(KINDS)], axis=1)
    ends = np.cumsum([0, *map(len, hashes)])
    totals = [float((sums.sum(1) > 0).sum()), *sums.sum(0)]
    return pa.table({
        "chunk": table["chunk"], "part": table["part"],
        "sums": pa.array([sums[at[a:b]].astype(np.float32 if sums.max() < 2**24 else np.float64).tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
        "words": pa.array(np.diff(ends), pa.int64()),
        "totals": pa.array([totals, *[None] * (len(hashes) - 1)], pa.list_(pa.float64())),
    })


def _score(ranks: dict[bytes, int], model: AttentionModel, distinct: float, totals: np.ndarray):
    everything = totals.sum()

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        speller, words = Speller(ranks), split_words(texts["text"])
        (ids, offsets), (tokens, first) = _with_ends(words), speller.spell(words.vocabulary)
        rows = sorted(zip(answers["part"].to_pylist(), answers["sums"].to_pylist(), answers["words"].to_pylist()))
        by_hash = np.concatenate([np.frombuffer(s, np.float32 if len(s) == 4 * KINDS * n else np.float64).reshape(-1, KINDS) for _, s, n in rows]).astype(np.float64)
        counts = np.empty_like(by_hash)
        counts[np.argsort(hash_words([*words.vocabulary, "\n"]))] = by_hash
        every = counts.sum(1)
        # A kind's own frequencies, drawn a little towards those of all texts.
        share = 0.9 * counts / np.maximum(totals, 1) + 0.1 * every[:, None] / max(everything, 1)
        # What a word says about the kind of its text, drawn towards nothing if rare.
        tells = np.log((counts + 0.02 * every[:, None] + 1e-3) / (totals + 0.02 * everything + 1e-3))
        base = np.log10((every + 1) / (everything + distinct + 1))
        score, known, frequent, lead = [], [], [], np.log((totals + 1) / (everything + KINDS))
        for a, b in _slices(offsets):
            part, at = ids[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            inputs, following, text = _stream(part, at, tokens, first)
            chance, begin = score_tokens(model, inputs, following, text)
            size = np.diff(np.append(first, len(tokens)))[part]
            start = np.cumsum(size) - size
            # That a word ends here is part of its spelling; that one starts isn't.
            after = np.append(begin[start[1:]], 0)
            after[at[1:] - 1] = 0
            spelt = np.add.reduceat(chance.astype(np.float64), start) - begin[start] + after
            so_far = np.cumsum(tells[part], axis=0) - tells[part]
            so_far -= np.repeat(so_far[at[:-1]], np.diff(at), axis=0)
            kind = so_far + lead
            kind = np.exp(kind - kind.max(1, keepdims=True))
            usual = (kind * share[part]).sum(1) / kind.sum(1)
            mixed = np.logaddexp(np.log(np.maximum(FREQUENCY_SHARE * usual, 1e-300)), np.log(1 - FREQUENCY_SHARE) + spelt)
            score.append(sums_per_text(mixed / np.log(10), at))
            known.append(sums_per_text(every[part] > 0, at).astype(np.int64))
            frequent.append(sums_per_text(base[part], at))
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": pa.array(~texts["learn"].to_numpy()),
            "n_tokens": pa.array(np.diff(offsets), pa.int64()), "n_known": pa.array(np.concatenate(known)),
            "train_tokens": pa.array(np.full(len(texts), int(everything)), pa.int64()),
            "base_score": pa.array(np.concatenate(frequent)), "score": pa.array(np.concatenate(score)),
        })

    return run


def score_texts(texts: DataFrame, ranks_file: str, sample: int = 2_500) -> DataFrame:
    """Score every text by a model of those texts whose ``learn`` is true.

    Columns ``doc_id`` (whole numbers), ``text`` and ``learn`` are read; a null
    text counts as empty. Counts of words and token pairs cover all learning
    texts, and the attention model and the kinds of texts are learnt from all of
    them; ``sample`` texts only give the kinds' search its start. ``score`` is the
    log10 chance of a text, ``base_score`` that by the words' frequencies alone,
    one added to each."""
    spark, ranks = texts.sparkSession, read_ranks(ranks_file)
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), "learn")
    chunks = -(-(texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1) // CHUNK_BYTES)
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))

    centres = find_kinds(texts.where("learn"), ranks, sample)
    counted = keep(dealt.groupBy("chunk").applyInArrow(frugal_group(_count(ranks, centres, chunks)), "chunk long, part long, hashes binary, counts binary, pairs array<long>, times array<long>, tokens binary"), "word-counts")
    pairs = np.zeros(TOKENS * TOKENS)
    both = counted.where("part = -1").select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    for row in both.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n")).toLocalIterator():  # at most TOKENS^2 rows
        pairs[row.pair] = row.n
    model = train_attention(counted, start_attention(pairs.reshape(TOKENS, TOKENS), Speller(ranks).begins))

    answers = keep(counted.where("part >= 0").select("chunk", "part", "hashes", "counts").groupBy("part").applyInArrow(frugal_group(_add_up), "chunk long, part long, sums binary, words long, totals array<double>"), "word-sums")
    totals = answers.where("totals is not null").agg(*[F.sum(F.col("totals")[i]) for i in range(KINDS + 1)]).first()
    score = _score(ranks, model, float(totals[0] or 0), np.array([t or 0 for t in totals[1:]], float))
    return dealt.groupBy("chunk").cogroup(answers.drop("totals").groupBy("chunk")).applyInArrow(
        frugal_group(score, 2), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


@job
def score_documents(spark: SparkSession, tables: str, ranks_file: str | None = None) -> DataFrame:
    """Score every document by a model that hasn't seen the ``held_out`` ones.

    The tokenizer defaults to ``byte_bpe_50k.tiktoken`` in the folder that
    ``TOKENIZER_DIR`` names."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", (~in_fold("doc_id", 7, 2)).alias("learn"))
    return score_texts(documents, ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
