"""Which tokens of one tokenizer stand for which tokens of another.

Both encode the same text. Where a token of each ends at the same byte, the text
is cut into groups. Inside a group, tokens whose bytes overlap are linked.

Long documents are dealt out in ranges of bytes. A range gives a fragment: text
up to the first place where both tokenizers start anew, the groups between such
places, and text after the last. The open ends of neighbours join, so fragments
can be put together in any grouping, level by level, in many tasks at once.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm.store import keep, read_table
from climate_spark.llm.word_tokens import CUT, WordCache, one_thread
from climate_spark.llm.words import one_array, stretches, sums_per_text
from climate_spark.session import job

RANGE_BYTES = 65_536
#: Fragments that one step puts together.
FAN = 64
#: Text that a task aligns at once.
TEXT_BYTES = 300_000
#: Text whose links are looked up together.
BLOCK_BYTES = 12_000_000


class Groups(NamedTuple):
    """Closed groups: how they are written, numbers of tokens of each kind and
    of groups, the different links with their times, and whether both
    tokenizers gave the text's own bytes. A link is a number: the first
    tokenizer's id, times 2^32, plus the second one's."""

    written: str
    sizes: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    same: bool


class Fragment(NamedTuple):
    """``groups`` is None if the range holds no cut; all its text is in ``head``."""

    head: str
    groups: Groups | None
    tail: str


def token_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """Every id's bytes in a byte-level vocabulary, which writes printable bytes
    as themselves and the others as the characters from U+0100, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return out


class Aligner:
    """Aligns texts. ``spec`` is a byte-level tokenizer in JSON form, ``proto`` a
    SentencePiece model, which marks the start of a text with a space."""

    def __init__(self, spec: str, proto: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        one_thread()
        first = Tokenizer.from_str(spec)
        first.encode_special_tokens = True
        first.no_truncation()
        first.no_padding()
        second = sentencepiece.SentencePieceProcessor(model_proto=proto)
        piece = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        # Each id's bytes and how it is written, of both tokenizers.
        self.bytes = [pa.array(x, pa.binary()) for x in (token_bytes(first.get_vocab()), map(piece, range(second.get_piece_size())))]
        self.written = [pa.array(map(str, range(len(x))), pa.string()) for x in self.bytes]
        ids = lambda tokens: array("i", tokens).tobytes()
        # Words begin with a space, which the second tokenizer adds by itself.
        self.known = WordCache(lambda words: (
            (ids(a.ids), ids(b)) for a, b in zip(first.encode_batch_fast(words, add_special_tokens=False), second.encode([w[1:] for w in words], num_threads=1))
        ))

    def close(self, text: str) -> Groups:
        """The groups of a text that begins and ends where both start anew."""
        return self.close_all([text])[0]

    def close_all(self, texts: list[str]) -> list[Groups]:
        """As ``close``, for many texts at once. Those that a tokenizer doesn't give
        back have no groups."""
        cut = [CUT.split(t) if t else [] for t in texts]
        known = self.known.of(cut)
        coded = [tuple(zip(*map(known, words))) or ((), ()) for words in cut]

        # All texts' tokens in a row: where each ends, and where each text's end.
        flat, ends, counts, spelled = [], [], [], []
        for side, table in enumerate(self.bytes):
            parts = [b"".join(c[side]) for c in coded]
            flat.append(np.frombuffer(b"".join(parts), np.int32))
            counts.append(np.array([len(x) // 4 for x in parts], np.int64))
            tokens = table.take(pa.array(flat[side]))
            ends.append(np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False), dtype=np.int64))
            edges = np.concatenate([[0], ends[side]])[np.cumsum([0, *counts[side]])].tolist()
            data = b"".join([tokens.buffers()[2]]) if len(tokens) else b""
            spelled.append([data[a:b] for a, b in zip(edges, edges[1:])])
        same = np.array([t.encode() == a == b for t, a, b in zip(texts, *spelled)], bool)
        if not same.all():
            texts = [t if ok else "" for t, ok in zip(texts, same)]
            return [g._replace(same=bool(ok)) for g, ok in zip(self.close_all(texts), same)]
        text_ends = np.cumsum([len(x) for x in spelled[0]], dtype=np.int64)
        until = lambda places, among: np.concatenate([[0], np.searchsorted(among, places, side="right")])

        # Tokens overlap in one stretch at most, which ends where either does.
        merged = np.sort(np.concatenate(ends), kind="stable")  # two sorted runs: merged in one pass
        twice = np.append(False, merged[1:] == merged[:-1])[: len(merged)]
        both, common = merged[~twice], merged[twice]
        links = (flat[0][np.searchsorted(ends[0], both)].astype(np.int64) << 32) | flat[1][np.searchsorted(ends[1], both)]
        of_text = until(text_ends, both)
        found = [np.unique(links[a:b], return_counts=True) for a, b in zip(of_text, of_text[1:])]

        join = lambda values, offsets, mark: pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values), mark)
        groups = pc.binary_join_element_wise(*(join(names.take(pa.array(x)), until(common, e), ",") for names, x, e in zip(self.written, flat, ends)), "|")
        group_ends = until(text_ends, common)
        sizes = np.stack([*counts, np.diff(group_ends)], axis=1)
        return [Groups(w, n, *f, True) for w, n, f in zip(join(groups, group_ends, ";").to_pylist(), sizes, found)]

    def fragment(self, text: str) -> Fragment:
        """The fragment of a range that may begin and end anywhere."""
        words = CUT.split(text)
        if len(words) == 1:
            return Fragment(text, None, "")
        return Fragment(words[0], self.close("".join(words[1:-1])), words[-1])

    def compose(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges. Composing is associative."""
        if left.groups is None:
            return Fragment(left.head + right.head, right.groups, right.tail)
        if right.groups is None:
            return Fragment(left.head, left.groups, left.tail + right.head)
        return Fragment(left.head, joined([left.groups, self.close(left.tail + right.head), right.groups]), right.tail)

    def whole(self, fragment: Fragment) -> Groups:
        """All groups of a document, whose ends are closed."""
        if fragment.groups is None:
            return self.close(fragment.head)
        return joined([self.close(fragment.head), fragment.groups, self.close(fragment.tail)])


def joined(parts: list[Groups]) -> Groups:
    pairs, at = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, at, np.concatenate([p.times for p in parts]))
    return Groups(";".join(p.written for p in parts if p.written), sum(p.sizes for p in parts), pairs, times, all(p.same for p in parts))


_PARTS = "cut boolean, head string, tail string, written string, sizes array<long>, pairs array<long>, times array<long>, same boolean"
_DOCUMENT = "n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"


def _to_columns(fragments: list[Fragment]) -> list[pa.Array]:
    none = Groups("", np.zeros(3, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), True)
    groups = [f.groups or none for f in fragments]
    lists = [pa.array([getattr(g, name) for g in groups], pa.list_(pa.int64())) for name in ("sizes", "pairs", "times")]
    text = lambda values: pa.array(values, pa.string())
    return [pa.array([f.groups is not None for f in fragments], pa.bool_()), text([f.head for f in fragments]), text([f.tail for f in fragments]), text([g.written for g in groups]), *lists, pa.array([g.same for g in groups], pa.bool_())]


def _from_columns(table) -> list[Fragment]:
    numbers = lambda name: [np.array(x, np.int64) for x in table[name].to_pylist()]
    groups = map(Groups, table["written"].to_pylist(), numbers("sizes"), numbers("pairs"), numbers("times"), table["same"].to_pylist())
    return [Fragment(head, g if cut else None, tail) for cut, head, g, tail in zip(table["cut"].to_pylist(), table["head"].to_pylist(), groups, table["tail"].to_pylist())]


def _document_columns(found: list[Groups]) -> list[pa.Array]:
    """A text that a tokenizer doesn't give back has no tokens."""
    empty = Groups("", np.zeros(3, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), True)
    found = [g if g.same else empty for g in found]
    lists = [pa.array([getattr(g, name) for g in found], pa.list_(pa.int64())) for name in ("pairs", "times")]
    return [*(pa.array([int(g.sizes[i]) for g in found], pa.int64()) for i in range(3)), pa.array([hashlib.sha256(g.written.encode()).hexdigest() if g.written else "" for g in found], pa.string()), *lists]


def _batch(names: str, columns: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, names=[n.split()[0] for n in names.split(", ")])


def align_documents(texts: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Per row of ``texts``: ``doc_id``, numbers of tokens and groups, the hash
    of the groups as written, and the different links with their times."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    with open(model, "rb") as file:
        proto = file.read()
    kind = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    texts = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text")
    longest = texts.agg(F.max(size)).first()[0] or 0

    def align_whole(batches):
        aligner = Aligner(spec, proto)
        for batch in batches:
            for start, end in stretches(batch["text"], TEXT_BYTES):
                part = batch.slice(start, end - start)
                found = aligner.close_all([f" {t}" if t else "" for t in one_array(part["text"]).to_pylist()])
                yield _batch(f"{kind}, {_DOCUMENT}", [part["doc_id"], *_document_columns(found)])

    short = texts.where(size <= RANGE_BYTES).mapInArrow(align_whole, f"{kind}, {_DOCUMENT}")
    if longest <= RANGE_BYTES:
        return short

    def cut_ranges(batches):
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                data = f" {text.as_py()}".encode()
                edges = [0]
                while edges[-1] < len(data):
                    edge = min(edges[-1] + RANGE_BYTES, len(data))
                    while edge < len(data) and data[edge] & 0xC0 == 0x80:  # inside a character
                        edge -= 1
                    edges.append(edge)
                n = len(edges) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([i] * n)), batch["digest"].take(pa.array([i] * n)), pa.array(range(n), pa.int64()), pa.array([data[a:b].decode() for a, b in zip(edges, edges[1:])])],
                    names=["doc_id", "digest", "part", "piece"],
                )

    def make_fragments(batches):
        aligner = Aligner(spec, proto)
        for batch in batches:
            for start, end in stretches(batch["piece"], TEXT_BYTES):
                part = batch.slice(start, end - start)
                yield _batch(f"doc_id, digest, part, copies, {_PARTS}", [*(part[c] for c in ("doc_id", "digest", "part", "copies")), *_to_columns([aligner.fragment(t) for t in part["piece"].to_pylist()])])

    made = []  # a task's aligner, for all its groups

    def compose(table: pa.Table) -> pa.Table:
        if not made:
            made.append(Aligner(spec, proto))
        aligner, table = made[0], table.sort_by("part")
        fragments = _from_columns(table)
        while len(fragments) > 1:
            fragments = [aligner.compose(*fragments[i : i + 2]) if i + 1 < len(fragments) else fragments[i] for i in range(0, len(fragments), 2)]
        first = table.slice(0, 1).combine_chunks()
        up = pa.array([first["part"][0].as_py() // FAN], pa.int64())
        return pa.Table.from_batches([_batch(f"doc_id, digest, part, copies, {_PARTS}", [first["doc_id"].chunk(0), first["digest"].chunk(0), up, first["copies"].chunk(0), *_to_columns(fragments)])])

    def finish(batches):
        aligner = Aligner(spec, proto)
        for batch in batches:
            yield _batch(f"{kind}, copies, {_DOCUMENT}", [batch["doc_id"], batch["copies"], *_document_columns([aligner.whole(f) for f in _from_columns(batch)])])

    # Rows that are equal are aligned once, and the shuffle that finds them also
    # deals the ranges of a document to many tasks.
    ranges = texts.where(size > RANGE_BYTES).withColumn("digest", F.sha2(F.col("text").cast("binary"), 256)).mapInArrow(cut_ranges, f"{kind}, digest string, part long, piece string")
    ranges = ranges.groupBy("doc_id", "digest", "part").agg(F.any_value("piece").alias("piece"), F.count("*").alias("copies"))
    schema = f"{kind}, digest string, part long, copies long, {_PARTS}"
    fragments, parts = ranges.mapInArrow(make_fragments, schema), longest // (RANGE_BYTES - 4) + 1
    while parts > 1:
        fragments = fragments.groupBy("doc_id", "digest", F.expr(f"part div {FAN}")).applyInArrow(compose, schema)
        parts = -(-parts // FAN)
    whole = fragments.mapInArrow(finish, f"{kind}, copies long, {_DOCUMENT}")
    return short.unionByName(whole.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies"))


def count_links(texts: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Align texts and set every link against all texts: ``n_links``, ``n_best``
    (links that are held by the most texts among those of their first token, ties
    included) and ``count_sum``, how many texts hold each link, summed up."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    aligned = align_documents(texts, tokenizer, model)
    aligned = keep(aligned.withColumn("block", F.expr(f"pmod(monotonically_increasing_id(), {total // BLOCK_BYTES + 1})")), "aligned")

    # Links are counted in each block first. A block asks once for each link.
    held = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("texts")).withColumn("a", F.shiftright("pair", 32))
    most = totals.groupBy("a").agg(F.max("texts").alias("most"))
    counted = totals.join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))
    asked = held.select(F.col("block").alias("asking"), "pair").join(counted, "pair")

    def look_up(documents: pa.Table, links: pa.Table) -> pa.Table:
        documents = documents.combine_chunks()
        column = lambda name: links[name].to_numpy().astype(np.int64)
        order = np.argsort(column("pair"))
        flat = lambda name: one_list(documents[name])
        offsets, pairs = flat("pairs")
        _, times = flat("times")
        at = order[np.searchsorted(column("pair"), pairs, sorter=order)] if len(pairs) else np.empty(0, np.int64)
        sums = [sums_per_text(v, offsets) for v in (times, times * column("best")[at], times * column("texts")[at])]
        return documents.select(["doc_id", "n_a", "n_b", "n_groups"]).append_column("n_links", pa.array(sums[0])).append_column("n_best", pa.array(sums[1])).append_column("count_sum", pa.array(sums[2])).append_column("groups_sha256", documents["groups_sha256"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(look_up, schema)


def one_list(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of a list column."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], lists.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy(zero_copy_only=False).astype(np.int64)


@job
def align_all_documents(spark: SparkSession, tables: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    They default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names. Null and empty texts, and texts that a
    tokenizer doesn't give back byte by byte, have no tokens: all numbers are 0
    and the hash is empty. Repeated rows count as often as they occur."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return count_links(read_table(spark, tables, "documents").select("doc_id", "text"), tokenizer or os.path.join(folder, "byte_bpe_50k.json"), model or os.path.join(folder, "piece_bpe_32k.model"))
