"""Token files, aligned tokenizers and repaired conversations against plain
versions of the same results, on small made-up rows with nulls, empty and long
texts, ties and repeats."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from climate_spark.llm import alignment, chat_repair, token_files, words

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    mixed = ["a", "Bc", " ", "  ", "\n", "é", "12", "!", "'s", " the", "<|endoftext|>"]
    odd = [None, "", " ", "a  b   c ", "x ▁ y", "<|endoftext|> <s> <0x41>\n\n  now \t z ", " lead", "\x1c a \x85 b", "同じ" * 30_000, "né  " * 60_000, "word  other\n" * 20_000]
    rows = [*enumerate(odd), (None, "no id"), (10, odd[10]), (3, "same id"), (None, None)]
    return rows + [(100 + i, "".join(rng.choices(mixed, k=150))) for i in range(100)]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("texts"))
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    frame.selectExpr("*", "1 as start", "'x' as file", "2 as n_tokens", "3 as block").write.parquet(f"{folder}/documents.parquet")
    frame.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    return folder


def test_token_files_hold_what_the_library_gives(spark, tables, texts, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTE_LEVEL)
    ids = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in texts]
    found = sorted(token_files.pack_documents(spark, tables, folder=str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    # Any choice of documents can be read by itself.
    index = token_files.read_index(spark, str(tmp_path / "files"))
    some = token_files.read_token_files(index.where("doc_id in (5, 7, 120)"), str(tmp_path / "files")).collect()
    assert {r.doc_id: r.token_ids for r in some} == {i: x for i, x in ids if i in (5, 7, 120)}


def test_files_of_lost_tasks_are_not_read(spark, tables, tmp_path):
    folder = str(tmp_path / "files")
    before = sorted(token_files.pack_documents(spark, tables, folder=folder).collect(), key=str)
    (tmp_path / "files" / "ids-00000000-left-behind").write_bytes(b"part of a file")
    index = token_files.read_index(spark, folder)
    after = token_files.read_token_files(index, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(after, key=str) == before


def aligned_plainly(texts):
    """All pairs of overlapping byte ranges of whole texts' tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    first_bytes = alignment.token_bytes(first.get_vocab())
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    documents, held = [], Counter()
    for i, text in texts:
        whole = f" {text or ''}".encode()
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        spans = []
        for tokens in ([first_bytes[x] for x in a], [piece(x) for x in b]):
            ends = np.cumsum([len(t) for t in tokens]).tolist()
            spans.append([(e - len(t), e) for t, e in zip(tokens, ends)])
            if b"".join(tokens) != whole:
                a, b = [], []
        if not a:
            documents.append((i, [], [], [], ""))
            continue
        links, j = [], 0
        for x, (start, end) in zip(a, spans[0]):
            while spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(b) and spans[1][k][0] < end:
                links.append((x, b[k]))
                k += 1
        groups, at = defaultdict(lambda: ([], [])), sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        for side, ids in enumerate((a, b)):
            for x, place in zip(ids, np.searchsorted(at, [e for _, e in spans[side]])):
                groups[place][side].append(str(x))
        written = ";".join("|".join(map(",".join, groups[g])) for g in sorted(groups))
        held.update(set(links))
        documents.append((i, a, b, links, written))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    digest = lambda w: hashlib.sha256(w.encode()).hexdigest() if w else ""
    return [(i, len(a), len(b), w.count(";") + bool(w), len(links), sum(held[l] == most[l[0]] for l in links), sum(held[l] for l in links), digest(w)) for i, a, b, links, w in documents]


def test_alignment_equals_that_of_whole_texts(spark, tables, texts):
    found = alignment.align_all_documents(spark, tables)
    assert Counter(map(tuple, found.collect())) == Counter(aligned_plainly(texts))


def test_fragments_join_in_any_grouping():
    with open(BYTE_LEVEL, encoding="utf-8") as spec, open(PIECES, "rb") as proto:
        aligner = alignment.Aligner(spec.read(), proto.read())
    rng = random.Random(5)
    for text in (" It's the first  line,\n the second one and the thïrd ", " nocutanywhere" * 3, " a b c d e f g"):
        want = aligner.close(text)
        for _ in range(30):
            cuts = sorted(rng.sample(range(1, len(text)), 5))
            parts = [aligner.fragment(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)])]
            while len(parts) > 1:
                i = rng.randrange(len(parts) - 1)
                parts[i : i + 2] = [aligner.compose(*parts[i : i + 2])]
            got = aligner.whole(parts[0])
            assert got.written == want.written and got.sizes.tolist() == want.sizes.tolist()
            assert got.pairs.tolist() == want.pairs.tolist() and got.times.tolist() == want.times.tolist()


def repaired_plainly(turns):
    """Every way to a sound conversation, cheapest first and then by letters."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    faults, seen = [], set()
    for _, role, text in turns:
        full = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not full else "duplicate" if (role, text) in seen else "truncated" if full[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    ways, done = [(0, "", 0, "", ())], set()
    while ways:
        cost, audit, i, last, out = heapq.heappop(ways)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            break
        role = "assistant" if last == "u" else "user"
        heapq.heappush(ways, (cost + 5, audit + "I", i, role[0], (*out, f"{role}:")))
        if i < len(turns):
            heapq.heappush(ways, (cost + 2, audit + "D", i + 1, last, out))
        if i < len(turns) and faults[i] not in ("blank", "duplicate"):
            more = 5 * (faults[i] == "truncated")
            _, own, text = turns[i]
            if own[:1] == role[0] or (own[:1] == "s" and not last):
                heapq.heappush(ways, (cost + more, audit + "K", i + 1, own[0], (*out, f"{own}:{text}")))
            heapq.heappush(ways, (cost + more + 1, audit + "R", i + 1, role[0], (*out, f"{role}:{text}")))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    """Made-up chats, faulty on purpose: one of each kind of fault, one without
    turns, one longer than a stretch, and many random ones."""
    rng = random.Random(1)
    chats = {0: [], 1: [(None, "user", "a."), (1, None, None), (1, "system", "b."), (1, "system", "b."), (9, "", "c")], 2: [(i, "user", f"{i}.") for i in range(1_100)]}
    for i in range(3, 400):
        turn = lambda: (rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(["Yes.", "no", " \n", "What?", "So! ", None, f"{i}."]))
        chats[i] = [turn() for _ in range(rng.choice([1, 3, 6, 40]))]
    schema = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(i, *t) for i, turns in chats.items() for t in turns], schema)
    found = chat_repair.repair_report(rows.selectExpr("*", "1 as position", "2 as fault"), spark.createDataFrame([(i,) for i in chats], "conv_id long"))
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {i: repaired_plainly(t) for i, t in chats.items()}


def test_prices_lead_to_the_first_of_the_cheapest_edits():
    """Shapes as long as a stretch of the lattice, and a bit shorter and longer."""
    rng = random.Random(2)
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}
    for size in (0, 1, 2, 31, 32, 33, 64, 65, 130):
        for _ in range(20):
            shape = "".join(rng.choices("suaxSUAX-uaua", k=size))
            turns = [(i, roles[c.lower()], "" if c == "-" else f"{i}" + "." * c.islower()) for i, c in enumerate(shape)]
            *_, cost, audit, _ = repaired_plainly(turns)
            assert chat_repair.cheapest_edits(shape) == (audit, cost)


def test_empty_tables(spark, tables):
    for job in (token_files.pack_documents, alignment.align_all_documents):
        assert job(spark, f"{tables}/none").collect() == []
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_repair.repair_report(none, none).collect() == []


def test_different_words_are_encoded_many_in_a_row(monkeypatch):
    import pyarrow as pa
    import tokenizers

    class Counting:
        """The real tokenizer, noting how many texts it is given."""

        def __init__(self, spec):
            self.real = tokenizer.from_str(spec)

        def __getattr__(self, name):
            return getattr(self.real, name)

        def encode_batch_fast(self, texts, **more):
            used.extend(texts)
            return self.real.encode_batch_fast(texts, **more)

    used, tokenizer = [], tokenizers.Tokenizer
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Tokenizer", (), {"from_str": staticmethod(Counting)}))
    with open(BYTE_LEVEL, encoding="utf-8") as file:
        spec = file.read()
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé,.!'", k=6)) for _ in range(3_000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(50)]  # made up
    found = token_files.encoder(spec)(pa.array(texts))
    assert found == [np.array(tokenizer.from_str(spec).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert len(used) < 100 and sum(map(len, used)) < 30_000


def test_what_follows_a_word_is_encoded_apart(monkeypatch):
    """Made-up words, each with several endings; some hold special tokens or other scripts."""
    import pyarrow as pa
    import tokenizers

    class Counting:
        def __init__(self, spec):
            self.real = tokenizer.from_str(spec)

        def __getattr__(self, name):
            return getattr(self.real, name)

        def encode_batch_fast(self, some, **more):
            used.extend(some)
            return self.real.encode_batch_fast(some, **more)

    used, tokenizer = [], tokenizers.Tokenizer
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Tokenizer", (), {"from_str": staticmethod(Counting)}))
    with open(BYTE_LEVEL, encoding="utf-8") as file:
        spec = file.read()
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeéß", k=7)) for _ in range(2_000)]
    ends = [".", ",", "'s", "'ll.", "-x", ".\nThe", "\n\n", "42", "<|endoftext|>", "\tв", "e\u0301.", "ж!", "。a", "\x00", ""]
    texts = [" ".join(w + e for w in words) for e in ends] + [" ".join(ends[:-1]), "'s", ""]
    found = token_files.encoder(spec)(pa.array(texts))
    assert sum(map(len, used)) < 0.5 * sum(map(len, texts))
    assert found == [np.array(tokenizer.from_str(spec).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_small_batches_are_encoded_together():
    import pyarrow as pa

    batches = [pa.RecordBatch.from_pydict({"text": ["some words"] * 100, "at": [i] * 100}) for i in range(50)]
    found = list(words.gather(iter(batches), "text", 10_000))
    assert 5 <= len(found) <= 10 and max(b["text"].nbytes for b in found) <= 10_000
    assert pa.Table.from_batches(found) == pa.Table.from_batches(batches).combine_chunks()
    assert list(words.gather(iter([]), "text", 10)) == []
