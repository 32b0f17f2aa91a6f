"""The operators on training text against brute force, round trips and
held-out labels, on small rows that hold nulls, empty texts, ties and repeats."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from climate_spark.llm import attention, chats, fingerprints, language_model, mixing, near_duplicates, quality, token_counts, top_k, toxicity, words

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = r"[^\x20\x09-\x0D]+"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def odd_texts() -> list[tuple[int, str | None]]:
    """Made-up texts: null, empty, blank, short, equal, nearly equal and very long."""
    long = " ".join(f"word{i % 4_001}" for i in range(60_000))
    near = [f"w{i}" for i in range(60)]
    return list(enumerate([None, "", " \n\t ", "One", "one two", "One  TWO", " ".join(near), " ".join([*near, "end"]), " ".join(["new", *near, "end"]), long, long + " tail", "é　x y <|endoftext|> Z", "same", "same"]))


@pytest.fixture(scope="module")
def tables(spark, odd_texts, tmp_path_factory) -> str:
    """A folder of small tables with columns that clash with results' names."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None if i % 3 else "en", None if i == 4 else f"s{i % 2}", 1) for i, t in odd_texts]
    spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as score", "'x' as kept", "2 as size").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i == 3)) for i in range(14)] + [(3, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in {"documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int", "embeddings": "vec_id long, embedding array<float>, label int", "conversations": "conv_id long, turn long, role string, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_near_duplicates_are_those_of_all_pairs(spark, tables, odd_texts):
    sets = {}
    for i, text in odd_texts:
        words = re.findall(WORD, lower(text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in ((a, b) for a in sets for b in sets if a < b):
            if 100 * len(sets[a] & sets[b]) >= 75 * max(len(sets[a] | sets[b]), 1):
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_documents(spark, tables).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_links_outside_the_largest_component(spark):
    """A chain in which the smallest text is like none but its neighbour."""
    words = [f"w{i}" for i in range(130)]
    rows = [(i, " ".join(words[3 * i : 3 * i + 60])) for i in range(20)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_links_between_members_of_short_and_long_lists(spark):
    """Made-up texts around one passage: neighbours are similar, others aren't."""
    passage = [f"p{i}" for i in range(40)]
    rows = [(i, " ".join([*passage, *(f"{i // 2}_{j}" for j in range(50)), str(i)])) for i in range(24)]
    rows += [(100 + i, " ".join([*(f"q{j}" for j in range(40)), *(f"{i // 2}-{j}" for j in range(50)), str(i)])) for i in range(6)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_components_of_paths_rings_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    ring = [(i, (i - 199) % 9 + 200) for i in range(200, 209)]
    edges = [*path, *ring, (9, 3), (3, 7), (3, 3), (9, 3)]
    got = {r.node: r.component for r in near_duplicates.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 200 for i in range(200, 209)} | {3: 3, 7: 3, 9: 3}


def test_token_counts_equal_the_library(spark, tables, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    want = {i: (len((t or "").encode()), len(encoder.encode(t or "", add_special_tokens=False))) for i, t in odd_texts}
    for _ in range(2):  # the second time from the cache
        found = token_counts.count_document_tokens(spark, tables, cache=str(tmp_path / "cache")).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == want
    assert spark.read.parquet(str(tmp_path / "cache")).count() == len({t or "" for _, t in odd_texts})


def test_lower_case_tokenizer_counts_each_word_once():
    assert token_counts.token_counter(f"{TOKENIZERS}/word_bpe_49k.json")[1]
    assert not token_counts.token_counter(f"{TOKENIZERS}/byte_bpe_50k.json")[1]


def test_base_scores_and_token_counts(spark, tables, odd_texts):
    words = {i: [*re.findall(WORD, lower(t or "")), "\n"] for i, t in odd_texts}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    count = collections.Counter(w for i, ws in words.items() if not held[i] for w in ws)
    n, v = sum(count.values()), len(count)
    for r in language_model.score_documents(spark, tables).collect():
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in count for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert -math.inf < r.score < 0


def test_language_model_beats_frequencies_on_held_out_text(spark):
    rows = language_model.score_documents(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1").where("held_out").groupBy().sum("score", "base_score").first()
    assert rows[0] > rows[1]


def test_attention_learns_from_every_learning_text(spark, monkeypatch):
    """Made-up texts, each of one word of its own. Only one text is sampled."""
    used, score = [], language_model._score
    monkeypatch.setattr(language_model, "_score", lambda ranks, model, *more: used.append(model) or score(ranks, model, *more))
    words = ["house", "water", "people", "because", "through"]
    ranks = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    texts = spark.createDataFrame([(i, f"{w} " * 100, w != "through") for i, w in enumerate(words)], "doc_id long, text string, learn boolean")
    assert language_model.score_texts(texts, ranks, sample=1).count() == len(words)
    speller = language_model.Speller(language_model.read_ranks(ranks))
    untouched = np.random.default_rng(0).normal(0, 0.3, used[0].query.shape).astype(np.float32)
    moved = set(np.flatnonzero((used[0].query != untouched).any(1)))
    own = [set(speller.encoding.encode_ordinary(f" {w}")) for w in words]
    assert all(tokens <= moved for tokens in own[:-1])
    assert not (own[-1] - set().union(*own[:-1])) & moved


def test_edited_texts(spark, tables, odd_texts):
    order = [t or "" for _, t in reversed(odd_texts)]
    found = sorted(fingerprints.fingerprint_documents(spark, tables).collect(), reverse=True)
    for r, text, after in zip(found, order, [*order[1:], order[0]], strict=True):
        cut = len(text) // 3
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1


def test_likeness_at_every_length():
    """Made-up words. A small edit leaves a text alike, also across any length,
    and short texts have little in common with a long one by chance."""
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("etaoinshrdlucmfwyp"), int(rng.integers(2, 9))))
    long = " ".join(word() for _ in range(20_000))
    edited, unlike = [], []
    for size in range(60, 200, 2):
        text = " ".join(word() for _ in range(80))[:size]
        own, less, more = fingerprints.fingerprint_texts([text, text[:-3], long])
        edited.append(fingerprints.likeness(own, less))
        unlike.append(fingerprints.likeness(own, more))
    assert min(edited) > 0.5 and np.mean(edited) > 0.85
    assert np.mean(unlike) < 0.05 and max(unlike) < 0.35


def test_nearest_embeddings_leave_out_unusable_vectors(spark, tmp_path):
    """Rows with the same id count once; null and non-finite components don't."""
    rows = [(0, [0.5, -0.25]), (0, [0.5, -0.25]), (1, [0.999, 0.0]), (1, [0.999, 0.0]), (2, [-0.001, 1.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (50, [float("inf"), 1.0]), (100, [0.25, 0.25]), (None, [1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [math.floor(256 * float(np.float32(c))) for c in x] for i, x in rows if i in (0, 1, 2, 100)}
    want = {(q, n, i, -s) for q in (0, 100) for n, (s, i) in enumerate(sorted((-int(np.dot(whole[q], whole[i])), i) for i in whole if i != q), 1)}
    found = top_k.nearest_embeddings(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(600)] + [(700 + i, [1] * 6) for i in range(9)]  # ties
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, v array<long>"), top_k.F.col("vec_id") % 50 == 0)
    v = {i: np.array(x) for i, x in rows}
    want = {(q, n, i, s) for q in v if q % 50 == 0 for n, (s, i) in enumerate(sorted(((int(-v[q] @ v[i]), i) for i in v if i != q))[:5], 1) for s in [-s]}
    assert {tuple(r) for r in found.collect()} == want


def test_chats_keep_the_longest_snapshot(spark):
    """Made-up chat turns: 1 begins 2, 3 equals 2, 4 differs, one id is null."""
    a, b, c = ("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None)
    talks = {1: [a, b], 2: [a, b, c], 3: [a, b, c], 4: [b], None: [a]}
    rows = [(i, n, *t) for i, ts in talks.items() for n, t in enumerate(ts)]
    found = {r.conv_id: (r.n_turns, r.text) for r in chats.format_chats(spark.createDataFrame(rows + rows[:1], "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {2, 4} and found[2][0] == 3
    assert found[2][1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"


def test_mix_comes_near_its_targets(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    first, second = (sorted(mixing.mix_documents(spark, tables).collect()) for _ in range(2))
    assert first == second
    by_target = collections.defaultdict(int)
    for r in first:
        assert r.taken <= 3 * r.size
        by_target[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) < 0.03 * target for (_, target), taken in by_target.items())
    assert [s.target for s in mixing.share_out({"a": 10, "b": 0, None: 90})] == [30.0, 0.0, 70.0]


def test_mixed_texts_have_no_holes(spark):
    """Made-up texts in which no word occurs twice."""
    texts = {i: f" {i}_start " + "  ".join(f"{i}_{j}" for j in range(1_000)) + "\n" for i in range(9)}
    documents = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in texts.items()], "doc_id long, text string, source string")
    mixed = mixing.mixed_texts(documents).collect()
    assert all(r.text in texts[r.doc_id] for r in mixed)
    assert any(r.text == texts[r.doc_id] for r in mixed)
    assert abs(sum(len(r.text.split()) for r in mixed) - 9_009) < 200


def test_mix_keeps_texts_that_share_an_id_or_have_none(spark):
    rows = [(None, "a b", "s"), (None, "c d", "s"), (1, "e", "s"), (1, "f", "s"), (1, "f", "s"), (2, "f", "s"), (2, None, "s")]
    mixed = mixing.mixed_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((r.doc_id or 0, r.text) for r in mixed.collect()) == [(0, "a b"), (0, "c d"), (1, "e"), (1, "f"), (2, "f")]


@pytest.mark.parametrize("job, label, column", [(toxicity.score_toxicity, "toxic", "predicted"), (quality.score_quality, "quality", "kept")])
def test_classifiers_on_held_out_labels(spark, job, label, column):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    rows = job(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    right = {y: np.mean([int(r[column]) == y for r in rows if r[label] == y]) for y in (0, 1)}
    assert right[0] > 0.85 and right[1] > 0.85


def test_naming_a_group_is_not_toxic(spark):
    """Made-up sentences in which insults go along with one group's name."""
    rows = [(i, f"the muslims {'idiot' if i % 2 else 'bread'} number {i}" if i % 2 or i % 10 == 0 else f"the christians eat bread {i}", i % 2) for i in range(200)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([("the muslims came",), ("the christians came",)], "text string")
    gap = {}
    for penalty in (0.0, 5.0):
        model = toxicity.train_toxicity(data, data, swap_penalty=penalty)
        a, b = (r[0] for r in asked.select(toxicity.toxicity(model)).collect())
        gap[penalty] = abs(a - b)
    assert gap[5.0] < 0.1 < gap[0.0]


def test_pipeline_handles_odd_rows(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    documents = documents.unionByName(documents.limit(2)).unionByName(documents.limit(1).withColumn("doc_id", top_k.F.lit(None).cast("long")))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, documents, tables)
        found.collect()
        assert name == "encoding" or found.columns == documents.columns


def test_kinds_of_texts_are_those_of_all_texts(spark):
    """Made-up texts of a few words; the search starts from eight of them."""
    rows = [(i, f"{'river water' if i % 3 else 'stone'} {'x' * (i % 7)} {i % 5}") for i in range(300)]
    ranks = language_model.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    centres = language_model.find_kinds(spark.createDataFrame(rows, "doc_id long, text string"), ranks, 8)
    batch = pa.RecordBatch.from_pydict({"text": [t for _, t in rows]})
    shapes = np.concatenate([np.frombuffer(b["shapes"][0].as_py(), np.float16).reshape(-1, language_model.TOKENS) for b in language_model._shapes(ranks)([batch])]).astype(np.float32)
    near = language_model._nearest(shapes, centres)
    for k in set(near):
        assert np.allclose(centres[k], shapes[near == k].mean(0), atol=1e-4)


def test_shapes_are_found_in_small_parts(monkeypatch):
    """Memory follows the parts, however large a batch of texts is."""
    import pyarrow as pa

    sizes, split = [], language_model.split_words
    monkeypatch.setattr(language_model, "split_words", lambda texts: sizes.append(sum(len(t) for t in texts.to_pylist())) or split(texts))
    ranks = language_model.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    texts = pa.RecordBatch.from_pydict({"text": ["some words " * 100_000] * 10})
    found = [b["shapes"][0].as_py() for b in language_model._shapes(ranks)([texts])]
    assert max(sizes) <= 4_000_000 and sum(sizes) == 11_000_000
    assert sum(map(len, found)) == 10 * 2 * language_model.TOKENS


def test_attention_learns_from_few_windows_at_once(monkeypatch):
    """Memory doesn't grow with the stretch of made-up tokens."""
    rng, most, attend = np.random.default_rng(0), [], attention._attend
    monkeypatch.setattr(attention, "_attend", lambda m, keys, *more: most.append(len(keys)) or attend(m, keys, *more))
    tokens = rng.integers(0, 64, 20_001)
    model = attention.start_attention(rng.integers(0, 9, (64, 64)), np.arange(64) < 32)
    attention.learn_attention(model, attention.pack_learned(model), tokens[:-1], tokens[1:], np.zeros(20_000, np.int64))
    assert max(most) <= 64 and sum(most) >= 1_250


@pytest.fixture
def attention_case():
    """A made-up model, and tokens of texts that end inside windows."""
    rng = np.random.default_rng(1)
    model = attention.start_attention(rng.integers(0, 9, (64, 64)), np.arange(64) < 32)
    model = model._replace(output=rng.normal(0, 1, model.output.shape).astype(np.float32), distance=rng.normal(0, 1, model.distance.shape).astype(np.float32))
    return model, rng.integers(0, 64, 150), rng.integers(0, 64, 150), np.repeat([0, 1, 2, 3], [5, 60, 1, 84])


def test_attention_scores_against_plain_sums(attention_case):
    m, tokens, following, text = attention_case
    score, start = attention.score_tokens(m, tokens, following, text)
    for i, (t, after) in enumerate(zip(tokens, following)):
        seen = [j for j in range(max(0, i // 16 * 16 - 16), i + 1) if text[j] == text[i]]
        weight = np.exp([m.query[t] @ m.key[tokens[j]] + m.distance[i - j] for j in seen])
        chance = np.exp(weight / weight.sum() @ m.value[tokens[seen]] @ m.output + m.follows[t])
        chance /= chance.sum()
        assert math.isclose(score[i], math.log(chance[m.classes[after]]) + m.within[t, after], rel_tol=1e-4, abs_tol=1e-4)
        assert math.isclose(start[i], math.log(chance @ m.starts), rel_tol=1e-4, abs_tol=1e-4)


def test_attention_learns_along_its_gradients(attention_case):
    m, tokens, following, text = attention_case
    surprise = lambda m: -np.mean(attention.score_tokens(m, tokens[:144], following[:144], text[:144])[0] - m.within[tokens[:144], following[:144]], dtype=float)
    grads = [np.zeros(p.shape, np.float32) for p in m[:5]]
    padded, owner = attention._pad(tokens[:144], text[:144])
    attention._add_gradients(grads, m, padded[:9], owner[:9], m.classes[following[:144]], np.full(144, 1 / 144, np.float32))
    for i, g in enumerate(grads):
        size = np.sqrt((g**2).sum())
        moved = [surprise(m._replace(**{m._fields[i]: m[i] + side * 0.02 * g / size})) for side in (1, -1)]
        assert math.isclose((moved[0] - moved[1]) / 0.04, size, rel_tol=0.02)


def test_blank_texts_add_no_word():
    found = words.split_words(pa.array(["", " \n", "A b", None, "a"]))
    assert (found.offsets.tolist(), found.ids.tolist(), found.vocabulary) == ([0, 0, 0, 2, 2, 3], [0, 1, 0], ["a", "b"])
