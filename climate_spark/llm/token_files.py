"""Token ids of documents in compressed files, with quick access to short ones.

A folder of token files holds

* ``ids-*``: the documents' ids as little-endian unsigned 32-bit numbers, each
  document compressed by itself with zstandard, in ascending order of ids;
* ``dictionary-<hash>``: what the compressor knows of such numbers beforehand.
  Without it a short document would hardly get any smaller;
* ``index``: a Parquet table with a row for each document: the file that holds
  it, where and how long it is there, and the hash of its dictionary.

A document is read by its index row alone, so any choice of rows can be read,
by as many tasks as Spark deals them to. The index is committed by Spark. Files
of tasks that were lost or run twice don't occur in it and are never read.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from climate_spark.llm.store import read_table
from climate_spark.llm.word_tokens import CUT, WordCache, one_thread
from climate_spark.llm.words import frugal, gather, one_array, stretches
from climate_spark.session import fresh_folder, job

#: The dictionary is fitted to at most so many documents, and to so many ids
#: from the middle of each. Every document is written, whole.
SAMPLE_TEXTS, SAMPLE_IDS = 4_000, 1_024
DICTIONARY_BYTES = 65_536
READ_BYTES = 4_000_000
#: Texts are encoded in parts of so many bytes, and their words so many at once.
ENCODE_BYTES, WORDS_AT_ONCE = 16_000_000, 200
#: A space at which a text can't be cut without looking at what stands around it.
UNUSUAL_SPACE = r"^ | $| [\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: A word of letters and what follows it without a space, such as a full stop.
#: Byte-level tokenizers always cut there.
WORD_AND_REST = r"^(?P<word>[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}]+)(?P<rest>[\x00-@\[-`{-\x7f](?s:.*))$"


def file_system(folder: str):
    """The file system and path of a folder that all tasks can reach: a local or
    mounted path, or an address that pyarrow knows (``s3://``, ``hdfs://``, ...)."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


def encoder(spec: str):
    """A function from texts to their ids as bytes. Special tokens that occur in a
    text get their own ids, as the tokenizer file says.

    Every different word of the texts is encoded once, many in a row, and so is
    everything that follows a word without a space."""
    from tokenizers import Tokenizer

    one_thread()
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokens = tokenizer.get_vocab()
    begins = np.zeros(max(tokens.values(), default=0) + 1, bool)
    begins[[i for t, i in tokens.items() if t[:1] == "\u0120"]] = True  # a space, in byte-level tokens
    steps = json.loads(spec)
    cuts = steps.get("pre_tokenizer") or {}
    cuts = cuts.get("type") == "ByteLevel" and cuts.get("use_regex", True) and not steps.get("normalizer")
    cuts = cuts and not any(t["single_word"] or t["content"][:1].isalpha() for t in steps.get("added_tokens", []))

    def ids_of(words: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def spell(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each after a space, in one row, and how many each has."""
        ids = ids_of([" " + " ".join(words)])[0]
        first = np.flatnonzero(begins[ids])
        if len(first) == len(words) and first[0] == 0:
            return ids, np.diff(first, append=len(ids))
        return in_a_row(ids_of([f" {w}" for w in words]))

    def in_a_row(each: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([np.empty(0, "<u4"), *each]), np.array([len(x) for x in each], np.int64)

    def as_bytes(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        ends = np.append(0, np.cumsum(sizes)) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def spell_all(words: pa.Array, skip: int = 0) -> pa.Array:
        """Each word's ids after a space, without the first ``skip``."""
        words = words.dictionary_encode()
        order = pc.sort_indices(words.dictionary)  # the tokenizer remembers what it met just before
        vocabulary, place = words.dictionary.take(order), np.empty(len(order), np.int64)
        place[order.to_numpy()] = np.arange(len(order))
        rows = [spell(vocabulary.slice(i, WORDS_AT_ONCE).to_pylist()) for i in range(0, len(vocabulary), WORDS_AT_ONCE)]
        ids, sizes = (np.concatenate([np.empty(0, kind), *x]) for kind, x in (("<u4", (r[0] for r in rows)), (np.int64, (r[1] for r in rows))))
        first = np.cumsum(sizes) - sizes
        ids = np.delete(ids, (first[:, None] + np.arange(skip)).ravel()) if skip else ids
        return as_bytes(ids, sizes - skip).take(pa.array(place[words.indices.to_numpy()]))

    def spell_parts(words: pa.Array) -> pa.Array:
        """The same, with the rest of a word encoded apart."""
        parts = pc.extract_regex(words, WORD_AND_REST)
        rest = pc.binary_join_element_wise("a", pc.fill_null(pc.struct_field(parts, "rest"), ""), "")  # after a short word
        ends = spell_all(rest, len(ids_of([" a"])[0]))
        return pc.binary_join_element_wise(spell_all(pc.if_else(parts.is_valid(), pc.struct_field(parts, "word"), words)), ends, pa.scalar(b"", pa.large_binary()))

    def encode_plain(texts: pa.Array) -> pa.Array:
        lists = pc.split_pattern(texts, " ")
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        parts, later = lists.flatten(), np.ones(offsets[-1], bool)
        later[offsets[:-1]] = False
        words, starts = parts.filter(pa.array(later)).dictionary_encode(), parts.filter(pa.array(~later))
        known = pa.concat_arrays([(spell_parts if cuts else spell_all)(words.dictionary), as_bytes(*in_a_row(ids_of(starts.to_pylist())))])
        which = np.empty(len(parts), np.int64)
        which[later], which[~later] = words.indices.to_numpy(), len(words.dictionary) + np.arange(len(starts))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), known.take(pa.array(which))), pa.scalar(b"", pa.large_binary()))

    cache = WordCache(lambda words: (x.tobytes() for x in ids_of(words)))

    def encode(texts: pa.Array) -> list[bytes]:
        texts = one_array(texts)
        odd = pc.match_substring_regex(texts, UNUSUAL_SPACE)
        plain = iter(encode_plain(texts.filter(pc.invert(odd))).to_pylist())
        cut = [CUT.split(t) for t in texts.filter(odd).to_pylist()]
        known = cache.of(cut)
        others = (b"".join(map(known, words)) for words in cut)
        return [next(others if o else plain) for o in odd.to_pylist()]

    return encode


def fit_dictionary(texts: DataFrame, spec: str) -> bytes:
    """A zstandard dictionary for id arrays like those of ``texts``."""
    import zstandard

    def some_ids(batches):
        encode = encoder(spec)
        for batch in gather(batches, "text", ENCODE_BYTES):
            for start, end in stretches(batch["text"], ENCODE_BYTES):
                ids = encode(batch["text"].slice(start, end - start))
                middle = [max(0, len(x) // 8 - SAMPLE_IDS // 2) * 4 for x in ids]
                yield pa.RecordBatch.from_arrays([pa.array([x[m : m + 4 * SAMPLE_IDS] for x, m in zip(ids, middle)], pa.binary())], names=["ids"])

    share = min(1.0, 1.5 * SAMPLE_TEXTS / max(1, texts.count()))
    samples = [bytes(r[0]) for r in texts.select("text").sample(share, seed=1).limit(SAMPLE_TEXTS).mapInArrow(frugal(some_ids), "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: they are the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes):
    import zstandard

    trained = data[:4] == b"\x37\xa4\x30\xec"
    return zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT) if data else None


def write_token_files(texts: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode columns ``doc_id`` and ``text`` into the new ``folder`` and return
    the index.

    ``end_id`` closes every document. A null text counts as empty. Null ids come
    first, and rows with the same id follow in order of a hash of their texts.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    texts = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dictionary = fit_dictionary(texts, spec)
    name = hashlib.sha256(dictionary).hexdigest()
    system, root = file_system(folder)
    system.create_dir(root, recursive=True)
    with system.open_output_stream(f"{root}/dictionary-{name}") as file:
        file.write(dictionary)
    kind = texts.schema["doc_id"].dataType.simpleString()

    def write(batches):
        import zstandard

        encode, end = encoder(spec), np.array([end_id], "<u4").tobytes()
        known = _dictionary(dictionary)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        system, root = file_system(folder)
        path = f"ids-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
        at = before = 0
        with system.open_output_stream(f"{root}/{path}") as file:
            for batch in gather(batches, "text", ENCODE_BYTES):
                for start, stop in stretches(batch["text"], ENCODE_BYTES):
                    part = batch.slice(start, stop - start)
                    ids = [x + end for x in encode(part["text"])]
                    frames = [compressor.compress(x) for x in ids]
                    file.write(b"".join(frames))
                    size, n = np.array([len(x) for x in frames], np.int64), np.array([len(x) // 4 for x in ids], np.int64)
                    columns = [part["doc_id"], pa.array([path] * len(ids)), at + np.cumsum(size) - size, size, before + np.cumsum(n) - n, n, pa.array([name] * len(ids))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["doc_id", "file", "at", "size", "before", "n_tokens", "dictionary"])
                    at, before = at + int(size.sum()), before + int(n.sum())

    # The last key deals out rows that are equal in all columns.
    order = ["doc_id", "__text", "__deal"]
    sorted_texts = texts.withColumns({"__text": F.xxhash64("text"), "__deal": F.rand(1)}).repartitionByRange(*order).sortWithinPartitions(*order)
    index = sorted_texts.select("doc_id", "text").mapInArrow(frugal(write), f"doc_id {kind}, file string, at long, size long, before long, n_tokens long, dictionary string")
    index.write.parquet(f"{folder}/index")
    return read_index(texts.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, with ``start``, the number of ids of all documents
    before it. Only one row for each file is summed up in order."""
    index = spark.read.parquet(f"{folder}/index")
    earlier = W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return index.join(files, "file").withColumn("start", F.col("first") + F.col("before")).drop("first", "before")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The documents of the given index rows: ``doc_id``, ``start``,
    ``n_tokens``, ``token_ids`` and ``ids_crc32``, the checksum of the ids as
    they are stored. Neighbours in a file are read together."""
    kind = index.schema["doc_id"].dataType.simpleString()

    def read(batches):
        import zstandard

        system, root = file_system(folder)
        opened = {}

        def decompressor(name: str):
            if name not in opened:
                with system.open_input_stream(f"{root}/dictionary-{name}") as file:
                    data = file.read()
                if hashlib.sha256(data).hexdigest() != name:
                    raise ValueError(f"{root}/dictionary-{name} is damaged")
                opened[name] = zstandard.ZstdDecompressor(dict_data=_dictionary(data))
            return opened[name]

        for batch in batches:
            files, ats, sizes, names = (batch[c].to_pylist() for c in ("file", "at", "size", "dictionary"))
            i = 0
            while i < len(files):
                j = i + 1
                while j < len(files) and files[j] == files[i] and ats[j] == ats[j - 1] + sizes[j - 1] and ats[j] + sizes[j] - ats[i] <= READ_BYTES:
                    j += 1
                with system.open_input_file(f"{root}/{files[i]}") as file:
                    data = memoryview(file.read_at(ats[j - 1] + sizes[j - 1] - ats[i], ats[i]))
                ids = [decompressor(names[k]).decompress(data[ats[k] - ats[i] : ats[k] - ats[i] + sizes[k]]) for k in range(i, j)]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["start"], part["n_tokens"], lists, pa.array([zlib.crc32(x) for x in ids], pa.int64())], names=["doc_id", "start", "n_tokens", "token_ids", "ids_crc32"])
                i = j

    return index.select("doc_id", "file", "at", "size", "n_tokens", "dictionary", "start").mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, token_ids array<int>, ids_crc32 long")


@job
def pack_documents(spark: SparkSession, tables: str, tokenizer: str | None = None, folder: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents' ids to token files and list what the files hold.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names, ``folder`` to a new one. Null texts count as empty
    and hold the end id only; repeated rows are written as often as they occur."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = folder or fresh_folder(spark, "token-files")
    index = write_token_files(read_table(spark, tables, "documents"), tokenizer, folder, end_id)
    return read_token_files(index, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
