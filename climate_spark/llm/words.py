"""Words of Arrow string columns, as integer ids.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Letters A-Z are lower-cased.
"""

from __future__ import annotations

import ctypes
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def release_memory() -> None:
    """Give memory that is free back to the system. Python workers live on after
    a task, and otherwise keep what they needed at their peak."""
    pa.default_memory_pool().release_unused()
    if hasattr(ctypes.CDLL(None), "malloc_trim"):
        ctypes.CDLL(None).malloc_trim(0)


def frugal(run):
    """A function for ``mapInArrow`` that gives free memory back when it ends."""

    def wrapped(batches):
        yield from run(batches)
        release_memory()

    return wrapped


def frugal_group(run, tables: int = 1):
    """The same for ``applyInArrow``, with one table for a group or, cogrouped, two."""

    def one(table: pa.Table) -> pa.Table:
        result = run(table)
        release_memory()
        return result

    def two(left: pa.Table, right: pa.Table) -> pa.Table:
        result = run(left, right)
        release_memory()
        return result

    return one if tables == 1 else two


class Words(NamedTuple):
    """The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    ids: np.ndarray
    vocabulary: list[str]


def one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array, null texts as empty ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column, "")


def stretches(texts: pa.Array, size: int = 4_000_000):
    """Where to cut a column into parts of about ``size`` bytes, one text at
    least, as (start, end). Memory then follows the parts, not the batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < len(ends):
        end = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield start, end
        start, done = end, ends[end - 1]


def gather(batches, column: str, size: int):
    """Put batches together as long as their texts in ``column`` have at most
    ``size`` bytes in all. Spark's own batches end at a few megabytes."""
    held, total = [], 0
    for batch in batches:
        if held and total + batch[column].nbytes > size:
            yield pa.concat_batches(held)
            held, total = [], 0
        held.append(batch)
        total += batch[column].nbytes
    if held:
        yield pa.concat_batches(held)


def in_stretches(function, texts: pa.Array, size: int = 2_000_000) -> np.ndarray:
    """Apply ``function``, from texts to an array with a value for each, part by
    part, and give free memory back."""
    texts = one_array(texts)
    parts = [function(texts.slice(a, b - a)) for a, b in stretches(texts, size)]
    release_memory()
    return np.concatenate(parts) if parts else function(texts)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """The words of all texts. They are split part by part, so that little more
    than the words' ids is in memory at once."""
    texts = one_array(texts)
    offsets, parts = [np.zeros(1, np.int64)], []
    for a, b in stretches(texts, 2_000_000):
        ends, words = _split_part(texts.slice(a, b - a), lower)
        parts.append(words)
        offsets.append(ends[1:] + offsets[-1][-1])
    words = pa.chunked_array(parts, pa.dictionary(pa.int32(), texts.type)).unify_dictionaries()
    vocabulary = words.chunk(0).dictionary.to_pylist() if parts else []
    return Words(np.concatenate(offsets), np.concatenate([np.empty(0, np.int64), *(w.indices.to_numpy() for w in words.chunks)]), vocabulary)


def _split_part(texts: pa.Array, lower: bool) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where each text's words end, and all words in a row."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    offsets -= offsets[0]
    blank = pc.index(values.dictionary, "").as_py()
    if blank >= 0:  # what splitting leaves of a text without words
        real = values.indices.to_numpy() != blank
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        values = values.filter(pa.array(real)).cast(values.dictionary.type).dictionary_encode()
    return offsets, values


def hash_words(vocabulary: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not vocabulary:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(vocabulary, dtype=object), categorize=False)


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive offsets; 0 for an empty stretch."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]
