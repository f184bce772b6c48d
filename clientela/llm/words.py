"""Splitting whole texts into words, a bounded piece of a column at a time.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4_000_000


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``size`` bytes of text.

    A slice ends with the row that reaches ``size``, so one very long text
    makes a slice of its own and is never cut.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        # The eight bytes a row bound the number of rows in a slice, too.
        group = np.cumsum(lengths + 8) // size
        edges = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows]):
            if end > start:
                # A copy: string kernels misread some arrays that start inside a buffer.
                yield batch.take(pa.array(range(start, end)))
                # Executors have little memory beside Spark's own; what one slice needed is given back before the next.
                pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(row, code, distinct)`` of every word in ``texts``, in order.

    ``row`` is the text's position, ``distinct[code]`` the word. ``fold``
    lower-cases A-Z first. NULL and blank texts have no words.
    """
    texts = pc.fill_null(texts, "")
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    if fold:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(full).dictionary_encode()
    return (
        rows.filter(full).to_numpy(zero_copy_only=False).astype(np.int64),
        coded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
        coded.dictionary,
    )


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    if len(distinct) == 0:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit integers (the splitmix64 finalizer)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive values of ``words`` (``len(words) - n + 1`` of them)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : i + len(out)]
    return mix(out)


def shingles(row: np.ndarray, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every run of ``n`` words within one text.

    A text of one to ``n - 1`` words has one shingle, of all its words.
    """
    if len(words) == 0:
        return row, words
    runs = run_hashes(words, n)
    inside = row[: len(runs)] == row[n - 1 :] if len(runs) else np.zeros(0, bool)
    starts = np.flatnonzero(np.r_[True, np.diff(row) != 0])
    lengths = np.diff(np.r_[starts, len(row)])
    short = np.flatnonzero(lengths < n)
    whole = np.array([mix(np.add.accumulate(words[s : s + k] * np.uint64(2 * k + 1))[-1:] ^ words[s : s + 1])[0]
                      for s, k in zip(starts[short], lengths[short])], np.uint64)
    return np.r_[row[: len(runs)][inside], row[starts[short]]], np.r_[runs[inside], whole]
