"""Packing tokenized documents into fixed-length training sequences, online.

Each task keeps a fixed number of open windows. The end piece of a document
goes into the open window that it fills best; where none has room, the fullest
is closed and a new one opened. What is still open at the end of each task is
packed once more, together with the leftovers of other tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clientela.llm.words import split_words, text_chunks
from clientela.session import materialize, new_work_dir

WINDOW = 4096
OPEN_WINDOWS = 128
# Each worker process remembers the ids of so many words.
WORDS_KNOWN = 400_000
# The tokenizer's results and the places of ids take far more memory than the
# ids, so they are held for so many words at a time.
WORDS_ENCODED, WORDS_PLACED = 10_000, 200_000
# Each sequence id starts with its task's number, followed by so many bits of a counter.
TASK_BITS = 36
# The leftovers of so many tasks are packed together, under ids with this bit set.
# Even if all texts were one token, that is at most 4 million rows in one group.
TASKS_MERGED, MERGED = 8, 1 << 62
SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts, for a tokenizer that never joins characters across white space.

    Each distinct word is encoded once, and not again while it is remembered.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, int] = {}
        self.flat, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        # Where it makes no difference to the ids, words are looked up in lower case and without the comma or stop after them.
        letters = "abcdefghijklmnopqrstuvwxyz"
        self.fold = self._ids([2 * c.upper() for c in letters]) == self._ids([2 * c for c in letters])
        marked = [2 * c + mark for c in letters for mark in ",."]
        self.part = self._ids(marked) == self._ids([f"{m[:2]} {m[2]}" for m in marked])
        self.between = next(((c, ids[0]) for c in "~^`|" if len(ids := self._ids([c])[0]) == 1), None)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text i has ``ids[bounds[i]:bounds[i + 1]]``, of which the last is ``end``."""
        if self.part:
            texts = pc.replace_substring_regex(texts, r"(\pL)([.,])([ \n])", r"\1 \2\3")
        row, code, distinct = split_words(texts, self.fold)
        flat, firsts, sizes = self._encode_words(distinct.to_pylist())
        lengths = sizes[code]
        bounds = np.r_[0, np.cumsum(np.bincount(row, lengths, len(texts)).astype(np.int64) + 1)]
        in_order, at = np.empty(lengths.sum(), np.uint32), 0
        for i in range(0, len(code), WORDS_PLACED):
            n = lengths[i : i + WORDS_PLACED]
            source = np.arange(n.sum()) + np.repeat(firsts[code[i : i + WORDS_PLACED]] - np.cumsum(n) + n, n)
            in_order[at : at + len(source)] = flat[source]
            at += len(source)
        of_words = np.ones(bounds[-1], bool)
        of_words[bounds[1:] - 1] = False
        ids = np.full(bounds[-1], end, np.uint32)
        ids[of_words] = in_order
        return ids, bounds

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(flat, firsts, sizes)``: word i has ``sizes[i]`` ids from ``flat[firsts[i]]`` on."""
        place = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        new = np.flatnonzero(place < 0)
        place[new] = len(self.sizes) + np.arange(len(new))
        parts, counts = [self.flat], [self.sizes]
        for i in range(0, len(new), WORDS_ENCODED):
            flat, sizes = self._encode_new([words[k] for k in new[i : i + WORDS_ENCODED].tolist()])
            parts.append(flat)
            counts.append(sizes)
        flat, sizes = np.concatenate(parts), np.concatenate(counts)
        kept = new[: WORDS_KNOWN - len(self.known)]
        self.known.update((words[k], i) for i, k in enumerate(kept.tolist(), len(self.sizes)))
        self.sizes = sizes[: len(self.known)].copy()
        self.flat = flat[: self.sizes.sum()].copy()
        return flat, (np.cumsum(sizes) - sizes)[place], sizes[place]

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in order, and how many each has.

        Many words at once, with a sign between them that none contains, take half the time of single ones.
        """
        sign, sign_id = self.between or ("", -1)
        if self.between and not any(sign in w for w in words):
            ids = np.array(self._ids([f" {sign} ".join([*words, ""])])[0], np.uint32)
            ends = np.flatnonzero(ids == sign_id)
            if len(ends) == len(words):
                return ids[ids != sign_id], np.diff(ends, prepend=-1) - 1
        found = self._ids(words)
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a worker process, with the words that it has met in earlier tasks."""
    return WordTokenizer(definition)


class OpenWindows:
    """At most ``limit`` open windows; ``add`` returns where a piece lies."""

    def __init__(self, limit: int, first: int, size: int):
        self.limit, self.next, self.size = limit, first, size
        self.rooms: list[tuple[int, int]] = []

    def add(self, length: int) -> tuple[int, int]:
        """``(window, offset)`` of a piece of ``length``."""
        at = bisect_left(self.rooms, (length, -1))
        if at < len(self.rooms):
            room, window = self.rooms.pop(at)
        else:
            if len(self.rooms) == self.limit:
                self.rooms.pop(0)  # the fullest
            room, window = self.size, self.next
            self.next += 1
        if room > length:
            insort(self.rooms, (room - length, window))
        return window, self.size - room


def _pack(definition: str, end: int, size: int, limit: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        first = TaskContext.get().partitionId() << TASK_BITS
        windows = OpenWindows(limit, first, size)
        waiting: dict[int, list[tuple]] = {}
        schema = None
        for chunk in text_chunks(batches):
            schema = chunk.schema
            ids, bounds = tokenizer.encode(chunk["text"], end)
            names, done = chunk["doc_id"].to_pylist(), []
            for name, a, b in zip(names, bounds[:-1].tolist(), bounds[1:].tolist()):
                for start in range(a, b, size):
                    stop = min(start + size, b)
                    piece = (name, start - a, stop - start, zlib.crc32(ids[start:stop].astype("<u4")), b - a)
                    window, offset = windows.add(stop - start)
                    waiting.setdefault(window, []).append((*piece, window, offset))
            still = {window for _, window in windows.rooms}
            for window in [w for w in waiting if w not in still]:
                done += waiting.pop(window)
            yield _rows(done, schema, False)
        if schema is not None:
            yield _rows([p for pieces in waiting.values() for p in pieces], schema, True)

    return pack


def _rows(pieces: list[tuple], schema: pa.Schema, left: bool) -> pa.RecordBatch:
    columns = list(zip(*pieces)) or [()] * 7
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    types = [schema.field("doc_id").type] + [pa.int64()] * 6
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, t) for c, t in zip(columns, types)), pa.array([left] * len(pieces), pa.bool_())], [*names, "left"]
    )


def _merge(size: int):
    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        """All pieces are known here, so they are placed longest first."""
        pieces = pieces.sort_values(["length", "ids_crc32", "start"], ascending=[False, True, True], kind="stable")
        windows = OpenWindows(len(pieces), MERGED | int(pieces["sequence_id"].min()), size)
        placed = [windows.add(n) for n in pieces["length"].tolist()]
        pieces["sequence_id"], pieces["offset"] = [w for w, _ in placed], [o for _, o in placed]
        return pieces.drop(columns=["left", "part"])

    return merge


def pack_documents(
    documents: DataFrame, tokenizer: str, end_token: int = 2, window: int = WINDOW,
    open_windows: int = OPEN_WINDOWS, id_column: str = "doc_id",
) -> DataFrame:
    """One row per piece: ``(id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``.

    ``tokenizer`` is the path of a definition file, read once by the driver.
    Each text's ids are followed by ``end_token``; a NULL or blank text is that
    id alone. A text longer than ``window`` is cut into full windows and a
    rest. ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's, which lie without gaps from 0. ``ids_crc32`` is the checksum of
    the piece's ids as little-endian 32-bit numbers. Repeated rows and NULL ids
    are packed like any others.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    docs = documents.select(F.col(id_column).alias("doc_id"), "text")
    head = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCHEMA}"
    pieces = materialize(
        docs.mapInArrow(_pack(definition, end_token, window, open_windows), f"{head}, left boolean"),
        f"{new_work_dir(spark, 'packing')}/pieces",
    )
    part = F.shiftright("sequence_id", TASK_BITS + TASKS_MERGED.bit_length() - 1)
    merged = pieces.where("left").withColumn("part", part).groupBy("part").applyInPandas(_merge(window), head)
    return pieces.where("not left").drop("left").unionByName(merged).withColumnRenamed("doc_id", id_column)
