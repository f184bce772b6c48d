"""Benchmark items that occur in documents, with up to a share of their words changed.

With at most k edits, one of k + 1 pieces of an item must occur unchanged (the
pigeonhole principle). Texts are searched for exact hits of all pieces at
once; around each hit, Myers' bit-parallel algorithm finds the smallest number
of inserted, deleted and replaced words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm.words import hash_words, run_hashes, split_words, text_chunks

# Share of an item's words that may differ.
EDIT_SHARE = 0.15
# A search looks for the items in blocks of about this many characters.
BLOCK_CHARS = 16_000_000
# Pieces are first looked up by so many words, then compared in full.
PROBE = 4


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of the words of ``texts`` in lower case, with letters and digits only."""
    row, code, distinct = split_words(texts)
    bare = pc.replace_substring_regex(pc.utf8_lower(distinct), r"[^\p{L}\p{N}]+", "")
    full = pc.greater(pc.binary_length(bare), 0).to_numpy(zero_copy_only=False)[code]
    return row[full], hash_words(bare)[code[full]]


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some run of ``text``, and where the first such run ends."""
    n = len(item)
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, last = (1 << n) - 1, 1 << (n - 1)
    plus, minus, score = full, 0, n
    best = (n, 0)
    for end, word in enumerate(text, 1):
        equal = where.get(word, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(horizontal | plus) & full, plus & horizontal
        score += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if score < best[0]:
            best = (score, end)
    return best


class ItemIndex:
    """The pieces of a block of items, ready to be looked up in texts."""

    def __init__(self, ids: list, texts: list[str | None], share: float):
        row, words = plain_words(pa.array(texts, pa.string()))
        self.items, pieces = [], []
        # Items too short for a probe, by their number of words.
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, item_id in enumerate(ids):
            item = words[row == i] if len(ids) < 50 else words[np.searchsorted(row, i) : np.searchsorted(row, i, "right")]
            if len(item) < PROBE:
                if len(item):
                    self.short.setdefault(len(item), {}).setdefault(int(run_hashes(item, len(item))[0]), []).append(len(self.items))
                    self.items.append((item_id, item, 0))
                continue
            budget = min(int(share * len(item)), len(item) // PROBE - 1)
            cuts = np.linspace(0, len(item), budget + 2).astype(int)
            pieces += [(run_hashes(item[a : a + PROBE], PROBE)[0], len(self.items), a, b) for a, b in zip(cuts, cuts[1:])]
            self.items.append((item_id, item, budget))
        pieces.sort(key=lambda p: p[0])
        self.keys = np.array([p[0] for p in pieces], np.uint64)
        self.places = [p[1:] for p in pieces]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def matches(self, row: np.ndarray, words: np.ndarray) -> Iterator[tuple]:
        """``(row, item id, edits, item words, first word, end word)`` of each place that matches."""
        yield from self._exact(row, words)
        probes = run_hashes(words, PROBE)
        maybe = np.flatnonzero(self.seen[probes >> np.uint64(44)])
        lo, hi = (np.searchsorted(self.keys, probes[maybe], side) for side in ("left", "right"))
        hit = lo < hi
        starts = np.flatnonzero(np.r_[True, np.diff(row) != 0])
        done: dict[tuple[int, int], int] = {}
        for at, first, last in zip(maybe[hit].tolist(), lo[hit].tolist(), hi[hit].tolist()):
            for item, a, b in self.places[first:last]:
                item_id, whole, budget = self.items[item]
                if row[min(at + b - a, len(row)) - 1] != row[at] or not np.array_equal(words[at : at + b - a], whole[a:b]):
                    continue
                if done.get((row[at], item), -1) > at:
                    continue
                begin = starts[np.searchsorted(starts, at, "right") - 1]
                low = max(begin, at - a - budget)
                high = min(np.searchsorted(row, row[at], "right"), at - a + len(whole) + budget)
                edits, end = best_match(whole.tolist(), words[low:high].tolist())
                if edits <= budget:
                    done[row[at], item] = low + end
                    # Matched backwards, the best run ends where it begins.
                    back = best_match(whole[::-1].tolist(), words[low : low + end][::-1].tolist())[1]
                    yield int(row[at]), item_id, edits, len(whole), int(low + end - back - begin), int(low + end - begin)


    def _exact(self, row: np.ndarray, words: np.ndarray) -> Iterator[tuple]:
        """The same for items too short for a probe."""
        firsts = np.searchsorted(row, row)
        for n, known in self.short.items():
            runs = run_hashes(words, n)
            for at in np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64))).tolist():
                for item_id, whole, _ in (self.items[i] for i in known[int(runs[at])]):
                    if row[at + n - 1] == row[at] and np.array_equal(words[at : at + n], whole):
                        start = int(at - firsts[at])
                        yield int(row[at]), item_id, 0, n, start, start + n


def _search(index):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = list(index.value.matches(*plain_words(chunk["text"])))
            columns = list(zip(*found)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"].take(pa.array(columns[0], pa.int64())), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "item_id", "edits", "item_words", "first_word", "end_word"],
            )

    return search


def leaked_items(documents: DataFrame, items: DataFrame, share: float = EDIT_SHARE, id_column: str = "doc_id") -> DataFrame:
    """``(id, item_id, edits, item_words, first_word, end_word)``, one row per place where an item occurs.

    ``items`` has an integer ``item_id`` and a ``text``. Words are compared in
    lower case and without punctuation; ``first_word`` and ``end_word``
    (exclusive) count such words of the whole text. Up to ``share`` of an
    item's words may differ, none of those below eight words. Items and texts
    that are NULL or without words match nothing. Repeated rows give repeated matches.

    Items are searched for in blocks of bounded size, each in its own pass.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).alias("doc_id"), "text").where(F.col("text").isNotNull())
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, edits long, item_words long, first_word long, end_word long"
    items = items.select(F.col("item_id").cast("long"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], share))
        part = docs.mapInArrow(_search(index), schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("doc_id", id_column)
