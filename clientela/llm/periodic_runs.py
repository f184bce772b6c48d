"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
identical) that no neighbouring word extends. Runs are found with a suffix
automaton of the words. Its suffix links form a tree in which the ancestors of
a prefix are the prefix's suffixes. Each node remembers where its strings last
ended. When a word is appended, the path from the new prefix to the root is
recoloured with the new end. A piece of that path whose strings last ended
``d`` words earlier, and whose longest string has ``d`` words or more, is a
square of period ``d``; the length of that string tells where the run begins.

The tree is cut into heavy paths, and each keeps its colours as a stack, so
one appended word costs a logarithmic number of steps on average.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm.words import mix, run_hashes, split_words, text_chunks

# A run counts from so many words on, and from so many repetitions.
MIN_WORDS = 6
MIN_REPEATS = 4
# Each word of a run lies in a group of so many words that occurs again one period further.
GROUP = 4

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's longest length and suffix link, and the state of each prefix."""
    length, link, go = [0], [-1], [{}]
    last, prefixes = 0, []
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        go.append({})
        state = last
        while state >= 0 and word not in go[state]:
            go[state][word] = new
            state = link[state]
        if state < 0:
            link.append(0)
        else:
            target = go[state][word]
            if length[target] == length[state] + 1:
                link.append(target)
            else:
                copy = new + 1
                link.append(copy)
                length.append(length[state] + 1)
                link.append(link[target])
                go.append(go[target].copy())
                link[target] = copy
                while state >= 0 and go[state].get(word) == target:
                    go[state][word] = copy
                    state = link[state]
        last = new
        prefixes.append(new)
    return length, link, prefixes


def path_heads(length: list[int], link: list[int]) -> list[int]:
    """The topmost node of each node's heavy path in the tree of suffix links."""
    down = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy = [1] * len(length), [-1] * len(length)
    for node in reversed(down[1:]):
        parent = link[node]
        size[parent] += size[node]
        if heavy[parent] < 0 or size[node] > size[heavy[parent]]:
            heavy[parent] = node
    head = list(range(len(length)))
    for node in down[1:]:
        if heavy[link[node]] == node:
            head[node] = head[link[node]]
    return head


def runs(words: list[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_words`` words and ``min_repeats`` periods, in order.

    ``min_repeats`` is at least 2.
    """
    length, link, prefixes = suffix_links(words)
    head = path_heads(length, link)
    # Per heavy path: (longest length, last end) of its pieces, the topmost piece last.
    colours: list[list[tuple[int, int]]] = [[] for _ in length]
    ends: dict[tuple[int, int], int] = {}
    for end, node in enumerate(prefixes, 1):
        before = 0
        while node > 0:
            top, reach = head[node], length[node]
            pieces = colours[top]
            latest = pieces[-1][1] if pieces else 0
            while pieces:
                longest, last = pieces[-1]
                # A piece that goes on from the path below has been seen at its full length.
                if last != before:
                    period, shared = end - last, min(longest, reach)
                    if shared >= (min_repeats - 1) * period:
                        ends[last - shared, period] = end
                if longest <= reach:
                    pieces.pop()
                if longest >= reach:
                    break
            pieces.append((reach, end))
            before, node = latest, link[top]
    return sorted((start, end - start, period) for (start, period), end in ends.items() if end - start >= min_words)


def repetitive_stretches(row: np.ndarray, code: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of the words that hold all runs, so that the automaton can pass over the rest.

    Every group of four words in a run occurs again one period away, and the
    period is at most a quarter of the run. Words outside such groups cut
    their text into shorter stretches, in which the same must hold again.
    """
    at = np.arange(len(code))
    stretch = row.astype(np.int64)
    hashes = mix(code.astype(np.uint64))
    while len(at):
        edges = np.flatnonzero(np.r_[True, (np.diff(stretch) != 0) | (np.diff(at) != 1), True])
        sizes = np.diff(edges)
        number = np.repeat(np.arange(len(sizes)), sizes)
        group = run_hashes(hashes[at], GROUP)
        inside = np.flatnonzero(number[: len(group)] == number[GROUP - 1 :]) if len(group) else np.zeros(0, np.int64)
        order = inside[np.lexsort((inside, group[inside], number[inside]))]
        same = (number[order[1:]] == number[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
        near = same & (np.diff(order) <= sizes[number[order[1:]]] // MIN_REPEATS)
        recurs = np.zeros(len(at) + GROUP, np.int64)
        found = np.union1d(order[1:][near], order[:-1][near])
        recurs[found] += 1
        recurs[found + GROUP] -= 1
        keep = (np.cumsum(recurs)[: len(at)] > 0) & (sizes[number] >= MIN_WORDS)
        if keep.all():
            return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(edges[:-1], edges[1:])]
        at, stretch = at[keep], number[keep]
    return []


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        row, code, distinct = split_words(chunk["text"])
        firsts = np.searchsorted(row, np.arange(chunk.num_rows + 1))
        found: list[list[dict]] = [[] for _ in range(chunk.num_rows)]
        dropped = np.zeros(len(code), bool)
        for a, b in repetitive_stretches(row, code):
            for start, length, period in runs(code[a:b].tolist()):
                dropped[a + start + period : a + start + length] = True
                found[row[a]].append({"start": a + start - int(firsts[row[a]]), "length": length, "period": period})
        left = np.r_[0, np.cumsum(~dropped)][firsts]
        words = pa.ListArray.from_arrays(pa.array(left, pa.int32()), distinct.take(pa.array(code[~dropped])))
        yield pa.RecordBatch.from_arrays(
            [chunk["id"], pa.array(np.diff(firsts), pa.int64()), pa.array(found, RUNS), pc.binary_join(words, pa.scalar(" ", distinct.type)).cast(pa.string())],
            ["id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id, n_words, runs, collapsed)``, one row per row of ``documents``.

    ``runs`` lists ``(start, length, period)`` of every run of six words and
    four periods or more, by start and period; words are separated by ASCII
    white space and numbered from 0. ``collapsed`` holds the words that remain
    when each run keeps its first period only, joined by single spaces. NULL,
    empty and blank texts have no words, no runs and an empty ``collapsed``.
    Repeated rows give repeated results.
    """
    docs = documents.select(F.col(id_column).alias("id"), "text")
    kind = docs.schema["id"].dataType.simpleString()
    spans = "array<struct<start: long, length: long, period: long>>"
    return docs.mapInArrow(_find, f"id {kind}, n_words long, runs {spans}, collapsed string").withColumnRenamed("id", id_column)


def strongest(found: Column) -> Column:
    """The run with the most repetitions; of equal ones that with the smallest start, then period."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(found, F.get(found, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest run, and digests of all runs and of the collapsed text."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return periodic_runs(documents).withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
