"""Repetitive stretches against a direct search over all periods."""

import random

import numpy as np
import pyarrow as pa

from clientela.llm.periodic_runs import periodic_runs, repetitive_stretches, run_digests, runs


def all_runs(words, min_words=6, min_repeats=4):
    """Every run, by comparing the words one period apart for each period."""
    found, n = {}, len(words)
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, min_repeats * period):
                # A multiple of a smaller period covers the same stretch.
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(own, size):
    words = []
    while len(words) < size:
        piece = [own.randint(0, 3) for _ in range(own.randint(1, 6))]
        words += piece * own.randint(1, 7) + piece[: own.randint(0, len(piece))]
    return words


def test_runs_equal_a_direct_search():
    own = random.Random(5)
    for _ in range(400):
        words = repetitive(own, own.randint(0, 60)) if own.random() < 0.7 else [own.randint(0, 1) for _ in range(own.randint(0, 40))]
        assert runs(words) == all_runs(words)
        assert runs(words, 2, 2) == all_runs(words, 2, 2)


def test_stretches_hold_all_runs():
    own = random.Random(6)
    for _ in range(200):
        texts = [repetitive(own, own.randint(0, 40)) + [own.randint(4, 400) for _ in range(30)] for _ in range(3)]
        row = np.repeat(np.arange(3), [len(t) for t in texts])
        code = np.array([w for t in texts for w in t])
        spans = repetitive_stretches(row, code)
        found = sorted((a + start, length, period) for a, b in spans for start, length, period in runs(code[a:b].tolist()))
        firsts = np.searchsorted(row, np.arange(3))
        assert found == sorted((firsts[i] + s, n, p) for i, t in enumerate(texts) for s, n, p in all_runs(t))


def test_runs_of_whole_texts(docs, odd, prose):
    line = prose(1, 5)
    text = " ".join([*prose(2, 300), *line * 6, line[0], *prose(3, 50), *["go"] * 9])
    rows = {r.doc_id: r for r in periodic_runs(docs([*[r for r in odd if r[0] not in (5, None)], (9, text), (10, "a b " * 3)])).collect()}
    assert [tuple(r) for r in rows[9].runs] == [(300, 31, 5), (381, 9, 1)]
    assert rows[9].collapsed == " ".join([*prose(2, 300), *line, *prose(3, 50), "go"])
    assert (rows[1].n_words, rows[1].runs, rows[1].collapsed) == (0, [], "")
    assert (rows[3].n_words, rows[3].collapsed, rows[4].collapsed) == (0, "", "word")
    assert (rows[10].runs, rows[10].collapsed) == ([], "a b a b a b")
    assert periodic_runs(docs([])).count() == 0
    repeated = docs([(5, "x " * 8), (5, "x " * 8), (None, "x " * 8)])
    assert [r.collapsed for r in periodic_runs(repeated).collect()] == ["x"] * 3


def test_strongest_run(docs):
    row = run_digests(docs([(1, "a b " * 4 + "c " * 7 + "d " * 7)])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 8, 7, 1, 7000)
    row = run_digests(docs([(1, None)])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
