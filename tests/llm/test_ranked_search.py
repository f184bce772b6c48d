"""Ranked documents against a direct computation of all scores."""

import math
import random
import re
from collections import Counter

import pytest

from clientela.llm import ranked_search
from clientela.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(documents, items, best=20):
    bags = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in documents]
    bags = [(i, b) for i, b in bags if b]
    n_docs, n_terms = len(bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in held}
    out = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // n_terms
            score = sum(weight[t] * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m)) for t in TERM.findall((text or "").translate(LOWER)) if t in bag)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:best], 1)]
    return Counter(out)


@pytest.mark.parametrize("block, pairs", [(1_000_000, 2_000_000), (60, 90)])
def test_ranks_equal_a_direct_computation(spark, docs, odd, monkeypatch, block, pairs):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(ranked_search, "PAIRS", pairs)
    own = random.Random(3)
    words = ["word", "Same", "été", "ÉTÉ", "text", "x1", "b", "c-d", "e_f", "日本", "id", "\x7f", "q"]
    texts = [" ".join(own.choices(words, k=own.randint(0, 12))) for _ in range(60)]
    # Made up: many copies of one text and of its words in another order.
    rows = [*odd, *enumerate(texts, 100), *((1000 - i, "b word b") for i in range(40)), *((2000 + i, "word b, b.") for i in range(5))]
    items = [(i, " ".join(own.choices(words, k=own.randint(1, 8)))) for i in range(8)] + [(8, None), (9, ""), (10, "b b word"), (10, "b b word"), (11, "unknown")]
    table = spark.createDataFrame([(*i, 0, 0) for i in items], "item_id long, text string, score int, rank int")
    assert Counter(tuple(r) for r in best_documents(docs(rows), table).collect()) == expected(rows, items)


def test_nothing_to_search(spark, docs):
    table = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert best_documents(docs([]), table).count() == 0
    assert best_documents(docs([(1, "word")]), table.where("false")).count() == 0
