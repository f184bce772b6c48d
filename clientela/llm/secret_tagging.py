"""Secrets in text: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments, access keys and long hexadecimal runs. The
field tags each word as the beginning of a secret, inside one, or outside, by
the shapes of the word and its neighbours and by features of the whole text.
It learns from a bounded sample of texts, some of them chosen because the
patterns mark secrets in them, and then also finds secrets that no pattern covers.

Nearly all words are so clearly outside that no neighbour could change their
tag. They cut a text into short runs, which Viterbi decoding tags exactly as it
would within the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm.words import split_words, text_chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KEYWORDS = "password|passwd|secret|token|api_?key"
ASSIGN = re.compile(rf"""({KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "tagged")
# Finds the texts in which a fixed pattern marks a secret.
MARKED = (
    rf"""(?i:(?:{KEYWORDS})["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{{6}})"""
    r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
)
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"

BEGIN, INSIDE, OUTSIDE = 0, 1, 2
# The field learns from about this many texts at most.
SAMPLE_TEXTS = 4_000
# So many of them, if there are, hold a secret that a pattern marks.
MARKED_TEXTS = 100
# Words on either side of a secret (or of a random word) that make a training example.
CONTEXT = 5

# Shapes of a word that letters alone, with closing punctuation, do not have.
SHAPES = (
    r"[0-9]", r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]", r"[a-z].*[A-Z]", r"[A-Za-z0-9+/_=-]{16}", r"[A-Za-z0-9+/_=-]{24}",
    r"[A-Za-z0-9+/_=-]{32}", r"^[^0-9A-Za-z]+$", r"^[\"']", r"[+/_=]", r"[@|<>&;(){}]|//", r"[.,:]", r"(?:[0-9]+[a-zA-Z]+){3}",
    r"[:=]$", rf"(?i)(?:{KEYWORDS})", r"[^\x00-\x7F]",
)
QUOTED = 7
PLAIN = r"^[\p{L}]+[.,]?$"
WIDTH = len(SHAPES) + 1


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the fixed patterns, by start."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def word_shapes(distinct: pa.Array) -> np.ndarray:
    """One row of 0/1 features per word; the last column is 1 throughout."""
    out = np.zeros((len(distinct), WIDTH))
    out[:, -1] = 1
    odd = np.flatnonzero(~pc.match_substring_regex(distinct, PLAIN).to_numpy(zero_copy_only=False))
    if len(odd):
        words = distinct.take(pa.array(odd))
        for i, shape in enumerate(SHAPES):
            out[odd, i] = pc.match_substring_regex(words, shape).to_numpy(zero_copy_only=False)
    return out


def text_features(row: np.ndarray, shapes: np.ndarray, code: np.ndarray, rows: int) -> np.ndarray:
    """Per text: the shares of words with digits, with code characters and with keywords."""
    words = np.maximum(np.bincount(row, minlength=rows), 1)
    return np.stack([np.bincount(row, shapes[code, i], rows) / words for i in (0, 9, 13)], axis=1)


class ChainField:
    """A linear-chain conditional random field over the tags begin, inside and outside."""

    # Weights of the word itself, its two predecessors and its successor, then of the text.
    SPOTS = (0, -1, -2, 1)

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    @classmethod
    def fit(cls, features: np.ndarray, tags: np.ndarray, rounds: int = 300, rate: float = 0.1) -> ChainField:
        """Maximise the likelihood of ``tags`` (examples x words) with a small penalty on large weights."""
        n, length, width = features.shape
        flat = features.reshape(-1, width)
        theta = [np.zeros((width, 3)), np.zeros((3, 3))]
        moments = [[np.zeros_like(t), np.zeros_like(t)] for t in theta]
        gold = np.eye(3)[tags]
        gold_steps = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
        for step in range(1, rounds + 1):
            emit, move = (flat @ theta[0]).reshape(n, length, 3), np.exp(theta[1])
            local = np.exp(emit - emit.max(axis=2, keepdims=True))
            ahead, behind = np.empty_like(local), np.ones_like(local)
            ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, length):
                x = (ahead[:, t - 1] @ move) * local[:, t]
                ahead[:, t] = x / x.sum(axis=1, keepdims=True)
            for t in range(length - 2, -1, -1):
                x = (behind[:, t + 1] * local[:, t + 1]) @ move.T
                behind[:, t] = x / x.sum(axis=1, keepdims=True)
            single = ahead * behind
            single /= single.sum(axis=2, keepdims=True)
            pair = ahead[:, :-1, :, None] * move * (local * behind)[:, 1:, None, :]
            pair /= pair.sum(axis=(2, 3), keepdims=True)
            slopes = [
                flat.T @ (gold - single).reshape(-1, 3) / n - 1e-4 * theta[0],
                (gold_steps - pair.sum(axis=(0, 1))) / n - 1e-4 * theta[1],
            ]
            for value, slope, (mean, square) in zip(theta, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(*theta)

    def emissions(self, row: np.ndarray, code: np.ndarray, shapes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Score of each tag at each word."""
        total = (texts @ self.weights[len(self.SPOTS) * WIDTH :])[row]
        for i, spot in enumerate(self.SPOTS):
            score = (shapes @ self.weights[i * WIDTH : (i + 1) * WIDTH])[code]
            if spot == 0:
                total += score
            elif abs(spot) < len(row):
                to, of = (slice(-spot, None), slice(None, spot)) if spot < 0 else (slice(None, -spot), slice(spot, None))
                total[to] += score[of] * (row[to] == row[of])[:, None]
        return total

    def decode(self, row: np.ndarray, emit: np.ndarray) -> np.ndarray:
        """Viterbi tags of all words; the texts in ``row`` are separate chains."""
        tags = np.full(len(row), OUTSIDE)
        open_ = np.flatnonzero(self._may_be_secret(emit))
        if len(open_):
            cuts = np.flatnonzero((np.diff(open_) > 1) | (np.diff(row[open_]) != 0)) + 1
            for run in np.split(open_, cuts):
                a, b = run[0], run[-1] + 1
                before = a > 0 and row[a - 1] == row[a]
                after = b < len(row) and row[b] == row[a]
                tags[a:b] = self.best_path(emit[a:b], before, after)
        return tags

    def _may_be_secret(self, emit: np.ndarray) -> np.ndarray:
        """Words that lie in any stretch that could score better as a secret than outside.

        ``gain`` is the most that each word of a secret adds over being outside,
        ``ends`` the most that the steps into and out of it add. A stretch adds
        the difference of two running totals, so the lowest total before a word
        and the highest from it on show the best stretch around it.
        """
        plain = self.steps[OUTSIDE, OUTSIDE]
        inner = self.steps[:OUTSIDE, :OUTSIDE].max() - plain
        ends = max(self.steps[OUTSIDE, :OUTSIDE].max() - plain, 0) + max(self.steps[:OUTSIDE, OUTSIDE].max() - plain, 0) - inner
        gain = emit[:, :OUTSIDE].max(axis=1) - emit[:, OUTSIDE] + inner
        total = np.r_[0, np.cumsum(gain)]
        highest = np.maximum.accumulate(total[:0:-1])[::-1]
        return highest - np.minimum.accumulate(total[:-1]) + ends > -1e-6

    def best_path(self, emit: np.ndarray, before: bool = False, after: bool = False) -> list[int]:
        """The best tags of one run, whose neighbours, if any, are outside."""
        score = emit[0] + (self.steps[OUTSIDE] if before else 0)
        back = []
        for e in emit[1:]:
            through = score[:, None] + self.steps
            back.append(through.argmax(axis=0))
            score = through.max(axis=0) + e
        path = [int((score + (self.steps[:, OUTSIDE] if after else 0)).argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def _examples(texts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Training examples around the secrets that the patterns mark, and around other words."""
    row, code, distinct = split_words(pa.array(texts, pa.string()))
    shapes = word_shapes(distinct)
    tags = np.full(len(row), OUTSIDE)
    firsts = np.searchsorted(row, np.arange(len(texts)))
    for i, text in enumerate(texts):
        marked = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        marked += [(a, b) for kind, a, b in fixed_spans(text) if kind != "assign"]
        if marked:
            words = [m.span() for m in WORD.finditer(text)]
            for a, b in marked:
                hit = [k for k, (s, e) in enumerate(words) if s < b and e > a]
                tags[firsts[i] + hit[0]] = BEGIN
                tags[firsts[i] + np.array(hit[1:], int)] = INSIDE
    secrets = np.flatnonzero(tags == BEGIN)
    if not len(secrets):
        return None
    own = np.random.default_rng(0)
    odd = np.flatnonzero((shapes[code, 0] > 0) & (tags == OUTSIDE))
    centres = np.r_[secrets, own.permutation(len(row))[:1_000], own.permutation(odd)[:2_000]]
    every = text_features(row, shapes, code, len(texts))
    pad = 2 + CONTEXT
    at = centres[:, None] + np.arange(-CONTEXT, CONTEXT + 1)
    at = at[(centres >= pad) & (centres < len(row) - pad)]
    if not len(at):
        return None
    spots = [shapes[code[at + s]] * (row[at + s] == row[at])[:, :, None] for s in ChainField.SPOTS]
    # Each example comes again without its neighbours and quotes, so that shape alone can tell.
    alone = [spots[0] * (np.arange(WIDTH) != QUOTED), *(np.zeros_like(s) for s in spots[1:])]
    features = [np.concatenate([*x, every[row[at]]], axis=2) for x in (spots, alone)]
    return np.concatenate(features), np.concatenate([tags[at]] * 2)


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = _examples([text or "" for batch in batches for text in batch["text"].to_pylist()])
    if examples:
        field = ChainField.fit(*examples)
        yield pa.RecordBatch.from_arrays([pa.array([field.weights.ravel()]), pa.array([field.steps.ravel()])], ["weights", "steps"])


def fit_field(documents: DataFrame, sample: int = SAMPLE_TEXTS, marked: int = MARKED_TEXTS) -> ChainField | None:
    """Learn from about ``sample`` texts, chosen by a hash; None where no pattern marks a secret in any text.

    About ``marked`` of them come from the texts with marked secrets, however
    rare these are. One task learns from the sample; only the field's weights
    reach the driver.
    """
    holds = F.coalesce(F.col("text").rlike(MARKED), F.lit(False))
    with_secrets, others = documents.agg(F.count_if(holds), F.count_if(~holds)).first()
    texts = documents.select("text").limit(0)
    for chosen, total, size in ((holds, with_secrets, marked), (~holds, others, sample)):
        drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit("secrets")), F.lit(1 + total // size)) == 0
        texts = texts.unionByName(documents.where(drawn & chosen).select("text").limit(2 * size))
    learned = texts.coalesce(1).mapInArrow(_fit, "weights array<double>, steps array<double>").first()
    return ChainField(*(np.array(w).reshape(-1, 3) for w in learned)) if learned else None


def _scan(field: ChainField | None):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts = pc.fill_null(chunk["text"], "")
            may = pc.or_(
                pc.match_substring_regex(texts, KEYWORDS, ignore_case=True),
                pc.match_substring_regex(texts, r"AKIA[A-Z0-9]|[0-9a-f]{24}"),
            ).to_numpy(zero_copy_only=False)
            spans = {i: fixed_spans(texts[i].as_py()) for i in np.flatnonzero(may).tolist()}
            if field:
                _add_tagged(field, texts, spans)
            found = [[dict(zip(("kind", "start", "end"), s)) for s in spans.get(i, ())] for i in range(chunk.num_rows)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            names = [n for n in chunk.schema.names if n != "spans"]
            yield pa.RecordBatch.from_arrays([*(chunk[n] for n in names), pa.array(found, kind)], [*names, "spans"])

    return scan


def _uncovered(start: int, end: int, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """The stretches from ``start`` to ``end`` that none of ``spans``, listed by start, covers."""
    for _, a, b in spans:
        if start < b and a < end:
            if start < a:
                yield start, a
            start = b
    if start < end:
        yield start, end


def _bare(text: str, a: int, b: int) -> tuple[int, int]:
    """``a`` and ``b`` without the spaces, quotes and punctuation around a secret."""
    part = text[a:b]
    return a + len(part) - len(part.lstrip("\"'(<[{ \t\n\v\f\r")), b - len(part) + len(part.rstrip("\"')>]},;:.#*$%&|!? \t\n\v\f\r"))


def _add_tagged(field: ChainField, texts: pa.Array, spans: dict[int, list]) -> None:
    row, code, distinct = split_words(texts)
    if not len(row):
        return
    shapes = word_shapes(distinct)
    emit = field.emissions(row, code, shapes, text_features(row, shapes, code, len(texts)))
    tags = field.decode(row, emit)
    hits = np.flatnonzero(tags != OUTSIDE)
    firsts = np.searchsorted(row, np.arange(len(texts)))
    for i in np.unique(row[hits]).tolist():
        text = texts[i].as_py()
        words = [m.span() for m in WORD.finditer(text)]
        found, end = [], None
        for k in (hits[row[hits] == i] - firsts[i]).tolist():
            if tags[firsts[i] + k] == INSIDE and end == k and found:
                found[-1][1] = words[k][1]
            else:
                found.append(list(words[k]))
            end = k + 1
        fixed = list(spans.get(i, ()))
        for whole in found:
            for stretch in _uncovered(*_bare(text, *whole), fixed):
                a, b = _bare(text, *stretch)
                if a < b:
                    spans.setdefault(i, []).append(("tagged", a, b))
        if i in spans:
            spans[i].sort(key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(
    documents: DataFrame, id_column: str = "doc_id", keep: tuple[str, ...] = (), field: ChainField | None = None
) -> DataFrame:
    """``(id, keep..., spans)``, one row per row of ``documents``.

    ``field`` comes from ``fit_field``; without one, it is learned from ``documents``.

    ``spans`` lists ``(kind, start, end)`` in code points, end exclusive, by
    start and then kind: ``assign``, ``access`` and ``hex`` from the patterns,
    each without overlaps, and ``tagged`` from the field, less what the
    patterns cover. NULL and blank texts have none. Repeated rows and NULL ids are
    searched like any others.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), "text", *[c for c in keep if c not in (id_column, "text")])
    wanted = [id_column, *keep]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    scanned = docs.mapInArrow(_scan(field or fit_field(docs)), f"{fields}, spans {SPANS}").withColumnRenamed("doc_id", id_column)
    return scanned.select(*dict.fromkeys(wanted), "spans")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each stretch of overlapping ``spans`` replaced by ``mask``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.when(
            span["start"] >= state["at"],
            F.concat(F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int")), F.lit(mask)),
        ).otherwise(F.lit(""))
        return F.struct(F.concat(state["done"], gap).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    return F.when(F.size(spans) <= 0, text).otherwise(
        F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    )
