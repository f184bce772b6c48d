"""Allow and block rules for URLs, with wildcards, all tried in one pass over each URL.

Every rule becomes a row of positions in one long bit mask: its characters in
order, where ``?`` takes any character and ``*`` lets a position stay set while
characters go by. Reading a character moves all set bits on by one, across as
many 64-bit words as the rules need, and keeps those whose position accepts it
(the Shift-And automaton). What is set after the last character has matched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Stands between host and path; neither can hold it, and no wildcard takes it.
EDGE = "#"
# Bit masks of so many bytes are in use at a time.
STATE_BYTES = 16_000_000
# The rules' masks are sent to every task; longer lists must be split by the caller.
MAX_RULE_CHARS = 4_000_000


class UrlRule(NamedTuple):
    """``pattern`` is a host and a path, as in ``example.com/en/``, with the wildcards ``*`` and ``?``.

    It fits that host and its subdomains, where the path starts with the rule's.
    """

    pattern: str
    verdict: str


LANGUAGE_RULES = (
    UrlRule("com/", ALLOW),
    UrlRule("example.com/en/", BLOCK),
    UrlRule("www.example.com/en/", ALLOW),
    UrlRule("net/es/", BLOCK),
    UrlRule("net/fr/", BLOCK),
)
# Hosts and pages that hold advertisements, bets, shops or forms instead of prose.
UNWANTED_PAGES = tuple(
    UrlRule(pattern, BLOCK)
    for pattern in (
        "ads-*/", "*-ads.*/", "*-bets*/", "*casino*/", "*-pills*/", "*porn*/",
        "*/*login", "*/*signup", "*/cart", "*/*checkout", "*/search", "*/wp-admin",
    )
)


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), letters, letters.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")


class RuleAutomaton:
    """Lists of rules as bit masks, in order of preference: earlier lists first, then longer rules, then those given first."""

    def __init__(self, rule_lists: Iterable[Iterable[UrlRule]]):
        length = lambda rule: len(rule.pattern.replace("*", ""))
        self.rules = [(n, rule) for n, rules in enumerate(rule_lists) for rule in sorted(rules, key=length, reverse=True)]
        symbols, loops, starts, ends = [], [], [], []
        for _, rule in self.rules:
            host, _, path = rule.pattern.partition("/")
            starts.append(len(symbols))
            symbols.append("")
            for symbol in f"*.{host}{EDGE}/{path}*":
                if symbol == "*":
                    loops.append(len(symbols) - 1)
                else:
                    symbols.append(symbol)
            ends.append(len(symbols) - 1)
        self.ends = np.array(ends, np.int64)
        self.known = np.array(sorted({ord(s) for s in symbols if s} | {ord(EDGE)}), np.uint32)
        # One row per known character, and a last one for all others.
        inside = np.append(self.known != ord(EDGE), True)
        bits = np.zeros((2, len(inside), (len(symbols) // 64 + 1) * 64), bool)
        for at, symbol in enumerate(symbols):
            if symbol == "?":
                bits[0, :, at] = inside
            elif symbol:
                bits[0, np.searchsorted(self.known, ord(symbol)), at] = True
        bits[1][:, loops] = inside[:, None]
        self.take, self.stay = self._packed(bits)
        first = np.zeros(bits.shape[-1], bool)
        first[starts] = True
        self.first = self._packed(first)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1, bitorder="little").view("<u8")

    def first_match(self, urls: list[str]) -> np.ndarray:
        """The number of the first rule that fits each of ``urls`` (``.host#path``), or -1."""
        best = np.full(len(urls), -1)
        if not self.rules:
            return best
        step = max(1, STATE_BYTES // (8 * len(self.first) + len(self.rules)))
        order = sorted(range(len(urls)), key=lambda i: -len(urls[i]))
        for a in range(0, len(order), step):
            part = order[a : a + step]
            best[part] = self._match([urls[i] for i in part])
        return best

    def _match(self, urls: list[str]) -> np.ndarray:
        """The same for URLs from the longest to the shortest."""
        lengths = np.array([len(u) for u in urls])
        codes = np.frombuffer("".join(urls).encode("utf-32-le"), np.uint32)
        place = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        kind = np.where(self.known[place] == codes, place, len(self.known))
        begin = np.cumsum(lengths) - lengths
        state = np.tile(self.first, (len(urls), 1))
        for at in range(lengths[0]):
            # Shorter URLs have ended; their state stays.
            n = np.searchsorted(-lengths, -at)
            now, read = state[:n], kind[begin[:n] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.take[read] | now & self.stay[read]
        fits = state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)
        return np.where(fits.any(axis=1), fits.argmax(axis=1), -1)


def _judge(automaton):
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = automaton.value.rules
        lists = pa.array([n for n, _ in rules], pa.int32())
        patterns, verdicts = (pa.array([getattr(rule, name) for _, rule in rules], pa.string()) for name in UrlRule._fields)
        for batch in batches:
            best = automaton.value.first_match(batch["canonical"].to_pylist())
            chosen = pa.array(best, mask=best < 0)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["host"], batch["path"], lists.take(chosen), patterns.take(chosen), verdicts.take(chosen)],
                ["id", "host", "path", "rule_list", "pattern", "verdict"],
            )

    return judge


def judge_urls(
    pages: DataFrame, rule_lists: Iterable[Iterable[UrlRule]], id_column: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """``(id, host, path, rule_list, pattern, verdict)`` per row of ``pages``, by its ``url``.

    The first list with a rule that fits decides, by its longest such rule, not
    counting ``*``, and of equal ones the first. ``rule_list`` and ``pattern``
    name it. Where none fits they are NULL and ``verdict`` is ``default``. The
    host is compared in lower case, the path as it is, without query and
    fragment. NULL URLs and those without ``://`` have an empty host and path,
    and no rule fits them. Repeated rows give repeated results.
    """
    rule_lists = [list(rules) for rules in rule_lists]
    if sum(len(rule.pattern) for rules in rule_lists for rule in rules) > MAX_RULE_CHARS:
        raise ValueError(f"rules may hold at most {MAX_RULE_CHARS} characters in all")
    automaton = pages.sparkSession.sparkContext.broadcast(RuleAutomaton(rule_lists))
    url = F.coalesce("url", F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.withColumn("canonical", F.concat(F.lit("."), "host", F.lit(EDGE), "path")).mapInArrow(
        _judge(automaton), f"id {kind}, host string, path string, rule_list int, pattern string, verdict string"
    ).withColumn("verdict", F.coalesce("verdict", F.lit(default))).withColumnRenamed("id", id_column)
