"""Suffix arrays by induced sorting, on whole numpy arrays at a time."""

from __future__ import annotations

from array import array

import numpy as np

# Alphabets up to this size are sorted a bucket at a time, larger ones a suffix at a time.
MAX_BUCKETS = 1_024


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """True where the suffix is smaller than the next one; the last suffix counts as smaller."""
    n = len(text)
    # The first later position with another character decides for a run of equal ones.
    change = np.flatnonzero(np.diff(text) != 0)
    ends = np.r_[change, n - 1]
    run = np.searchsorted(change, np.arange(n))
    rises = np.r_[text[change + 1] > text[change], True]
    return rises[run] if len(ends) else np.ones(n, bool)


class _Buckets:
    """Places of a suffix array, one stretch per character."""

    def __init__(self, text: np.ndarray, size: int):
        # Numpy sorts 16-bit numbers by radix.
        self.text = text.astype(np.uint16)
        self.bounds = np.r_[0, np.cumsum(np.bincount(text, minlength=size))]

    def put(self, order: np.ndarray, free: np.ndarray, found: np.ndarray, step: int) -> None:
        """Append suffixes ``found``, in order, to their buckets, from ``free`` on in direction ``step``."""
        chars = self.text[found]
        by = np.argsort(chars, kind="stable")
        counts = np.bincount(chars, minlength=len(free))
        within = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[free[chars[by]] + step * within] = found[by]
        free += step * counts


def _induce(buckets: _Buckets, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from that of the leftmost-smaller ones."""
    text, bounds = buckets.text, buckets.bounds
    size, order = len(bounds) - 1, np.full(len(text), -1, np.int64)
    seeds = lms[np.argsort(text[lms], kind="stable")]
    starts = np.r_[0, np.cumsum(np.bincount(text[lms], minlength=size))]

    free = bounds[:-1].copy()
    for c in np.flatnonzero(np.diff(bounds)):
        done = bounds[c]
        while done < free[c]:
            wave = order[done : free[c]] - 1
            done = free[c]
            wave = wave[wave >= 0]
            buckets.put(order, free, wave[~smaller[wave]], 1)
        before = seeds[starts[c] : starts[c + 1]] - 1
        buckets.put(order, free, before[before >= 0][~smaller[before[before >= 0]]], 1)

    larger_ends = free
    free = bounds[1:] - 1
    for c in np.flatnonzero(np.diff(bounds))[::-1]:
        done = bounds[c + 1] - 1
        while done > free[c]:
            wave = order[free[c] + 1 : done + 1][::-1] - 1
            done = free[c]
            wave = wave[wave >= 0]
            buckets.put(order, free, wave[smaller[wave]], -1)
        before = order[bounds[c] : larger_ends[c]][::-1] - 1
        before = before[before >= 0]
        buckets.put(order, free, before[smaller[before]], -1)
        if c == text[-1] and free[c] >= larger_ends[c]:
            # Nothing follows the last suffix, so nothing induces it.
            order[free[c]] = len(text) - 1
            free[c] -= 1
            before = np.array([len(text) - 2])
            buckets.put(order, free, before[(before >= 0) & smaller[before]], -1)
    return order


def _induce_singly(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The same order, one suffix at a time, for alphabets whose buckets mostly hold few suffixes."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    seeded = np.full(len(text), -1, np.int32)
    seeds = np.bincount(text[lms], minlength=len(counts))
    seeded[np.arange(len(lms)) + np.repeat(ends - np.cumsum(seeds), seeds)] = lms[np.argsort(text[lms], kind="stable")]

    # Two places more, as what comes before the first suffix or an empty place is at -1 or -2.
    induced_up, induced_down = (np.r_[x, False, False].tobytes() for x in (~smaller, smaller))
    # Plain arrays are faster to step through than numpy's and far smaller than lists.
    chars, order = array("i", text.astype(np.int32).tobytes()), array("i", seeded.tobytes())
    free = array("i", (ends - counts).astype(np.int32).tobytes())
    for i in order:
        i -= 1
        if induced_up[i]:
            c = chars[i]
            at = free[c]
            order[at] = i
            free[c] = at + 1
    free = array("i", (ends - 1).astype(np.int32).tobytes())
    for i in reversed(order):
        i -= 1
        if induced_down[i]:
            c = chars[i]
            at = free[c]
            order[at] = i
            free[c] = at - 1
    return np.frombuffer(order, np.int32).astype(np.int64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes.

    ``text`` holds small non-negative integers and ends with a 0 that occurs
    nowhere else. The leftmost of each run of smaller suffixes are sorted by
    the substrings between them; these get numbers, whose own suffix array is
    found in the same way and gives the final order of the leftmost ones.
    """
    text = text.astype(np.int64)
    if len(text) < 3:
        return np.argsort(text)
    smaller = _is_smaller(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    size = int(text.max()) + 1
    if size <= MAX_BUCKETS:
        induce, source = _induce, _Buckets(text, size)
    else:
        induce, source = _induce_singly, text
    rough = induce(source, smaller, lms)
    chosen = np.zeros(len(text), bool)
    chosen[lms] = True
    ranked = rough[chosen[rough]]
    del rough
    names = np.empty(len(text), np.int64)
    names[ranked] = np.cumsum(np.r_[True, _differ(text, ranked, lms)]) - 1
    reduced = names[lms]
    if reduced.max() + 1 == len(reduced):
        return induce(source, smaller, ranked)
    return induce(source, smaller, lms[suffix_array(reduced)])


def _differ(text: np.ndarray, ranked: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Whether the substring of each of ``ranked`` differs from that of the one before."""
    ends = np.r_[lms[1:], lms[-1]]
    lengths = np.zeros(len(text), np.int64)
    lengths[lms] = ends - lms + 1
    sizes, prints = lengths[ranked], Fingerprints(text)
    return (np.diff(sizes) != 0) | (prints.of(ranked, sizes)[1:] != prints.of(ranked, sizes)[:-1])


class Fingerprints:
    """64-bit hashes of any stretches of an integer sequence."""

    BASE = 0x9E3779B97F4A7C15 | 1
    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    @classmethod
    def _grow(cls, n: int) -> None:
        if len(cls.powers) <= n:
            size = n + n // 8 + 1
            inverse = pow(cls.BASE, -1, 2**64)
            for name, base in (("powers", cls.BASE), ("inverses", inverse)):
                setattr(cls, name, np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64))

    @staticmethod
    def _spread(values: np.ndarray) -> np.ndarray:
        spread = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        spread = (spread ^ (spread >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return spread ^ (spread >> np.uint64(29))

    def __init__(self, values: np.ndarray):
        self._grow(len(values))
        spread = self._spread(np.arange(256))[values] if values.dtype == np.uint8 else self._spread(values)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(spread * self.powers[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        out = (self.sums[starts + sizes] - self.sums[starts]) * self.inverses[starts]
        out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return out ^ (out >> np.uint64(32))


def common_prefixes(text: np.ndarray, order: np.ndarray, least: int = 1) -> np.ndarray:
    """For each position, the longest prefix that its suffix shares with the one before it in ``order``.

    Lengths are in the order of the text. There, one is its left neighbour's
    less 1 wherever the two suffixes follow the same character. Only the others
    are compared, by halving, with fingerprints. Lengths below ``least`` count as 0.
    """
    prints, n = Fingerprints(text), len(text)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], n - 1
    fresh = np.r_[True, text[:-1] != text[before[1:] - 1]]
    fresh[order[0]] = True
    heads = np.flatnonzero(fresh)
    found = np.zeros(len(heads), np.int64)

    far = np.maximum(heads, before[heads])
    open_ = np.flatnonzero((far + least <= n) & (heads != order[0]))
    open_ = open_[prints.of(heads[open_], least) == prints.of(before[heads[open_]], least)]
    found[open_] = least
    step = 1 << n.bit_length()
    while step := step >> 1:
        fits = open_[far[open_] + found[open_] + step <= n]
        a, b = heads[fits] + found[fits], before[heads[fits]] + found[fits]
        found[fits[prints.of(a, step) == prints.of(b, step)]] += step
    shared = np.repeat(heads + found, np.diff(np.r_[heads, n])) - np.arange(n)
    return np.where(shared >= least, shared, 0)
