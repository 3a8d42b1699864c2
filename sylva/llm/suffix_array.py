"""Suffix arrays by induced sorting, with whole buckets sorted at a time, and their common prefixes.

Texts are arrays of small whole numbers whose last one is less than all others.
"""

from __future__ import annotations

import numpy as np

#: Steps in which many strings are compared at once, before the few long ones are compared singly.
STEPS = 64


def run_starts(text: np.ndarray) -> np.ndarray:
    """Where the run of equal characters around each place starts."""
    starts = np.arange(len(text), dtype=np.int32)
    starts[1:][text[1:] == text[:-1]] = 0
    return np.maximum.accumulate(starts)


def leftmost_smaller(text: np.ndarray) -> np.ndarray:
    """Suffixes that are smaller than the next one while the one before isn't smaller than them."""
    differs = np.flatnonzero(text[:-1] != text[1:]).astype(np.int32)
    smaller = np.append(text[differs] < text[differs + 1], True)  # by run of equal characters
    return differs[np.flatnonzero(smaller[1:] & ~smaller[:-1])] + 1


def induce(text: np.ndarray, starts_of_runs: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the order of ``seeds``, the leftmost smaller suffixes.

    One scan up the buckets puts each larger suffix at its bucket's front, one
    scan down puts each smaller one at its bucket's end.  All suffixes that a
    bucket gives to others are handled at once, as are those within runs of its
    own character.
    """
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    starts = ends - counts
    out = np.full(len(text), len(text) - 1, np.int32)

    def within_runs(found: np.ndarray) -> np.ndarray:
        """Suffixes that start earlier in the runs of the ``found`` ones, the nearest first."""
        sizes = found - starts_of_runs[found]
        steps = np.arange(1, sizes.sum() + 1, dtype=np.int32) - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.int32)
        return (np.repeat(found, sizes) - steps)[np.argsort(steps, kind="stable")]

    def before(found: np.ndarray, c: int, larger: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predecessors with a larger (or smaller) character than ``c``, by bucket, with places and sizes."""
        found = found[found > 0] - 1
        chars = text[found]
        wanted = chars > c if larger else chars < c
        found, chars = found[wanted], chars[wanted]
        order = np.argsort(chars, kind="stable")
        sizes = np.bincount(chars, minlength=len(counts))
        places = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return found[order], places, sizes

    chars = text[seeds]
    by_char = seeds[np.argsort(chars, kind="stable")]
    seed_ends = np.cumsum(np.bincount(chars, minlength=len(counts)))
    present = np.flatnonzero(counts).tolist()
    fronts, at = starts.copy(), 0
    for c in present:
        more = within_runs(out[starts[c] : fronts[c]])
        out[fronts[c] : fronts[c] + len(more)] = more
        fronts[c] += len(more)
        scanned = np.concatenate([out[starts[c] : fronts[c]], by_char[at : seed_ends[c]]])
        at = seed_ends[c]
        found, places, sizes = before(scanned, c, True)
        out[np.repeat(fronts, sizes) + places] = found
        fronts += sizes

    backs = ends.copy()
    for c in reversed(present):
        more = within_runs(out[backs[c] : ends[c]][::-1])
        out[backs[c] - len(more) : backs[c]] = more[::-1]
        backs[c] -= len(more)
        scanned = np.concatenate([out[backs[c] : ends[c]][::-1], out[starts[c] : fronts[c]][::-1]])
        found, places, sizes = before(scanned, c, False)
        out[np.repeat(backs, sizes) - 1 - places] = found
        backs -= sizes
    out[0] = len(text) - 1
    return out


def name_substrings(text: np.ndarray, marks: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of the substring from each of ``ordered`` to the next mark; equal substrings share a rank."""
    following = np.append(marks[1:], marks[-1])
    length = (following - marks)[np.searchsorted(marks, ordered)] + 1
    same = length[1:] == length[:-1]
    left = np.flatnonzero(same)
    for step in range(STEPS):
        equal = text[ordered[left] + step] == text[ordered[left + 1] + step]
        same[left[~equal]] = False
        left = left[equal]
        left = left[length[left] > step + 1]
        if not len(left):
            break
    for k in left.tolist():
        a, b, n = ordered[k], ordered[k + 1], length[k]
        same[k] = np.array_equal(text[a : a + n], text[b : b + n])
    return np.append(0, np.cumsum(~same))


def settle(ranks: np.ndarray, tied: np.ndarray, step: int) -> None:
    """Turn ``ranks`` of names, equal ones included, into the ranks of the suffixes that start there.

    The places in ``tied`` share their rank with others.  They are told apart by
    what follows ``step`` names later, and those still tied by a deeper recursion,
    which looks twice as far.
    """
    if not len(tied):
        return
    following = tied + step
    inside = following < len(ranks)
    keys = ranks[tied] * (len(ranks) + 1)
    keys[inside] += ranks[following[inside]] + 1
    order = np.argsort(keys, kind="stable")
    tied, keys = tied[order], keys[order]
    at = np.arange(len(tied))
    old = ranks[tied]
    first_old = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
    new = np.append(True, keys[1:] != keys[:-1])
    first_new = np.maximum.accumulate(np.where(new, at, 0))
    ranks[tied] = old + first_new - first_old
    settle(ranks, tied[~(new & np.append(new[1:], True))], 2 * step)


def order_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``names``, which are ranks without gaps."""
    sizes = np.bincount(names)
    ranks = (np.cumsum(sizes) - sizes)[names]
    settle(ranks, np.flatnonzero(sizes[names] > 1), 1)
    order = np.empty(len(names), np.int64)
    order[ranks] = np.arange(len(names))
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order."""
    if len(text) < 2:
        return np.arange(len(text))
    starts_of_runs, marks = run_starts(text), leftmost_smaller(text)
    is_mark = np.zeros(len(text), bool)
    is_mark[marks] = True
    ordered = induce(text, starts_of_runs, marks)
    ordered = ordered[is_mark[ordered]]
    del is_mark
    ranks = name_substrings(text, marks, ordered)
    if ranks[-1] + 1 < len(marks):
        names = np.empty(len(marks), np.int64)
        names[np.searchsorted(marks, ordered)] = ranks
        ordered = marks[order_names(names)]
    return induce(text, starts_of_runs, ordered)


def common_lengths(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Characters that the suffixes at ``a`` and ``b``, which differ, have in common at their start."""
    lengths = np.zeros(len(a), np.int32)
    left = np.arange(len(a))
    for step in range(STEPS):
        left = left[text[a[left] + step] == text[b[left] + step]]
        lengths[left] += 1
        if not len(left):
            break
    for k in left.tolist():
        size, at = STEPS, STEPS
        while True:
            x, y = text[a[k] + at : a[k] + at + size], text[b[k] + at : b[k] + at + size]
            differs = x[: len(y)] != y[: len(x)]
            if differs.any():
                lengths[k] = at + int(differs.argmax())
                break
            at, size = at + size, 2 * size
    return lengths


def permuted_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many characters each suffix shares with the one before it in ``order``, in text order.

    If the characters ahead of both are equal too, the suffix shares one character
    less than the suffix ahead of it does.  Only the others are compared.
    """
    before = np.empty_like(order)
    before[order[1:]] = order[:-1]
    before[order[0]] = 0
    places = np.arange(len(text), dtype=np.int32)
    compared = (before == 0) | (text[places - 1] != text[before - 1])
    compared[[0, order[0]]] = True
    at = np.flatnonzero(compared)
    at = at[at != order[0]]
    shared = np.zeros(len(text), np.int32)
    shared[at] = common_lengths(text, at, before[at])
    last = np.maximum.accumulate(np.where(compared, places, 0))
    return shared[last] - (places - last)
